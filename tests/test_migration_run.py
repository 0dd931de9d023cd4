"""The whole migration: resumed at any step, with a verdict."""

import pytest

from tierlake.plans import migration as mg, migration_run as run
from tierlake.session import run_folder
from tierlake.streaming.jobs import apply_change_stream


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_migration_goes_on_where_it_stopped(spark, small_dir, monkeypatch):
    whole = run.run_migration(spark, small_dir, run_folder(spark, "migration"))
    assert rows(whole) == rows(mg.target_trips(apply_change_stream(spark, small_dir)))
    root = run_folder(spark, "migration")
    for step in ("catch_up", "cutover_verdict"):
        with monkeypatch.context() as m:
            m.setattr(run, step, lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run.run_migration(spark, small_dir, root)
    copied = set(spark.read.parquet(f"{root}/snapshot").inputFiles())
    assert rows(run.run_migration(spark, small_dir, root)) == rows(whole)
    assert set(spark.read.parquet(f"{root}/snapshot").inputFiles()) == copied
    [verdict] = spark.read.parquet(f"{root}/verdict").collect()
    assert verdict.matches and verdict.differing_keys == 0 and verdict.source_count == whole.count()
    assert verdict.ready == (verdict.orphans == 0 and verdict.max_lag_seconds <= 5)


def test_a_changed_target_is_not_ready(spark, small_dir):
    target = run.run_migration(spark, small_dir, run_folder(spark, "migration"))
    key = target.first().trip_id
    [verdict] = run.cutover_verdict(spark, small_dir, target.where(f"trip_id <> {key}")).collect()
    assert (verdict.matches, verdict.differing_keys, verdict.ready) == (False, 1, False)

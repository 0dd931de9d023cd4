"""The ledger of restated revenue, day by day and with days that come late or go."""

from datetime import date

from pyspark.sql import functions as F

from small_lake import trip, write_lake
from test_fact_table import first_days, last_day
from tierlake.plans import restatements as rs, warehouse as wh
from tierlake.session import run_folder


def entries(df):
    return sorted((str(r.landing_date)[5:], str(r.trip_date)[5:], r.trips_inserted, r.trips_updated,
                   *map(float, (r.revenue_before, r.added_revenue, r.corrected_revenue, r.revenue_after))) for r in df.collect())


def test_a_new_landing_adds_to_the_ledger(spark):
    folder = write_lake(spark, first_days(), failed={"bad"})
    early = [
        ("03-01", "02-28", 1, 0, 0.0, 10.0, 0.0, 10.0), ("03-01", "03-01", 1, 0, 0.0, 20.0, 0.0, 20.0),
        ("03-02", "02-28", 0, 1, 10.0, 0.0, 1.0, 11.0), ("03-02", "03-02", 1, 0, 0.0, 40.0, 0.0, 40.0)]
    ledger = rs.revenue_restatements(spark, folder)
    files = set(ledger.inputFiles())
    assert entries(ledger) == early
    write_lake(spark, [*first_days(), *last_day(), trip("02-28 11:00", "03-04", total=7.0)], folder, failed={"bad"})
    ledger = rs.revenue_restatements(spark, folder)
    assert files < set(ledger.inputFiles())
    late = [("03-04", "02-28", 1, 1, 11.0, 7.0, 1.0, 19.0), ("03-04", "03-01", 0, 1, 20.0, 0.0, 5.0, 25.0), ("03-04", "03-03", 1, 0, 0.0, 50.0, 0.0, 50.0)]
    assert entries(ledger) == early + late
    assert entries(rs.revenue_restatements(spark, folder)) == early + late


def test_the_ledger_agrees_with_table_and_audit(spark, small_dir):
    ledger = rs.revenue_restatements(spark, small_dir)
    source = wh.open_fact_table(spark, small_dir)

    def agree(table, found):
        last = {r[0]: r[1] for r in found.groupBy("trip_date").agg(F.max_by("revenue_after", "landing_date")).collect()}
        present = {r[0]: r[1] for r in table.rows().groupBy("trip_date").agg(F.coalesce(F.sum("total_amount"), F.lit(0))).collect()}
        assert {day: total for day, total in last.items() if total or day in present} == present

    agree(source, ledger)
    sums = {r[0]: tuple(r)[1:] for r in ledger.groupBy(F.date_format("landing_date", "yyyyMMdd")).agg(F.sum("trips_inserted"), F.sum("trips_updated")).collect()}
    assert sums == {r.batch_id: (r.rows_inserted, r.rows_updated) for r in wh.load_audit_job(spark, small_dir).collect() if r.rows_read}
    table = source.copy(run_folder(spark, "restated"))
    rs.update_ledger(table)
    day = table.last_day(before=table.last_day())
    table.withdraw(day)
    without = rs.update_ledger(table)
    agree(table, without)
    assert not without.where(F.col("landing_date") == F.lit(day)).count()


def test_a_day_delivered_again_without_trips_stays_empty(spark):
    folder = write_lake(spark, first_days() + last_day(), failed={"bad"})
    rs.revenue_restatements(spark, folder)
    table = wh.open_fact_table(spark, folder)
    table.merge(table.deliveries().where("false"), {date(2024, 3, 1): "again"})
    assert {str(r[0]) for r in table.deliveries().select("landing_date").distinct().collect()} == {"2024-03-02", "2024-03-04"}
    assert entries(rs.update_ledger(table))[0] == ("03-02", "02-28", 1, 0, 0.0, 11.0, 0.0, 11.0)

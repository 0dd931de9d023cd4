"""Row cleaning: key checks, time parsing and keep-the-latest deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import exact_timestamp
from tierlake.operators.dealing import PART, deal_out


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (NaN is kept; it is not NULL)."""
    if not columns:
        return df
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns, in place, by UTC timestamps; unparsable text becomes NULL."""
    return df.withColumns({c: exact_timestamp(c) for c in columns})


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    tie_break: Sequence[str] | None = None,
    sort_by_keys: bool = False,
    sizes: Mapping | None = None,
) -> DataFrame:
    """One row per key: the greatest by ``order``, then ``tie_break`` (NULL lowest).

    NULL keys group together.  ``tie_break`` defaults to every other column in
    table order, so the survivor is deterministic and exact repeats collapse.

    Written as a ``max`` over a struct instead of a ranking window: the
    aggregate combines map-side, so a key holding a large share of the rows is
    reduced inside each input partition before the shuffle rather than landing
    whole in one task.

    ``sort_by_keys`` deals the rows out in ranges of the keys instead, for large tables whose
    keys repeat little: wide rows are then sorted once, after the shuffle, and the result
    lies in the order of the keys.  With ``sizes``, the number of rows of each value of the first
    key, rows are dealt out by these instead of ranges, which are sampled first; the result is
    then in order of the first key only.
    """
    keys = list(keys)
    order = list(order)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order]
    rest = [c for c in df.columns if c not in keys and c not in order and c not in tie_break]
    ranked = list(order) + list(tie_break) + rest
    best = F.max(F.struct(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(ranked)])).alias("_best")
    columns, by = df.columns, [F.col(f"`{k}`") for k in keys]
    if sizes is not None:
        df, by = deal_out(df, keys, sizes), [*by, F.col(PART)]
    elif sort_by_keys:
        df = df.repartitionByRange(*by)
    picked = df.groupBy(*by).agg(best)
    return picked.select(
        *[F.col(f"`{c}`") if c in keys else F.col(f"_best._o{ranked.index(c)}").alias(c) for c in columns]
    )

"""Dealing rows out to tasks by sizes that are known beforehand."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The column that tells a row's part.
PART = "_part"
#: Fewer rows than this aren't worth a task of their own.
LEAST_ROWS = 20_000


def sizes_of(rows: DataFrame, column: str) -> dict:
    """How many rows each value of a column has; for columns of few values, such as dates."""
    return {r[0]: r[1] for r in rows.groupBy(column).count().collect()}


def deal_out(rows: DataFrame, keys: Sequence[str], sizes: Mapping) -> DataFrame:
    """Puts rows into parts of about equal size, in the order of the first key, and adds ``_part``.

    Rows with equal keys share a part.  A value of the first key lies in as many neighbouring
    parts as its size asks for, so that few files hold it when it is written by that key.
    Unlike ranges, whose bounds are sampled, this doesn't work out the rows twice.
    ``sizes`` counts the rows of each value; a wrong count only makes parts uneven."""
    lead, rest = rows.schema[keys[0]], list(keys[1:])
    known = sorted((value, n) for value, n in sizes.items() if value is not None and n)
    total = max(1, sum(n for _, n in known))
    parts = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // LEAST_ROWS + 1)
    before = accumulate((n for _, n in known), initial=0)
    places = rows.sparkSession.createDataFrame(
        [(value, start, n) for (value, n), start in zip(known, before)],
        f"_value {lead.dataType.simpleString()}, _start bigint, _rows bigint")
    place = F.col("_start") + F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in rest]), F.col("_rows"))
    part = F.coalesce(F.floor(place * parts / total), F.lit(0)).cast("int")
    dealt = rows.join(F.broadcast(places), F.col(f"`{lead.name}`") == F.col("_value"), "left")  # one row a value
    return dealt.select(*[F.col(f"`{c}`") for c in rows.columns], part.alias(PART)).repartitionById(parts, PART)

"""Built-in Spark expressions for the lake's conventions.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The only text layout the feed's times may take.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
#: The pattern alone would let a line break follow.
FEED_TIME_LENGTH = 19
#: Text form of a time inside hashed keys.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_timestamp(c) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, as a UTC timestamp; else NULL.

    Blanks, other layouts and impossible dates (2024-02-30) give NULL rather
    than an error, so dirty rows can be counted instead of failing the job.
    The layout is checked first, so that a plain cast, which is quicker than a format, can do the rest.
    """
    c = _col(c)
    exact = (F.length(c) == FEED_TIME_LENGTH) & c.rlike(FEED_TIME_PATTERN)
    return F.when(exact, c.try_cast(T.TimestampType()))


def date_key(c) -> Column:
    """``yyyyMMdd`` of a date or timestamp as a number; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast(T.LongType())


def r2(c) -> Column:
    """Round half away from zero to two places."""
    return F.round(_col(c), 2)


def md5_key(*cols) -> Column:
    """Lower-hex MD5 of the values' text joined by ``_``, NULL read as empty text.

    ``concat_ws`` alone would skip NULLs and so shift the remaining values.
    """
    parts = [F.coalesce(_col(c).cast(T.StringType()), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("_", *parts))


def key_time_text(c) -> Column:
    """A time's text inside hashed keys: ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.date_format(_col(c), KEY_TIME_FORMAT)


def value_text(c: Column, time_format: str = FEED_TIME_FORMAT, data_type: T.DataType | None = None) -> Column:
    """A value's text for hashing: integers and decimals as written (scale kept),
    timestamps in ``time_format``, strings unchanged, NULL as NULL."""
    if data_type is not None and isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, time_format)
    if data_type is None:
        return c.cast(T.StringType())
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast(T.StringType())


def row_hash(schema: T.StructType, exclude: tuple[str, ...] = ()) -> Column:
    """SHA-256 hex of ``name:value`` pairs sorted by column name and joined by ``|``.

    NULL is written as empty text.  Sorting by name makes the hash ignore
    column order; equal rows always hash alike.
    """
    fields = sorted((f for f in schema.fields if f.name not in exclude), key=lambda f: f.name)
    pairs = [
        F.concat(F.lit(f"{f.name}:"), F.coalesce(value_text(F.col(f"`{f.name}`"), FEED_TIME_FORMAT, f.dataType), F.lit("")))
        for f in fields
    ]
    return F.sha2(F.concat_ws("|", *pairs), 256)

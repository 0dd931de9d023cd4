"""Column expressions shared by the jobs: time parsing, keys, hashes, rounding."""

from tierlake.functions.columns import (
    date_key,
    exact_timestamp,
    key_time_text,
    md5_key,
    r2,
    row_hash,
    value_text,
)

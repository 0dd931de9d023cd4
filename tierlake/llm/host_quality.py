"""Quality rules for documents, and a verdict on the hosts they come from.

Text rules are judged per document.  How often a host's documents fail each rule
is shrunk towards the rate of all hosts with a beta prior fitted to the corpus,
so a host with few documents isn't condemned by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.tokens import Spans, Words, byte_values, mix, text_slices
from tierlake.session import run_folder

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rules by name; a document fails a rule where its condition is true.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 25 * n_words",
}
#: Rules that reject a document by themselves.
BASE_RULES = ["short", "repetitive"]
#: A host is rejected if more of its documents than this fail one rule.
MAX_HOST_RATE = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _repeats(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether its text has it more than once, and whether earlier."""
    keys = mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, own, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return counts[own] > 1, again


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five measures of each text of a slice, in the order of MEASURES."""
    words = Words(data, offsets)
    texts = len(offsets) - 1
    total = lambda flags, limits: np.diff(np.concatenate([[0], np.cumsum(flags)])[limits])
    text = words.text_of()
    steps = np.zeros(len(data) + 1, np.int8)
    steps[words.starts] += 1
    np.subtract.at(steps, words.ends, 1)
    inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
    ends = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], ends + 1]))
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10) if len(data) else 0)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    lines = Spans(byte_values(data)).raw(starts, ends) + (ends - starts).astype(np.uint64)
    triples = Spans(words.hashes).windows(3)
    whole = text[: len(triples)] == text[2:]
    at = np.flatnonzero(whole)
    twice = at[_repeats(text[at], triples[at])[0]]
    repeated = np.zeros(len(text), bool)
    for i in range(3):
        repeated[twice + i] = True
    return [
        np.diff(words.first),
        total(inside & ((data & 0xC0) != 0x80), offsets),
        total(_SYMBOLS[data], offsets),
        np.bincount(line_text[_repeats(line_text, lines)[1]], minlength=texts),
        np.bincount(text[repeated], minlength=texts),
    ]


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents (``document``: a struct of all columns) with their measures.

    Words are runs of bytes other than space and 0x09 to 0x0D.  n_dup_lines counts
    lines with a word that equal an earlier line, n_repeat_words the words in
    three-word windows that the text has more than once.  Null text has no words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("document")
            for row, end, data, offsets in text_slices(whole.field(text_column)):
                yield pa.RecordBatch.from_arrays([whole[row:end], *(pa.array(x.astype(np.int64)) for x in _measure(data, offsets))], ["document", *MEASURES])

    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    schema = T.StructType([*packed.schema.fields, *(T.StructField(name, T.LongType()) for name in MEASURES)])
    return packed.mapInArrow(task, schema)


def host_verdicts(measured: DataFrame, host: Column, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: n_documents, its shrunk failure rate by rule, and ``rejected``.

    The prior of each rule is the beta distribution with the mean and variance of
    the hosts' own rates.  A null host is a host of its own."""
    hosts = measured.groupBy(host.alias("host")).agg(
        F.count("*").alias("n_documents"), *(F.count_if(F.expr(rule)).alias(f"failed_{name}") for name, rule in RULES.items())
    )
    rate = lambda name: F.col(f"failed_{name}") / F.col("n_documents")
    spread = hosts.agg(*(f(rate(name)).alias(f"{f.__name__}_{name}") for name in RULES for f in (F.avg, F.var_pop)))
    both = hosts.crossJoin(F.broadcast(spread))  # one row
    rates = []
    for name in RULES:
        mean, variance = F.col(f"avg_{name}"), F.greatest(F.col(f"var_pop_{name}"), F.lit(1e-6))
        strength = F.greatest(mean * (1 - mean) / variance - 1, F.lit(1.0))
        rates.append(((F.col(f"failed_{name}") + mean * strength) / (F.col("n_documents") + strength)).alias(f"rate_{name}"))
    judged = both.select("host", "n_documents", *rates)
    return judged.withColumn("rejected", F.greatest(*(F.col(f"rate_{name}") for name in RULES), F.lit(0.0)) > max_rate)


def judge_documents(documents: DataFrame, host_column: str = "source", text_column: str = "text", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every document with its measures, ``base_failed``, its host's verdict and ``kept``.

    A document is kept if it fails no base rule and its host isn't rejected.  Hosts
    are counted over all documents; their verdicts are written to the shared folder
    once, and Spark broadcasts them only if they are small."""
    spark = documents.sparkSession
    folder = run_folder(spark, "host-verdicts")
    narrow = documents.select(F.col(f"`{host_column}`").alias("host"), F.col(f"`{text_column}`").alias("text"))
    host_verdicts(measure(narrow), F.col("document.host"), max_rate).write.parquet(folder)
    rejected = spark.read.parquet(folder).where("rejected").select(F.col("host").alias("rejected_host"), F.lit(True).alias("host_rejected"))
    host = F.col("document").getField(host_column)
    judged = measure(documents, text_column).join(rejected, host.eqNullSafe(F.col("rejected_host")), "left")
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    return judged.select(
        "document", *MEASURES, failed.alias("base_failed"), F.coalesce("host_rejected", F.lit(False)).alias("host_rejected")
    ).withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))

"""Finds stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal), at least two periods and ``shortest`` words long, that no neighbouring word
extends.  Each word of a run occurs in it twice or more.  So words that are rarer than
that in their segment split it, which makes others rare in the pieces, and so on; most
prose falls apart that way.  What survives is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.tokens import text_slices

#: Words a run has at least.
SHORTEST = 12
#: Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 4 << 20
#: Splitting ends when a pass removes less than this share of the words.  The scan
#: decides in any case, and texts that lose a word a pass would take forever.
LEAST_PROGRESS = 0.01
#: Words compared around a match before it is measured.
_REACH = 8

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def surviving_segments(words: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, segments, words) of the words that may be part of a run.

    ``text`` numbers the text of each word.  Word numbers are made new, so that equal
    words of different segments differ."""
    at, segment, words = np.arange(len(words)), text, words.astype(np.int64)
    while len(at):
        _, words, counts = np.unique(segment.astype(np.int64) * (int(words.max()) + 1) + words, return_inverse=True, return_counts=True)
        kept = counts[words] > 1
        before = len(at)
        at, text, words = at[kept], text[kept], words[kept]
        if not len(at):
            break
        segment = np.concatenate([[0], np.cumsum((np.diff(at) > 1) | (np.diff(text) != 0))])
        kept = np.bincount(segment)[segment] >= shortest
        at, text, words, segment = at[kept], text[kept], words[kept], segment[kept]
        if before - len(at) <= LEAST_PROGRESS * before:
            break
    if len(at):
        _, segment = np.unique(segment, return_inverse=True)
        _, words = np.unique(segment.astype(np.int64) * (int(words.max()) + 1) + words, return_inverse=True)
    return at, segment, words


def _extent(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many positions from ``at`` on, in direction ``step``, equal the word ``lag`` later."""
    n, size = 0, 64
    while True:
        here = at + step * n
        if step > 0:
            size = min(size, len(words) - lag - here)
            same = words[here : here + size] == words[here + lag : here + lag + size]
        else:
            size = min(size, here + 1)
            same = (words[here - size + 1 : here + 1] == words[here - size + 1 + lag : here + 1 + lag])[::-1]
        if size <= 0:
            return n
        if not same.all():
            return n + int(np.argmin(same))
        n, size = n + size, size * 2


def scan_lags(words: np.ndarray, segment: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of the segments, each under its smallest period.

    For a lag q, a run has at least m = max(q, shortest - q) matches in a row, so one of
    them lies at a multiple of m: only those positions are looked at."""
    lengths = np.bincount(segment)
    order = np.argsort(-lengths, kind="stable")
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    source = np.concatenate([np.arange(starts[s], starts[s] + lengths[s]) for s in order])  # long segments first
    lengths = lengths[order]
    filled = np.cumsum(lengths)
    edge = -1 - np.arange(_REACH)
    padded = np.concatenate([edge, words[source], edge - _REACH])
    inner = padded[_REACH:-_REACH]
    period_at, end_at = np.ones(len(inner), np.int64), np.zeros(len(inner), np.int64)
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, int(lengths[0]) // 2 + 1):
        size = filled[np.searchsorted(-lengths, -2 * lag, "right") - 1]
        step = max(lag, shortest - lag)
        at = np.flatnonzero(inner[0 : size - lag : step] == inner[lag:size:step]) * step
        if len(at):
            # a lag that is a multiple of a known run's period finds that run again
            at = at[(end_at[at] <= at + lag) | (lag % period_at[at] != 0)]
        if not len(at):
            continue
        reach = np.zeros((2, len(at)), np.int64)
        for side, way in ((0, 1), (1, -1)):
            alive = np.arange(len(at))
            for n in range(1, _REACH + 1):
                i = at[alive] + way * n + _REACH
                alive = alive[padded[np.maximum(i, 0)] == padded[np.minimum(i + lag, len(padded) - 1)]]
                if not len(alive):
                    break
                reach[side, alive] = n
        done = -1
        for a in at[(reach.max(0) == _REACH) | (reach.sum(0) + 1 >= step)]:
            if a < done:
                continue
            done = a + _extent(inner, a, lag, 1)
            start, end = int(a - _extent(inner, a, lag, -1) + 1), int(done + lag)
            if end - start >= max(shortest, 2 * lag) and (start, end) not in found:
                found[start, end] = lag
                period_at[start:end], end_at[start:end] = lag, end
    return [(int(source[start]), int(source[end - 1]) + 1, lag) for (start, end), lag in found.items()]


def _runs(words: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs of a slice, by start and period."""
    at, segment, words = surviving_segments(words, text, shortest)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    rows = np.array([(at[start], at[end - 1] + 1, lag) for start, end, lag in scan_lags(words, segment, shortest)], np.int64).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def find_periodic_runs(documents: DataFrame, text_column: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The documents (``document``: a struct of all columns) with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` gives start, length and period of each run in words, by start and period.
    ``collapsed`` is the text without the words that repeat a run's first period, joined
    by single spaces.  Words are separated by space and 0x09 to 0x0D.  Null text has no words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("document")
            for row, end, data, offsets in text_slices(whole.field(text_column), SLICE_BYTES):
                raw = data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
                first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
                numbers: dict[bytes, int] = {}
                words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, first[-1])
                runs = _runs(words, np.repeat(np.arange(len(texts)), np.diff(first)), shortest)
                owner = np.searchsorted(first, runs[:, 0], "right") - 1
                steps = np.zeros(first[-1] + 1, np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 1], -1)
                kept = np.cumsum(steps) == 0
                for i in np.unique(owner):
                    texts[i] = [texts[i][k] for k in np.flatnonzero(kept[first[i] : first[i + 1]])]
                limits = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                fields = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
                found = pa.ListArray.from_arrays(pa.array(limits), pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]))
                collapsed = pa.array([b" ".join(t).decode() for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([whole[row:end], pa.array(np.diff(first)), found, collapsed], ["document", "n_words", "runs", "collapsed"])

    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    schema = T.StructType([*packed.schema.fields]).add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return packed.mapInArrow(task, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Counts, the longest run and digests of what :func:`find_periodic_runs` gives.

    Of equally long runs the first counts, then the one of smaller period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return found.select(
        "document",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).withColumn("exponent_milli", F.expr("1000 * length div period"))

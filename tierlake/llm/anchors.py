"""Anchored spans: a sparse index of all fixed-size windows of a corpus.

Every window of ``size`` items has an anchor: the leftmost smallest hash among
its runs of ``gram`` items.  Equal windows have equal anchors at equal places,
so they can only be found among spans with one anchor hash.  Neighbouring
windows mostly share their anchor; such a run of window starts is one span,
about one per ``(size - gram) / 2`` items.

The spans of one anchor are compared in one task.  An anchor in a very common
phrase can have any number of them, so beyond a stated number their windows are
dealt one by one over all tasks, by the window's own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.tokens import Spans, Words, byte_values, mix, ragged, text_slices, whole_windows
from tierlake.session import run_folder


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :]) if width > reach else keys


def anchored_spans(values: np.ndarray, first: np.ndarray, size: int, gram: int) -> dict[str, np.ndarray]:
    """The spans of a slice of texts.

    ``values`` are item hashes, ``first`` the texts' limits.  Returns for each
    span its text, the first window start (from the text's start), the number
    of window starts, the anchor's hash and its place in the span, and the
    hash of the content that the windows cover."""
    n = len(values) - size + 1
    none = {k: np.zeros(0, np.int64) for k in ("text", "start", "count", "place")}
    if n <= 0:
        return none | {"anchor": np.zeros(0, np.uint64), "content": np.zeros(0, np.uint64)}
    spans = Spans(values)
    grams = spans.windows(gram)
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    keys = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    places = (sliding_argmin(keys, size - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = whole_windows(first, size, n)
    change = np.ones(n, bool)
    change[1:] = places[1:] != places[:-1]
    change[first[:-1][first[:-1] < n]] = True
    change[1:] |= whole[1:] != whole[:-1]
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, n))
    keep = whole[starts]
    starts, counts = starts[keep], counts[keep]
    text = np.searchsorted(first, starts, "right") - 1
    place = places[starts]
    content = mix(spans.raw(starts, starts + counts + size - 1) + counts.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    return {"text": text, "start": starts - first[text], "count": counts, "place": place - starts, "anchor": grams[place], "content": content}


def batch_spans(batch: pa.RecordBatch, unit: str, size: int, gram: int) -> dict[str, np.ndarray]:
    """The anchored spans of a batch of (doc_id, text), by bytes or words."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    found = []
    for row, end, data, offsets in text_slices(batch.column("text")):
        if unit == "byte":
            spans = anchored_spans(byte_values(data), offsets, size, gram)
        else:
            words = Words(data, offsets)
            spans = anchored_spans(words.hashes, words.first, size, gram)
        spans["doc"] = ids[row:end][spans.pop("text")]
        found.append(spans)
    return {k: np.concatenate([x[k] for x in found]) for k in found[0]} if found else {}


SPAN_SCHEMA = "anchor long, content long, doc long, start int, count int, place int, state int"
#: state: an open span still has to be compared; all windows of a covered one
#: are repeats; those of a mixed one may be, and their content must be compared.
OPEN, COVERED, MIXED = 0, 1, 2


def _to_batch(spans: dict[str, np.ndarray]) -> pa.RecordBatch:
    names = ["anchor", "content", "doc", "start", "count", "place", "state"]
    wide = {"anchor", "content", "doc"}
    return pa.RecordBatch.from_arrays([pa.array(spans[k].astype(np.uint64).view(np.int64) if k in wide else spans[k].astype(np.int32)) for k in names], names)


def _later(spans: dict[str, np.ndarray], lead: np.ndarray, across: bool) -> np.ndarray:
    """Whether each span stands after its leader: in a later document or, unless
    only other documents count, further on in the same one."""
    after = spans["doc"] > spans["doc"][lead]
    return after if across else after | ((spans["doc"] == spans["doc"][lead]) & (spans["start"] > spans["start"][lead]))


def _ranked(spans: dict[str, np.ndarray], across: bool) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The spans by anchor, content and place in the corpus, and whether each repeats
    the first one of its content."""
    order = np.lexsort((spans["start"], spans["doc"], spans["content"], spans["anchor"]))
    spans = {k: v[order] for k, v in spans.items()}
    new = np.ones(len(order), bool)
    new[1:] = (spans["anchor"][1:] != spans["anchor"][:-1]) | (spans["content"][1:] != spans["content"][:-1])
    return spans, _later(spans, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)), across)


def _spread(spans: dict[str, np.ndarray]) -> np.ndarray:
    """Keys that deal settled spans evenly, as they take no part in a comparison."""
    return mix(spans["doc"].astype(np.uint64) * np.uint64(0x9E3779B1) + spans["start"].astype(np.uint64))


def find_spans(unit: str, size: int, gram: int, across: bool) -> Callable:
    """The task that lists spans.  Repeats within a batch are settled at once, so
    a passage that many documents share leaves a batch only once."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch_spans(batch, unit, size, gram)
            if not spans:
                continue
            spans, covered = _ranked(spans, across)
            spans["state"] = np.where(covered, COVERED, OPEN)
            spans["anchor"] = np.where(covered, _spread(spans), spans["anchor"])
            yield _to_batch(spans)

    return task


def settle_spans(across: bool) -> Callable:
    """The task that compares spans by hash.  It reads them in the order of anchor,
    content, document and start, and keeps only the leaders of the last anchor."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_mixed = None, False
        for batch in batches:
            spans = {k: batch.column(k).to_numpy() for k in batch.schema.names}
            done = spans["state"] == COVERED
            if done.any():
                yield _to_batch({k: v[done] for k, v in spans.items()})
                spans = {k: v[~done] for k, v in spans.items()}
            spans["sent"] = np.zeros(len(spans["doc"]), bool)
            if held is not None:
                spans = {k: np.concatenate([held[k], v]) for k, v in spans.items()}
            n = len(spans["doc"])
            if not n:
                continue
            new_anchor, new = np.ones(n, bool), np.ones(n, bool)
            new_anchor[1:] = spans["anchor"][1:] != spans["anchor"][:-1]
            new[1:] = new_anchor[1:] | (spans["content"][1:] != spans["content"][:-1])
            group = np.cumsum(new_anchor) - 1
            contents = np.bincount(group, new)
            contents[0] += held_mixed
            lead = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            covered = _later(spans, lead, across)
            mixed = ~covered & (contents[group] > 1)
            spans["state"] = np.where(covered, COVERED, np.where(mixed, MIXED, OPEN))
            out = (covered | mixed) & ~spans["sent"]
            spans["sent"] |= out
            if out.any():
                yield _to_batch({k: v[out] for k, v in spans.items()})
            keep = (lead == lead[-1]) & ~covered
            held, held_mixed = {k: v[keep] for k, v in spans.items()}, contents[-1] > 1

    return task


CUT_SCHEMA = "anchor long, doc long, start int, count int, place int, content binary"
#: The place of a window that is known to be a repeat.
SETTLED = -1


def _cut_batch(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, place: np.ndarray, content: pa.Array) -> pa.RecordBatch:
    whole = (pa.array(np.asarray(v).astype(np.int32)) for v in (start, count, place))
    return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(doc), *whole, content], ["anchor", "doc", "start", "count", "place", "content"])


def _lone_windows(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray, across: bool) -> Iterator[pa.RecordBatch]:
    """Windows without content, keyed by their hash.  Those that repeat another one of
    the same slice are settled at once and leave as runs."""
    windows, covered = _ranked({"anchor": hashes, "content": hashes, "doc": doc, "start": start}, across)
    first = {k: v[~covered] for k, v in windows.items()}
    yield _cut_batch(first["anchor"], first["doc"], first["start"], np.ones(len(first["doc"])), np.zeros(len(first["doc"])), pa.nulls(len(first["doc"]), pa.binary()))
    order = np.lexsort((windows["start"][covered], windows["doc"][covered]))
    if len(order):
        doc, start = windows["doc"][covered][order], windows["start"][covered][order]
        new = np.ones(len(order), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
        at = np.flatnonzero(new)
        runs = {"doc": doc[at], "start": start[at]}
        yield _cut_batch(_spread(runs), runs["doc"], runs["start"], np.diff(np.append(at, len(order))), np.full(len(at), SETTLED), pa.nulls(len(at), pa.binary()))


def cut_spans(unit: str, size: int, across: bool) -> Callable:
    """The task that adds to each span its content: bytes or 64-bit word hashes.
    Spans of a crowded anchor leave as single windows instead."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            fields, limits = lists.flatten(), lists.offsets.to_numpy()
            limits = limits - limits[0]
            spans = {f.name: fields.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(fields.type)}
            for row, end, data, offsets in text_slices(batch.column("text")):
                own = slice(limits[row], limits[end])
                text = np.repeat(np.arange(end - row), np.diff(limits[row : end + 1]))
                if unit == "byte":
                    values, first = data, offsets
                else:
                    words = Words(data, offsets)
                    values, first = words.hashes, words.first
                starts = first[text] + spans["start"][own]
                lengths = spans["count"][own].astype(np.int64) + size - 1
                fits = starts + lengths <= first[text + 1]  # else another row with this id has the span
                ids = batch.column("doc_id").to_numpy()[row:end][text]
                alone = fits & spans["crowded"][own]
                if alone.any():
                    counts = spans["count"][own][alone].astype(np.int64)
                    at = ragged(starts[alone], counts)
                    hashes = mix(Spans(byte_values(values) if unit == "byte" else values).raw(at, at + size))
                    yield from _lone_windows(hashes, np.repeat(ids[alone], counts), ragged(spans["start"][own][alone].astype(np.int64), counts), across)
                fits &= ~alone
                cut = values[ragged(starts[fits], lengths[fits])]
                ends = np.concatenate([[0], np.cumsum(lengths[fits] * values.itemsize)]).astype(np.int32)
                content = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cut))])
                yield _cut_batch(spans["anchor"][own][fits], ids[fits], *(spans[k][own][fits] for k in ("start", "count", "place")), content)

    return task


def compare_spans(compare: Callable, across: bool) -> Callable:
    """The task that finds repeats.  Single windows come first, in the order of the
    corpus within each hash, and only the first one of a hash is kept in memory; all
    other spans are left to ``compare``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, lead = ["doc", "start", "count"], None
        for batch in batches:
            lone = batch.column("content").null_count
            windows = {k: batch.column(k).to_numpy()[:lone] for k in ("anchor", "place", *names)}
            known = windows["place"] == SETTLED
            yield pa.RecordBatch.from_arrays([pa.array(windows[k][known]) for k in names], names)
            windows = {k: v[~known] for k, v in windows.items()}
            if len(windows["doc"]):
                if lead is not None:
                    windows = {k: np.concatenate([lead[k], v]) for k, v in windows.items()}
                new = np.ones(len(windows["doc"]), bool)
                new[1:] = windows["anchor"][1:] != windows["anchor"][:-1]
                first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                covered = _later(windows, first, across)
                yield pa.RecordBatch.from_arrays([pa.array(windows[k][covered]) for k in names], names)
                lead = {k: v[first[-1] : first[-1] + 1] for k, v in windows.items()}
            if lone < batch.num_rows:
                yield from compare(chain([batch.slice(lone)], batches))

    return task


def by_anchor(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by anchor, gathered to tables that end where an anchor ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            anchors = part.column("anchor").to_numpy()
            cut = len(anchors) - int(np.argmax(np.append(anchors[::-1] != anchors[-1], True)))
            if held and (cut or held[-1].column("anchor")[-1].as_py() != anchors[0]):
                if cut:
                    held.append(part.slice(0, cut))
                yield pa.Table.from_batches(held)
                held = []
            elif cut:
                yield pa.Table.from_batches([part.slice(0, cut)])
            held.append(part.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def window_runs(spans: pa.Table, span: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """Repeated windows, each given by its span and its offset there in order, as
    runs of neighbouring window starts: (doc, start, count)."""
    doc, start = (spans.column(k).to_numpy() for k in ("doc", "start"))
    new = np.ones(len(span), bool)
    new[1:] = (span[1:] != span[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(span)))
    return pa.RecordBatch.from_arrays([pa.array(doc[span[at]]), pa.array((start[span[at]] + offset[at]).astype(np.int32)), pa.array(counts.astype(np.int32))], ["doc", "start", "count"])


def join_repeats(documents: DataFrame, unit: str, size: int, gram: int, across: bool, compare: Callable, crowd: int) -> DataFrame:
    """Documents with the list of their repeated windows, as runs of window starts.

    ``documents`` has the columns doc_id (long) and text, others are carried.
    A window is repeated if an equal one starts earlier: in a document with a
    smaller id or, unless ``across``, further ahead in its own.  ``compare`` is
    the task that finds the repeats among the spans of one anchor by content; of
    anchors with more than ``crowd`` spans it gets none.
    Adds ``repeats``: array of (start, count), null where there is none."""
    spark = documents.sparkSession
    keyed = documents.where("doc_id is not null")
    folder = run_folder(spark, "repeated-spans")
    (
        keyed.select("doc_id", "text")
        .mapInArrow(find_spans(unit, size, gram, across), SPAN_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc", "start")
        .mapInArrow(settle_spans(across), SPAN_SCHEMA)
        .write.parquet(folder)
    )
    spans = spark.read.schema(SPAN_SCHEMA).parquet(folder)
    mixed = spans.where(F.col("state") == MIXED)
    crowds = mixed.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor", F.lit(True).alias("_crowded"))
    span = F.struct("anchor", "start", "count", "place", F.coalesce("_crowded", F.lit(False)).alias("crowded"))
    wanted = mixed.join(crowds, "anchor", "left").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(span).alias("spans"))
    compared = (
        keyed.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id")
        .mapInArrow(cut_spans(unit, size, across), CUT_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions(F.col("content").isNotNull(), "anchor", "doc", "start")
        .mapInArrow(compare_spans(compare, across), "doc long, start int, count int")
    )
    repeats = (
        spans.where(F.col("state") == COVERED).select("doc", "start", "count").unionByName(compared)
        .groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    )
    return documents.join(repeats.hint("shuffle_hash"), "doc_id", "left")


def covered_items(repeats: pa.ListArray, rows: slice, first: np.ndarray, size: int) -> np.ndarray:
    """Which items of a slice of texts lie in a repeated window."""
    lists = repeats[rows.start : rows.stop]
    runs = lists.flatten()
    steps = np.zeros(first[-1] + 1, np.int64)
    if len(runs):
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start = first[text] + runs.field(0).to_numpy()
        end = np.minimum(start + runs.field(1).to_numpy() + size - 1, first[text + 1])
        np.add.at(steps, np.minimum(start, end), 1)
        np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0

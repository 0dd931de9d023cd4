"""Removes byte strings that occur earlier in the corpus.

A radix sort of all suffixes that looks at their first ``size`` bytes only:
suffixes that are still tied after the last digit start equal strings.  The
first digit is the anchor of a suffix's first ``size`` bytes (see ``anchors``),
which most suffixes share with no other; these need no further pass.  Suffixes
that stay tied are then ordered digit by digit, eight bytes at a time, and
leave the sort as soon as they stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.anchors import by_anchor, covered_items, join_repeats, window_runs
from tierlake.llm.tokens import ragged, text_slices

#: Bytes that a repeated string has at least.
SIZE = 100
#: Bytes of the anchor within a string.
GRAM = 40
#: Spans of one anchor that one task sorts, at about 3 KB each.
CROWD = 20_000


def tied(groups: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass: splits groups by a digit; returns the rows that are still tied, in
    their old order, and their new groups."""
    order = np.lexsort((digits, groups))
    new = np.ones(len(order), bool)
    new[1:] = (groups[order][1:] != groups[order][:-1]) | (digits[order][1:] != digits[order][:-1])
    own = np.empty(len(order), np.int64)
    own[order] = np.cumsum(new) - 1
    rows = np.flatnonzero(np.bincount(own, minlength=1)[own] > 1)
    return rows, own[rows]


def sort_windows(size: int):
    """The task that sorts the suffixes of each anchor's spans through ``size`` bytes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in by_anchor(batches):
            anchor, count, place = (spans.column(k).to_numpy() for k in ("anchor", "count", "place"))
            content = spans.column("content").combine_chunks()
            content = content.chunk(0) if isinstance(content, pa.ChunkedArray) else content
            limits = np.frombuffer(content.buffers()[1], np.int32)[content.offset : content.offset + len(content) + 1].astype(np.int64)
            data = np.append(np.frombuffer(content.buffers()[2], np.uint8), np.zeros(8, np.uint8))
            span = np.repeat(np.arange(len(count)), count)
            at = ragged(limits[:-1], count.astype(np.int64))
            offset = at - limits[:-1][span]
            rows, groups = tied(np.unique(anchor, return_inverse=True)[1][span], place[span] - offset)
            for digit in range(0, size, 8):
                digits = np.zeros(len(rows), np.uint64)
                for i in range(digit, min(digit + 8, size)):
                    digits = (digits << np.uint64(8)) | data[at[rows] + i]
                still, groups = tied(groups, digits)
                rows = rows[still]
            # spans come in the order of the corpus: the first of a group is the earliest
            earliest = np.zeros(len(rows), bool)
            earliest[np.unique(groups, return_index=True)[1]] = True
            lead = np.zeros(groups.max() + 1 if len(groups) else 0, np.int64)
            lead[groups[earliest]] = rows[earliest]
            doc, start = spans.column("doc").to_numpy(), spans.column("start").to_numpy()
            first = lead[groups]
            same = (doc[span[rows]] == doc[span[first]]) & (start[span[rows]] + offset[rows] == start[span[first]] + offset[first])
            rows = rows[~same]
            yield window_runs(spans, span[rows], offset[rows])

    return task


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE) -> DataFrame:
    """Removes every byte that lies in a string of ``size`` bytes that also starts
    earlier: in a document with a smaller id, or further ahead in the same one.

    Overlaps count, matches never cross documents, and strings are judged on the
    input.  Returns doc_id, kept (binary: cutting may split a character), n_bytes,
    n_removed and n_spans (maximal removed runs), one row for each input row.
    Null text is empty.  Rows without an id are kept whole and remove nothing.
    Rows that share an id count as one document: what is removed from one is
    removed at the same place from the others."""
    gram = min(GRAM, size)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    joined = join_repeats(texts, "byte", size, gram, False, sort_windows(size), CROWD)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                gone = covered_items(batch.column("repeats"), slice(row, end), offsets, size)
                before = np.zeros(len(gone), bool)
                before[1:] = gone[:-1]
                before[offsets[:-1][offsets[:-1] < len(gone)]] = False
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, gone & ~before))
                kept = np.ascontiguousarray(data[~gone])
                limits = (offsets - removed).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:end], pa.BinaryArray.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(limits), pa.py_buffer(kept)]), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return joined.select("doc_id", "text", "repeats").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

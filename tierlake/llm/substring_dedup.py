"""Removes passages that a document with a smaller id has already.

Documents are streamed through suffix automata of reference text.  A corpus
compared with itself has no reference of bounded size to broadcast, so the
shards are cut by content instead: passages with one anchor (see ``anchors``)
form a reference shard, and a shuffle brings the documents' passages to it.
Passages whose content is settled by hash alone need no automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.anchors import by_anchor, covered_items, join_repeats, window_runs
from tierlake.llm.tokens import Words, ragged, text_slices

#: Words of a passage.
SIZE = 50
#: Words of the anchor within a passage.
GRAM = 16
#: Passages of one anchor that one automaton holds, at about 30 KB each.
CROWD = 1000


class SuffixAutomaton:
    """All substrings of a set of sequences, each with the least owner that has it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def _state(self, length: int, moves: dict[int, int], link: int, owner) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, state: int, target: int, item: int) -> int:
        """A copy of target for the substrings that end state's own ones plus item."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target], self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(item) == target:
            self.next[state][item] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int], owner: int) -> None:
        """Adds a sequence.  Owners come in rising order, so a state's first is its least."""
        last = 0
        for item in sequence:
            target = self.next[last].get(item)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, target, item)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0, owner), last
                while state >= 0 and item not in self.next[state]:
                    self.next[state][item] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][item]
                    self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, target, item)
                last = new

    def owners(self, sequence: list[int], size: int) -> Iterator[tuple[int, int]]:
        """Streams a sequence; yields (start, least owner) of each window of ``size``
        items whose matching statistic reaches its start."""
        state, matched = 0, 0
        for end, item in enumerate(sequence, 1):
            while state and item not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if item in self.next[state]:
                state, matched = self.next[state][item], matched + 1
            while state and self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if matched >= size:
                yield end - size, self.owner[state]


def match_passages(size: int):
    """The task that streams each anchor's passages through an automaton of those
    before them in the corpus."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in by_anchor(batches):
            anchors, docs = spans.column("anchor").to_pylist(), spans.column("doc").to_pylist()
            found: tuple[list[int], list[int]] = ([], [])
            shard, reference = None, SuffixAutomaton()
            for i, (anchor, doc, content) in enumerate(zip(anchors, docs, spans.column("content"), strict=True)):
                if anchor != shard:
                    shard, reference = anchor, SuffixAutomaton()
                words = np.frombuffer(content.as_buffer(), np.uint64).tolist()
                for start, owner in reference.owners(words, size):
                    if owner < doc:
                        found[0].append(i)
                        found[1].append(start)
                reference.add(words, doc)
            yield window_runs(spans, np.array(found[0], np.int64), np.array(found[1], np.int64))

    return task


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE) -> DataFrame:
    """Removes every word that lies in a window of ``size`` words that also starts in
    a document with a smaller id.

    Words are runs of bytes other than space and 0x09 to 0x0D.  Windows never cross
    documents and are judged on the input.  Returns one row for each input row:
    ``document`` (a struct of all input columns), ``kept`` (the words left, joined by
    one space), n_words and n_removed.  Null text has no words.  Rows without an id
    are kept whole and remove nothing.  Rows that share an id count as one document:
    what is removed from one is removed at the same place from the others."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in (id_column, text_column)), F.lit(0).alias("_")).alias("rest"))
    joined = join_repeats(texts, "word", size, min(GRAM, size), True, match_passages(size), CROWD)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets)
                stay = ~covered_items(batch.column("repeats"), slice(row, end), words.first, size)
                starts, lengths = words.starts[stay], (words.ends - words.starts)[stay]
                text = words.text_of()[stay]
                out = np.append(data, np.uint8(32))[ragged(starts, lengths + 1)]
                spaces = np.cumsum(lengths + 1) - 1
                out[spaces] = 32
                # no space after the last word of a text
                final = np.ones(len(text), bool)
                final[:-1] = text[1:] != text[:-1]
                out = np.delete(out, spaces[final])
                sizes = np.bincount(text, lengths + ~final, minlength=end - row).astype(np.int64)
                limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                n_words = np.diff(words.first)
                left = np.bincount(text, minlength=end - row)
                kept = pa.StringArray.from_buffers(end - row, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(out)))
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[row:end] for k in ("doc_id", "text", "rest")), kept, pa.array(n_words), pa.array(n_words - left)], ["doc_id", "text", "rest", "kept", "n_words", "n_removed"])

    added = [T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType([*joined.select("doc_id", "text", "rest").schema.fields, *added])
    named = {id_column: F.col("doc_id"), text_column: F.col("text")}
    whole = F.struct(*(named.get(c, F.col(f"rest.`{c}`")).alias(c) for c in documents.columns))
    return joined.select("doc_id", "text", "rest", "repeats").mapInArrow(cut, schema).select(whole.alias("document"), "kept", "n_words", "n_removed")

"""Finds benchmark items in training text with a BM25 index of the items.

The index is on the side of the test items, of which long ones are indexed as
overlapping parts that fit into a passage.  Each passage of the corpus is a query
and gets every part above the threshold, found in the manner of block-max WAND:
terms whose largest scores can't reach the threshold together propose nothing,
then blocks of parts are skipped by their largest scores, and only parts of the
blocks left are scored in full.  A proposed item counts if the document has most
of the whole item's five-word shingles, in the question and in the answer.  An item
of fewer words counts if they stand in the document in a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.tokens import Spans, Words, mix, ragged, text_slices
from tierlake.session import run_folder

#: Words between the starts of passages; a passage is two strides long.
STRIDE = 64
#: Most words in a part of an item, so that some passage has room for all of it, and words
#: between the starts of parts.
PART, STEP = STRIDE, STRIDE // 2
#: Share of a part's own score that a passage needs.
THRESHOLD = 0.5
#: Shares of the item's shingles, and of those of its question and of its answer,
#: that the document needs.
OVERLAP, PART_OVERLAP = 0.8, 0.5
SHINGLE, BLOCK = 5, 8
#: Share of the threshold that is left to common terms; any value finds the same items.
SLACK = 0.6
#: Parts in one index; more make more indexes.  Characters that a further part stands for.
PARTS, PART_CHARACTERS = 20_000, 200
#: Strides searched at a time.
STRIDES = 512
K1, B = 1.2, 0.75

_U = np.uint64


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)])).hashes


class ItemIndex:
    """Postings of the terms of the items' parts, with scores as shares of the part's own."""

    def __init__(self, items: list[tuple[int, str, str]]):
        self.ids, self.whole, self.sizes, bags, shingles = [], [], [], [], []
        for item, question, answer in items:
            words = _word_hashes(f"{question} {answer}")
            if not len(words):
                continue
            size = min(SHINGLE, len(words))
            self.sizes.append(size)
            n, asked = len(words) - size + 1, len(_word_hashes(question)) - size + 1
            if size < SHINGLE:
                asked = 0  # one run of words, question and answer together
            grams = Spans(words).windows(size)
            shingles.append((grams, np.full(n, len(self.ids)), np.arange(n) >= asked))
            for start in range(0, max(1, len(words) - PART + STEP), STEP):
                start = max(0, min(start, len(words) - PART))
                bags.append(Counter(words[start : start + PART].tolist()))
                self.whole.append(len(self.ids))
            self.ids.append(item)
        self.ids, self.whole = np.array(self.ids, np.int64), np.array(self.whole, np.int64)
        n_parts, df = len(bags), Counter(t for bag in bags for t in bag)
        mean = sum(bag.total() for bag in bags) / max(1, n_parts)
        rows = []
        for i, bag in enumerate(bags):
            weight = lambda t, n, size=bag.total(): np.log(1 + (n_parts - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean))
            scores = {t: weight(t, n) for t, n in bag.items()}
            total = sum(scores.values())
            rows += [(t, i, s / total) for t, s in scores.items()]
        rows.sort()
        term = np.array([r[0] for r in rows], _U)
        self.part, self.score = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows])
        self.terms, self.first = np.unique(term, return_index=True)
        self.first = np.append(self.first, len(term))
        best = np.maximum.reduceat(self.score, self.first[:-1]) if n_parts else np.zeros(0)
        # the commonest terms, as many as can't reach SLACK of the threshold together,
        # propose nothing
        weak = np.argsort(best / np.diff(self.first), kind="stable")
        weak = weak[np.cumsum(best[weak]) < THRESHOLD * SLACK]
        self.strong = np.ones(len(best), bool)
        self.strong[weak] = False
        self.slack = best[weak].sum()
        self.best = best
        # each term's largest score within a block of parts
        self.blocks = n_parts // BLOCK + 1
        block = np.repeat(np.arange(len(best)), np.diff(self.first)) * self.blocks + self.part // BLOCK
        keys, starts = np.unique(block, return_index=True)
        self.block, self.block_score = keys % self.blocks, np.maximum.reduceat(self.score, starts) if n_parts else np.zeros(0)
        self.block_first = np.searchsorted(keys, np.arange(len(best) + 1) * self.blocks)
        self.gram, self.gram_item, self.gram_answer = (np.concatenate(x) for x in zip(*shingles, strict=True)) if shingles else (np.zeros(0, _U),) * 3
        unique = np.unique(mix(self.gram ^ mix(self.gram_item.astype(_U))), return_index=True)[1]
        order = unique[np.argsort(self.gram[unique], kind="stable")]
        self.gram, self.gram_item, self.gram_answer = self.gram[order], self.gram_item[order].astype(np.int64), self.gram_answer[order].astype(bool)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.terms & _U((1 << 20) - 1)).astype(np.int64)] = True

    def candidates(self, hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, part) for all parts whose score in a passage reaches the threshold.

        ``place`` is the stride that each word is in; passage p has strides p and p + 1."""
        hit = np.flatnonzero(self.filter[(hashes & _U((1 << 20) - 1)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, hashes[hit]), max(0, len(self.terms) - 1))
        known = self.terms[term] == hashes[hit] if len(self.terms) else np.zeros(0, bool)
        term, place = term[known], place[hit[known]]
        strong = self.strong[term]
        # an upper bound for every passage, from terms that matter
        keys = np.unique(place[strong] << 32 | term[strong])
        bound = np.bincount(keys >> 32, self.best[keys & 0xFFFFFFFF], minlength=int(place.max()) + 3 if len(place) else 3)
        bound = bound + np.append(bound[1:], 0)
        alive = bound + self.slack >= THRESHOLD
        pick = lambda use: np.unique(np.concatenate([(place[use] - back)[ok] << 32 | term[use][ok] for back in (0, 1) for ok in [(place[use] >= back) & alive[place[use] - back]]]))
        keys = pick(strong)
        passage, term_of = keys >> 32, keys & 0xFFFFFFFF
        counts = self.block_first[term_of + 1] - self.block_first[term_of]
        at = ragged(self.block_first[term_of], counts)
        hit_blocks, own = np.unique(np.repeat(passage, counts) * self.blocks + self.block[at], return_inverse=True)
        open_ = hit_blocks[np.bincount(own, self.block_score[at], minlength=len(hit_blocks)) + self.slack >= THRESHOLD]
        alive = np.zeros(len(alive), bool)
        alive[open_ // self.blocks] = True
        keys = pick(np.ones(len(term), bool))
        passage, term_of = keys >> 32, keys & 0xFFFFFFFF
        counts = self.first[term_of + 1] - self.first[term_of]
        at, passage = ragged(self.first[term_of], counts), np.repeat(passage, counts)
        inside = np.isin(passage * self.blocks + self.part[at] // BLOCK, open_)
        found, own = np.unique(passage[inside] << 32 | self.part[at[inside]], return_inverse=True)
        good = np.bincount(own, self.score[at[inside]], minlength=len(found)) >= THRESHOLD
        return found[good] >> 32, found[good] & 0xFFFFFFFF

    def contained(self, text: np.ndarray, item: np.ndarray, words: Words) -> np.ndarray:
        """Whether each text has enough of the item's shingles."""
        good, last, windows = np.zeros(len(text), bool), -1, {}
        for i in range(len(text)):
            if text[i] != last:
                last, windows, own = text[i], {}, Spans(words.hashes[words.first[text[i]] : words.first[text[i] + 1]])
            size = self.sizes[item[i]]
            if size not in windows:
                windows[size] = own.windows(size)
            mine = self.gram_item == item[i]
            has = np.isin(self.gram[mine], windows[size])
            parts = [has[self.gram_answer[mine] == flag] for flag in (False, True)]
            good[i] = has.mean() >= OVERLAP and all(part.mean() >= PART_OVERLAP for part in parts if len(part))
        return good

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task: adds the items that each text has to its item_ids."""
        for batch in batches:
            before = batch.column("item_ids")
            rows, ids = [np.repeat(np.arange(batch.num_rows), before.value_lengths().to_numpy())], [before.flatten().to_numpy()]
            for row, _, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets)
                lengths = np.diff(words.first)
                strides = lengths // STRIDE + 2  # an unused one keeps texts apart
                first = np.cumsum(strides) - strides
                text = words.text_of()
                place = first[text] + (np.arange(len(text)) - words.first[text]) // STRIDE
                pairs = [np.zeros(0, np.int64)]
                for start in range(0, int(place[-1]) + 1 if len(place) else 0, STRIDES):  # the last stride overlaps
                    a, b = np.searchsorted(place, [start, start + STRIDES + 1])
                    passage, part = self.candidates(words.hashes[a:b], place[a:b] - start)
                    pairs.append((np.searchsorted(first, passage + start, "right") - 1) << 32 | self.whole[part])
                pairs = np.unique(np.concatenate(pairs))
                text, item = pairs >> 32, pairs & 0xFFFFFFFF
                good = self.contained(text, item, words)
                rows.append(text[good] + row)
                ids.append(self.ids[item[good]])
            of = np.concatenate(rows)
            limits = np.append(0, np.cumsum(np.bincount(of, minlength=batch.num_rows))).astype(np.int32)
            items = pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate(ids)[np.argsort(of, kind="stable")]))
            yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("text"), items], ["document", "text", "item_ids"])


def find_contaminated(documents: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row (``document``: a struct of all columns) with item_ids, the items of a
    benchmark that it holds.

    ``items`` has item_id, question and answer; those without words are skipped.  Null
    text is empty.  Each row has its own verdict, also without an id or with a repeated
    one.  An index holds about PARTS parts of items.  A larger benchmark is searched index by
    index, with a write to the shared folder after each, so what a task holds is bounded
    by one index and its longest item."""
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    found = documents.select(whole.alias("document"), F.col(f"`{text_column}`").cast("string").alias("text"), F.array().cast("array<long>").alias("item_ids"))
    items = items.select(F.col("item_id").cast("long"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("question", "answer")))
    parts = F.greatest(F.lit(1), F.floor((F.length("question") + F.length("answer")) / PART_CHARACTERS) - 1)
    n = items.agg(F.sum(parts)).first()[0] or 0
    shards = -(-2 * n // PARTS) if n > PARTS else 1
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard) if shards > 1 else items
        index = ItemIndex(sorted(tuple(r) for r in own.where("item_id is not null").collect()))
        found = found.mapInArrow(index.search, found.schema)
        if shard < shards - 1:
            folder = run_folder(documents.sparkSession, "benchmark-pass")
            found.write.parquet(folder)
            found = documents.sparkSession.read.schema(found.schema).parquet(folder)
    return found.select("document", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"))


def split_items(benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Items given as one text: the last sentence is the answer, the rest the question."""
    parts = lambda group: F.regexp_extract(F.col(text_column), r"(?s)^(.*[.!?]\s+)?(.*\S.*)$", group)
    return benchmark.select("item_id", parts(1).alias("question"), parts(2).alias("answer"))

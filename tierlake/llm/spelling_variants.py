"""Groups the spellings of a word: finds words one edit apart in a corpus' vocabulary.

Two words one edit apart share the first or the second half of either.  The search
takes a word's one half as it is and extends across the other, allowing one error, in an
FM-index over the vocabulary: an interval of suffix ranks stands for all places where the
part read so far occurs.  Leftward steps need the index of the words, rightward steps
that of the reversed words.

The vocabulary is dealt by halves, so that words which may match meet in one block and
each block's index stays small, however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import run_folder

#: Letters that words consist of: those of ASCII and Latin-1, and the two signs between.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words in a block's index, about.  Words of one half beyond that are split over blocks.
BLOCK_WORDS = 20_000
#: Words searched for at a time.
_QUERIES = 5_000


def letter_runs(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per word: the other columns of its document, and ``word``, with A-Z in lower case.

    Null text has no words."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text_column, "word")]
    text = F.translate(F.col(f"`{text_column}`"), _UPPER, _UPPER.lower())
    return documents.select(*others, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


class WordIndex:
    """An FM-index over words, each with a mark (0) before and after it."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.letters, text = np.unique(self.codes, return_inverse=True)
        size = self.size = len(text)
        # suffix ranks by doubling; all differ once two words in a row are compared
        rank, reach = text.astype(np.int64), 1
        while True:
            after = np.zeros(size, np.int64)
            after[: max(size - reach, 0)] = rank[reach:] + 1
            key = rank * (size + 1) + after
            self.places = np.argsort(key, kind="stable")
            ordered = key[self.places]
            rank = np.empty(size, np.int64)
            rank[self.places] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank.max() == size - 1:
                break
            reach *= 2
        self.before = text[self.places - 1]  # the first mark follows the last one, as in a ring
        self.steps = np.sort(self.before * size + np.arange(size))
        self.marks = np.flatnonzero(text == 0)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the parts with one more letter in front."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval number, letter) for every letter that occurs in front of each interval."""
        width, n = high - low, len(self.letters)
        wide = np.flatnonzero(width > n)
        narrow = np.flatnonzero(width <= n)
        ends = np.cumsum(width[narrow])
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low[narrow] - (ends - width[narrow]), width[narrow])
        pairs = np.unique(np.repeat(narrow, width[narrow]) * (n + 1) + self.before[rows])
        pairs = np.concatenate([pairs, (wide[:, None] * (n + 1) + np.arange(n)).ravel()])
        which, letter = pairs // (n + 1), pairs % (n + 1)
        inner = (letter > 0) & (letter < n)
        return which[inner], letter[inner]

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word of the index) for words that differ from a query by one inserted,
        deleted or replaced letter before its last ``exact`` letters."""
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.concatenate([[0], np.cumsum(lengths)])
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = np.minimum(np.searchsorted(self.letters, flat), len(self.letters) - 1)
        letters = np.where(self.letters[letters] == flat, letters, len(self.letters) + 1)  # unknown ones occur nowhere

        def step(query, left, low, high):
            low, high = self.extend(letters[first[query] + left - 1], low, high)
            found = high > low
            return query[found], left[found] - 1, low[found], high[found]

        join = lambda *states: tuple(np.concatenate(parts) for parts in zip(*states))
        query = np.arange(len(words))
        start = (query, lengths, np.zeros(len(words), np.int64), np.full(len(words), len(self.marks)))
        clean = tuple(part[:0] for part in start)  # read without an error so far, past the exact half
        wrong = clean  # read with one error
        results = []
        while len(start[0]) or len(clean[0]) or len(wrong[0]):
            ready = lengths[start[0]] - start[1] >= exact[start[0]]
            clean = join(clean, tuple(part[ready] for part in start))
            start = step(*(part[~ready] for part in start))
            complete = wrong[1] == 0
            query, _, low, high = (part[complete] for part in wrong)
            low, high = self.extend(np.zeros(len(low), np.int64), low, high)
            width = high - low
            ends = np.cumsum(width)
            rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - width), width)
            results.append((np.repeat(query, width), np.searchsorted(self.marks, self.places[rows])))
            wrong = step(*(part[~complete] for part in wrong))
            query, left, low, high = clean
            which, letter = self.branches(low, high)
            new = (query[which], left[which], *self.extend(letter, low[which], high[which]))
            more = left > 0
            replaced = (new[1] > 0) & (letter != letters[first[new[0]] + new[1] - 1])
            skip = lambda state, where: (state[0][where], state[1][where] - 1, state[2][where], state[3][where])
            wrong = join(wrong, new, skip(new, replaced), skip(clean, more))
            clean = step(*(part[more] for part in clean))
        query, word = join(*results)
        pairs = np.unique(query * len(self.marks) + word)
        return pairs // len(self.marks), pairs % len(self.marks)


def _nearest(key: tuple, block: pa.Table) -> pa.Table:
    """For each word that asks in this block: how many of its words are near, and the most frequent."""
    forward = key[0].as_py()  # the first half is exact: words are read from their ends
    turn = (lambda w: w[::-1]) if forward else (lambda w: w)
    asks = block.column("asks").to_numpy()
    text, counts, part, parts = (block.column(c).to_pylist() for c in ("word", "n", "part", "parts"))
    known = {text[i]: counts[i] for i in np.flatnonzero(~asks)}
    words = sorted(known)
    out = {"word": [], "n_near": [], "best_n": [], "best": []}
    index = WordIndex([turn(w) for w in words]) if words else None
    queries = np.flatnonzero(asks) if words else []
    for begin in range(0, len(queries), _QUERIES):
        ask = queries[begin : begin + _QUERIES]
        half = np.array([len(text[i]) // 2 if forward else len(text[i]) - len(text[i]) // 2 for i in ask])
        near: dict[int, list[str]] = {}
        for q, w in zip(*index.one_edit_away([turn(text[i]) for i in ask], half)):
            i, word = ask[q], words[w]
            h = len(text[i]) // 2
            # words that share the first half are found by the search that starts there
            if (forward or word[:h] != text[i][:h]) and (parts[i] == 1 or zlib.crc32(word.encode()) % parts[i] == part[i]):
                near.setdefault(i, []).append(word)
        for i, found in near.items():
            best = min(found, key=lambda w: (-known[w], w))
            for name, value in zip(out, (text[i], len(found), known[best], best)):
                out[name].append(value)
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())]))


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For words (word, n) that have near ones: ``n_near``, and ``best``, the most frequent
    of them, with its count ``best_n``; ties go to the first in code-point order.

    Words are near if one inserted, deleted or replaced letter turns one into the other.
    They must be distinct and have two letters or more."""
    length = F.char_length("word")
    sides = []
    for forward in (True, False):
        # how long the exact half of a word is, and of words a letter shorter or longer
        half = (lambda n: F.floor(n / 2)) if forward else (lambda n: F.ceil(n / 2))
        cut = (lambda h: F.substring("word", F.lit(1), h)) if forward else (lambda h: F.right("word", h))
        own = half(length).cast("int")
        halves = F.array_distinct(F.array(*(half(length + d).cast("int") for d in (-1, 0, 1))))
        stored = vocabulary.select("word", "n", F.explode(halves).alias("half"), F.lit(False).alias("asks"))
        both = stored.union(vocabulary.select("word", "n", own, F.lit(True)))
        sides.append(both.select(F.lit(forward).alias("forward"), "half", cut(F.col("half")).alias("shared"), "word", "n", "asks"))
    rows = sides[0].union(sides[1])
    keys = ["forward", "half", "shared"]
    crowded = rows.where("not asks").groupBy(*keys).count().where(F.col("count") > block_words)
    parts = F.coalesce(F.ceil(F.col("count") / block_words), F.lit(1)).cast("int")
    rows = rows.join(crowded, keys, "left").withColumn("parts", parts)
    # a stored word is in one part of a crowded half; one that asks goes to all parts
    own_part = F.pmod(F.crc32("word"), F.col("parts")).cast("int")
    dealt = rows.withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own_part))))
    blocks = 1 + vocabulary.count() // block_words
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(*keys, "part"), F.lit(blocks)))
    found = dealt.select("forward", "block", "word", "n", "asks", "part", "parts").groupBy("forward", "block").applyInArrow(
        _nearest, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best"))


def group_spellings(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence) with each word's usual spelling.

    Returns word, ``form`` (its most frequent near word, if that occurs ``ratio`` times as
    often or more; else null), ``root`` (the end of the chain of forms; the word itself if
    it has none), n, ``n_near`` and ``form_n``.  Words shorter than ``min_length`` or rarer
    than ``min_count`` are left out, null ones too."""
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "spellings")
    long_enough = words.where(F.char_length("word") >= min_length)
    long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    joined = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("best_n") >= ratio * F.col("n")
    joined.select(
        "word", F.when(usual, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # each pass doubles the steps taken; counts grow by the ratio, so chains are short
    links, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{step}")
        moved = spark.read.parquet(f"{folder}/roots-{step}")
        if moved.where("moved").isEmpty():
            break
        links, step = moved.drop("moved"), step + 1
    return forms.join(moved.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Near duplicates by weighted minhash over bags of shingles (BagMinHash).

A document is the bag of its five-word shingles.  Each shingle has Poisson
processes of points in time, one for each dyadic range of its count; points
above the count are thinned out.  The earliest point in each of M slots is the
signature: two signatures agree in a slot with the probability of the weighted
Jaccard similarity of the bags.  Bands of slots propose pairs, and the overlap of
the two bags decides.  Every proposed pair is compared, once, in the first band that
its two documents share: one by one in small buckets, and as products of matrices
between blocks of documents in large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.components import connected_components
from tierlake.llm.tokens import Spans, Words, mix, ragged, text_slices
from tierlake.session import run_folder

SHINGLE = 5
SIMILARITY = 0.8
#: Bands times rows is the signature's length.  At a similarity of 0.8 all bands
#: differ for 3 pairs in a million.
BANDS, ROWS = 24, 4
#: Members of the largest bucket whose pairs are listed one by one.
LISTED = 24
#: Documents, and words, in a block of a larger bucket.
BLOCK, BLOCK_WORDS = 1024, 1 << 20
#: Shingles in one product of matrices; pairs that share one of the rarer shingles, in
#: RARE pairs at most, are counted one by one.
COLUMNS, RARE = 2048, 64

_U = np.uint64
_STEP, _LEVEL = _U(0x9E3779B97F4A7C15), _U(0xD1B54A32D192ED03)


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of each distinct shingle.  A text of fewer words than a
    shingle has one, of all its words; one without words has none."""
    text = words.text_of()
    grams = Spans(words.hashes)
    whole = np.flatnonzero(text[: max(0, len(text) - SHINGLE + 1)] == text[SHINGLE - 1 :])
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    shingles = np.concatenate([grams.windows(SHINGLE)[whole], mix(grams.raw(words.first[short], words.first[short + 1]) + lengths[short].astype(_U))])
    texts = np.concatenate([text[whole], short])
    keys = mix(shingles ^ mix(texts.astype(_U) + _U(1)))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return texts[first], shingles[first], counts


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """The signature of each bag: slots' earliest points; infinite for an empty bag."""
    found = np.full(texts * slots, np.inf)
    weight = np.bincount(text, count, minlength=texts)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, count, seed = np.repeat(text, levels), np.repeat(count, levels), np.repeat(shingle, levels) + level.astype(_U) * _LEVEL
    floor = np.where(level > 0, 2.0 ** (level - 1), 0)
    rate = np.maximum(floor, 1)
    horizon, open_ = slots * (np.log(slots) + 8) / np.maximum(weight, 1), weight > 0
    while open_.any():
        use = open_[text]
        at = {"text": text[use], "seed": seed[use], "rate": rate[use], "floor": floor[use], "count": count[use]}
        time, step = np.zeros(use.sum()), 0
        while len(time):
            step += 1
            draw = mix(at["seed"] + _U(step * int(_STEP) & (1 << 64) - 1))
            time = time - np.log(((draw >> _U(24)).astype(np.float64) + 0.5) * 2.0**-40) / at["rate"]
            on = time < horizon[at["text"]]
            time, draw, at = time[on], draw[on], {k: v[on] for k, v in at.items()}
            slot = ((draw & _U(0xFFFFFF)) * _U(slots) >> _U(24)).astype(np.int64)
            place, when = at["text"] * slots + slot, time
            tall = at["floor"] > 0
            if tall.any():  # points above the count don't exist
                height = at["floor"] + at["rate"] * (mix(draw) >> _U(11)).astype(np.float64) * 2.0**-53
                real = ~tall | (height < at["count"])
                place, when = place[real], time[real]
            np.minimum.at(found, place, when)
        open_ &= np.isinf(found.reshape(texts, slots)).any(axis=1)
        horizon = horizon * 2
    return found.reshape(texts, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            words, n = Words(data, offsets), end - row
            spans = Spans(words.hashes)
            other = Spans(mix(words.hashes))
            same = [mix(s.raw(words.first[:-1], words.first[1:]) + np.diff(words.first).astype(_U)).view(np.int64) for s in (spans, other)]
            text, shingle, count = bags(words)
            weight = np.bincount(text, count, minlength=n)
            # one shingle more makes bags this small unlike, so they are similar only if they
            # are equal: one band holds all
            few = weight < SIMILARITY * (weight + 1) - 1e-9
            large = ~few[text]
            points = signatures(text[large], shingle[large], count[large], n).view(_U).reshape(n, BANDS, ROWS)
            bands = np.zeros((n, BANDS), _U)
            for i in range(ROWS):
                bands = mix(bands + points[:, :, i])
            total = np.zeros(n, _U)
            np.add.at(total, text, mix(shingle) * count.astype(_U))
            bands[few, 0] = mix(total[few])
            sizes = np.where(weight == 0, 0, np.where(few, 1, BANDS))
            values = bands[np.arange(BANDS) < sizes[:, None]].view(np.int64)
            limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[row:end], pa.array(np.diff(words.first)), *map(pa.array, same), pa.ListArray.from_arrays(pa.array(limits), pa.array(values))],
                ["doc_id", "n_words", "same", "same_too", "bands"],
            )


def _compare(similarity: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = 256  # pairs at a time
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                sides = []
                for name in ("text_a", "text_b"):
                    found = []
                    for row, _, data, offsets in text_slices(part.column(name)):
                        text, shingle, count = bags(Words(data, offsets))
                        found.append((text + row, shingle, count))
                    text, shingle, count = map(np.concatenate, zip(*found, strict=True))
                    sides.append((mix(shingle ^ mix(text.astype(_U))), text, count))
                (a, text, n), (b, text_b, m) = sides
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                size = lambda t, c: np.bincount(t, c, minlength=part.num_rows)
                shared = size(text[i], np.minimum(n[i], m[j]))
                alike = shared >= similarity * (size(text, n) + size(text_b, m) - shared) - 1e-9
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return task


def _shared(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The overlap of each bag of ``a`` with each of ``b``."""
    # the second of two equal shingles is an element of its own, so bags become sets
    level = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    element, text = mix(np.repeat(shingle, count) + level.astype(_U) * _LEVEL), np.repeat(text, count)
    column = np.unique(element, return_inverse=True)[1]
    sides = []
    for rows in (a, b):
        place = np.full(texts, -1)
        place[rows] = np.arange(len(rows))
        mine = place[text] >= 0
        sides.append((place[text[mine]], column[mine], len(rows)))
    (row_a, own_a, _), (row_b, own_b, _) = sides
    n_a, n_b = (np.bincount(own, minlength=len(column)) for own in (own_a, own_b))
    rare = n_a * n_b <= RARE
    order, first = np.argsort(own_a, kind="stable"), np.cumsum(n_a) - n_a
    few = np.flatnonzero(rare[own_b])
    at, times = ragged(first[own_b[few]], n_a[own_b[few]]), n_a[own_b[few]]
    pairs = row_a[order[at]] * len(b) + np.repeat(row_b[few], times)
    shared = np.bincount(pairs, minlength=len(a) * len(b)).reshape(len(a), len(b)).astype(np.float32)
    both = np.flatnonzero(~rare)
    for start in range(0, len(both), COLUMNS):
        part, factors = both[start : start + COLUMNS], []
        for row, own, n in sides:
            at = np.minimum(np.searchsorted(part, own), len(part) - 1)
            has = part[at] == own
            factor = np.zeros((n, len(part)), np.float32)
            factor[row[has], at[has]] = 1
            factors.append(factor)
        shared += factors[0] @ factors[1].T
    return shared


def _compare_blocks(similarity: float):
    def task(cell: pa.Table) -> pa.Table:
        """(node, root, n): n links of each node between two blocks of a bucket; nodes that
        these links connect have one root."""
        cell = cell.combine_chunks()
        column = lambda name: cell.column(name).to_numpy()
        bands = np.stack(column("bands"))
        a, b = (np.flatnonzero(column("own") == column(side)) for side in ("low", "high"))
        new = np.ones((len(a), len(b)), bool)  # not compared in an earlier band
        for i in range(column("band")[0]):
            new &= bands[a, i][:, None] != bands[b, i]
        a, b, new = a[new.any(axis=1)], b[new.any(axis=0)], new[new.any(axis=1)][:, new.any(axis=0)]
        nodes, node = np.unique(column("node"), return_inverse=True)
        link = np.zeros((len(nodes), len(nodes)), bool)
        if new.size:
            found = []
            for row, _, data, offsets in text_slices(cell.column("text").combine_chunks()):
                text, shingle, count = bags(Words(data, offsets))
                found.append((text + row, shingle, count))
            text, shingle, count = map(np.concatenate, zip(*found, strict=True))
            weight = np.bincount(text, count, minlength=len(node))
            shared = _shared(text, shingle, count, len(node), a, b)
            i, j = np.nonzero(new & (shared >= similarity * (weight[a][:, None] + weight[b] - shared) - 1e-9))
            link[node[a[i]], node[b[j]]] = True
            link |= link.T
            np.fill_diagonal(link, False)
        degree, root = link.sum(axis=1), np.full(len(nodes), -1)
        for start in np.flatnonzero(degree):
            reached = np.array([start] if root[start] < 0 else [], np.int64)
            while len(reached):
                root[reached] = start
                reached = np.flatnonzero(link[reached].any(axis=0) & (root < 0))
        has = degree > 0
        return pa.table({"node": nodes[has], "root": nodes[root[has]], "n": degree[has].astype(np.int64)})

    return task


def find_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, n_links) for every distinct id: documents of one class are
    linked by pairs whose bags of five-word shingles have a weighted Jaccard
    similarity of ``similarity`` or more; class_id is the smallest id.

    n_links counts the document's links to texts with other words.  Documents with
    equal words are one node and stand for their first.  Texts without words, and
    rows without an id, are classes of their own.  All pairs of a band's bucket are
    compared, so the time for a group of near copies grows with its square; the rows
    that are moved and stored grow with the number of its blocks."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id is not null")
    folder = run_folder(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    signed = stored(texts.mapInArrow(_sign, "doc_id long, n_words long, same long, same_too long, bands array<long>"), "signed")
    # equal words have equal bands, so the first will do
    first = stored(signed.where("n_words > 0").groupBy("same", "same_too").agg(F.min("doc_id").alias("node"), F.first("n_words").alias("size"), F.first("bands").alias("bands")), "first")
    members = first.select("node", "size", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("size").alias("words")).where("n > 1")
    near = stored(members.drop("size").join(buckets, ["band", "value"]), "near")
    wanted = stored(texts.join(near.select(F.col("node").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi").distinct(), "texts")

    small = near.where(F.col("n") <= LISTED).select("band", "value", "node")
    pairs = small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), ["band", "value"]).where("a < b").groupBy("a", "b").agg(F.min("band").alias("band"))
    for name in ("a", "b"):
        pairs = pairs.join(first.select(F.col("node").alias(name), F.col("bands").alias(f"bands_{name}")), name)
    before = lambda name: F.slice(f"bands_{name}", F.lit(1), F.col("band"))
    met = F.exists(F.zip_with(before("a"), before("b"), lambda x, y: x.eqNullSafe(y)), lambda same: same)  # in a large bucket
    pairs = stored(pairs.where(~met).select("a", "b").distinct(), "pairs")
    side = lambda name: wanted.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    listed = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare(similarity), "a long, b long").distinct(), "links")

    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("words") / BLOCK_WORDS))
    large = near.where(F.col("n") > LISTED).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    cells = large.select("band", "value", "node", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("band", "value", "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    cells = cells.join(first.select("node", "bands"), "node").join(wanted.withColumnRenamed("doc_id", "node"), "node")
    blocked = stored(cells.groupBy("band", "value", "low", "high").applyInArrow(_compare_blocks(similarity), "node long, root long, n long"), "blocks")

    classes = connected_components(listed.union(blocked.select("node", "root")))
    degree = listed.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).alias("n")).union(blocked.select("node", "n")).groupBy("node").agg(F.sum("n").alias("n_links"))
    by_node = first.drop("bands", "size").join(classes.withColumnRenamed("id", "node"), "node", "left").join(degree, "node", "left")
    found = signed.select("doc_id", "n_words", "same", "same_too").distinct().join(by_node, ["same", "same_too"], "left")
    alone = F.col("n_words") == 0
    return found.groupBy("doc_id").agg(
        F.min(F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "node"))).alias("class_id"),
        F.max(F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0)))).cast("long").alias("n_links"),
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class: the one with the smallest id.  Rows without an id stay."""
    gone = find_near_duplicates(documents, id_column, text_column).where("class_id <> doc_id").select("doc_id")
    return documents.join(gone, documents[id_column] == gone["doc_id"], "left_anti")

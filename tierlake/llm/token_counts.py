"""Token counts with a cache keyed by content and tokenizer.

Counts are stored under the SHA-256 of the text and that of the tokenizer's file.
A run encodes each distinct text that the cache lacks once and appends it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.tokens import SLICE_BYTES
from tierlake.session import path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
#: Distinct pieces of text whose counts a task remembers.
REMEMBERED = 300_000

#: A byte-level tokenizer never joins a character that isn't white space with a
#: space after it, so texts can be encoded in pieces cut there.
_PIECE = re.compile(r"\s*\S+(?:(?! )\s+\S+)*(?:(?! )\s+\Z)?|\s+")


@lru_cache(maxsize=2)
def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Counter:
    """Counts tokens; remembers short pieces of text, most of which recur."""

    def __init__(self, path: str):
        self.tokenizer, self.known = _load(path), {}

    def _encode(self, pieces: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        split = [_PIECE.findall(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in known})
        for i in range(0, len(new), 10_000):
            known.update(zip(new[i : i + 10_000], self._encode(new[i : i + 10_000]), strict=True))
        return [sum(map(known.__getitem__, pieces)) for pieces in split]


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each content of a batch once, so that copies don't meet in one task."""
    for batch in batches:
        seen = {content: i for i, content in enumerate(batch.column("content").to_pylist())}
        yield batch.take(pa.array(list(seen.values()), pa.int64()))


def _count_new(path: str, tokenizer: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, last = Counter(path), None
        for batch in batches:
            new = []
            for i, content in enumerate(batch.column("content").to_pylist()):
                if content != last:
                    new.append(i)
                last = content
            batch = batch.take(pa.array(new, pa.int64()))
            counts, held, size = [], [], 0
            lengths = pc.binary_length(batch.column("text")).to_pylist()
            for text, length in zip(batch.column("text"), lengths, strict=True):
                held.append(text.as_py())
                size += length
                if size > SLICE_BYTES:
                    counts += counter.count(held)
                    held, size = [], 0
            counts += counter.count(held)
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())], ["content", "tokenizer", "n_tokens"])

    return task


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts; none if the folder doesn't exist yet."""
    if path_exists(spark, folder):
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str, text_column: str = "text") -> DataFrame:
    """Every row (``document``: a struct of all columns) with n_bytes and n_tokens.

    Texts are encoded whole, by the tokenizer's own file and defaults, without added
    special tokens.  Null text is empty.  ``cache`` is a folder that all executors
    share; counts of texts that it lacks are appended to it."""
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    known = lambda: read_cache(spark, cache).where(F.col("tokenizer") == tokenizer)
    texts = documents.select(F.sha2(text, 256).alias("content"), text.alias("text"))
    (
        texts.mapInArrow(_distinct, "content string, text string")
        .join(known().select("content"), "content", "left_anti")
        .repartition("content").sortWithinPartitions("content")
        .mapInArrow(_count_new(tokenizer_path, tokenizer), CACHE_SCHEMA)
        .write.mode("append").parquet(cache)
    )
    # two runs at once may both have added a text
    counts = known().groupBy(F.col("content").alias("_content")).agg(F.min("n_tokens").alias("_n_tokens"))
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_content"))
    return packed.join(counts, "_content", "left").select("document", "n_bytes", F.col("_n_tokens").alias("n_tokens"))

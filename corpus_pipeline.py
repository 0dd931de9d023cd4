"""Cleans a corpus for training, stage by stage.

Each stage takes all documents that the one before kept and is written as Parquet
before the next begins.  The last one turns the texts into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import find_contaminated, split_items
from tierlake.llm.host_quality import judge_documents
from tierlake.llm.near_duplicates import drop_near_duplicates
from tierlake.llm.sentence_pieces import encode_documents
from tierlake.llm.substring_dedup import remove_repeated_passages
from tierlake.session import configure, run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule or come from a rejected host."""
    return judge_documents(docs).where("kept").select("document.*")


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; texts without any stay as they are,
    and documents of which nothing is left go."""
    found = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.where("n_removed = 0 or n_removed < n_words").select(*(columns.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    items = split_items(spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return find_contaminated(docs, items).where(F.size("item_ids") == 0).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the model in the folder TOKENIZER_DIR."""
    found = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("document.doc_id", "document.lang", "document.source", F.size("pieces").cast("long").alias("n_tokens"), "pieces")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_kind),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a data folder."""
    docs = configure(spark).read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

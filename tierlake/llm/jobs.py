"""Jobs over a data folder: each reads whole tables and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import find_contaminated, split_items
from tierlake.llm.host_quality import judge_documents
from tierlake.llm.near_duplicates import find_near_duplicates
from tierlake.llm.running_totals import running_totals
from tierlake.llm.sentence_pieces import encode_documents
from tierlake.llm.sharding import assign_shards
from tierlake.llm.source_mixing import mix_sources
from tierlake.llm.substring_dedup import remove_repeated_passages
from tierlake.llm.suffix_dedup import remove_repeated_strings
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.url_filter import judge_urls
from tierlake.session import configure, lake_folder

TOKEN_LIMIT = 1024
SHARDS = 24
#: Weights of the sources in code-point order, repeating; no source comes last.
MIX_WEIGHTS = [1, 2, 3]
#: Explicit URL rules.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return find_near_duplicates(_table(spark, data_dir, "documents", "doc_id", "text"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's pieces, and whether they give back its text."""
    found = encode_documents(_table(spark, data_dir, "documents", "doc_id", "text"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    text = F.coalesce("document.text", F.lit(""))
    return found.select("document.doc_id", F.size("pieces").cast("long").alias("n_tokens"), "pieces", (F.col("decoded") == F.replace(text, F.lit("\u2581"), F.lit(" "))).alias("restored"))


def strip_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    found = remove_repeated_strings(_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of documents before it."""
    found = remove_repeated_passages(_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, from the data folder's cache where it has them."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    found = count_tokens(documents, _tokenizer("byte_bpe_50k.json", tokenizer_dir), lake_folder(spark, data_dir, "token-counts"))
    return found.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of each document."""
    return judge_documents(_table(spark, data_dir, "documents", "doc_id", "source", "text")).select("document.doc_id", "*").drop("document")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document; shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = assign_shards(records, ["doc_id"], lake_folder(spark, data_dir, "slot-map"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judge_urls(_table(spark, data_dir, "pages", "page_id", "url"), URL_RULES).select("page.page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    found = find_contaminated(documents, split_items(_table(spark, data_dir, "benchmark", "item_id", "text")))
    return found.select("document.doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, as large as the corpus."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    records = _table(spark, data_dir, "documents", "doc_id", "source", "text").select("doc_id", "source", words.alias("size"))
    sources = _table(spark, data_dir, "documents", "source").distinct().withColumn("one", F.lit(1))
    ranked = running_totals(sources, [F.col("source").isNull(), F.col("source")], "one", "rank")
    weights = ranked.select("source", F.get(F.array(*map(F.lit, MIX_WEIGHTS)), ((F.col("rank") - 1) % len(MIX_WEIGHTS)).cast("int")).alias("weight"))
    mixed = mix_sources(records, weights, ["doc_id"])
    return mixed.select("record.doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish_times")).cast("long").alias("taken"), "finish_times")

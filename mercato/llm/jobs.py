"""Corpus jobs over the tables of a workload folder.

Each takes the session and the folder, reads ``documents.parquet`` (doc_id,
text, lang, source) or the table its docstring names, and returns one result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    bpe, decontamination, html_text, licences, perplexity, quality_rules as rules, ranked_search, repeats, secrets, sharding,
    simhash,
)
from mercato.sources.tables import table_path

#: Shards of the training corpus, all of one weight.
SHARD_WEIGHTS = [1.0] * 8
TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: numbers by kind, a digest of the basic kinds' spans, and all spans."""
    of_kind = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return secrets.find_secrets(documents(spark, tables_dir)).select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(of_kind(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least doc_id of its group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's figures under the quality rules, and whether it is kept."""
    return rules.judge_documents(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share",
    )


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that the corpus had before."""
    return repeats.remove_repeats(documents(spark, tables_dir)).drop("kept")


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity and whether it is kept, by a model of the documents that ``labels`` trusts."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return perplexity.classify_documents(documents(spark, tables_dir), labels)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, one row per document and item."""
    return decontamination.contaminated(
        documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard once there are nine."""
    return sharding.document_shards(documents(spark, tables_dir), SHARD_WEIGHTS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages.parquet``, with its length."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return html_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_definition() -> str:
    """The vocabulary file in the folder that the TOKENIZER_DIR variable names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of their decoded text."""
    return bpe.encode_documents(documents(spark, tables_dir), tokenizer_definition()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence text."""
    return licences.licence_matches(documents(spark, tables_dir), licences.known_licences(spark))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return ranked_search.ranked_documents(
        documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )

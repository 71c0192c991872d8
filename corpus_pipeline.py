"""Turn raw documents into clean token sequences, stage by stage.

Every stage takes the documents that the one before kept (columns doc_id, text,
lang, source, n_chars) and the folder of the other tables.  All but the last
return documents with the same columns.  Rows that share a doc_id are kept or
dropped together, except that equal rows become one; a NULL doc_id is never
taken for another document's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bpe, decontamination, jobs, perplexity, secrets, simhash
from mercato.session import discard_scratch, scratch_path
from mercato.sources.tables import table_path


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond what trusted documents of their language reach."""
    judged = perplexity.classify_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the least doc_id."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    rest = docs.join(copies, "doc_id", "left_anti").withColumn("__text_hash", F.xxhash64("text"))
    return rest.dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    return bpe.encode_documents(docs, jobs.tokenizer_definition()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_fluent),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of ``tables_dir``.

    Each stage's result is written below the shared checkpoint folder and read
    again; a stage's input is deleted once its output is written.
    """
    docs, written = jobs.documents(spark, tables_dir), None
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        if written:
            discard_scratch(spark, written)
        docs, written = spark.read.parquet(path), path
    return docs

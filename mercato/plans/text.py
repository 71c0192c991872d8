"""Word-count jobs over a folder of tables holding ``text_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import text
from mercato.sources import tables
from mercato.sources.files import text_scan


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_tokens(tables.text_lines(spark, tables_dir), "loose")


def word_tokens_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_tokens(tables.text_lines(spark, tables_dir), "alpha")


def word_tokens_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_tokens(tables.text_lines(spark, tables_dir), "raw")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_counts(tables.text_lines(spark, tables_dir), "alpha")



def text_file_word_counts(spark: SparkSession, text_dir: str) -> DataFrame:
    """Frequency tables of the plain text files in ``text_dir`` under the loose and alpha tokenizations."""
    return text.word_counts_by_mode(text_scan(spark, text_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.vocabulary_size(tables.text_lines(spark, tables_dir))


def top_words_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(tables.text_lines(spark, tables_dir), "loose", 20)


def top_words_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(tables.text_lines(spark, tables_dir), "alpha", 20)


def top_words_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words_sql(spark, tables.text_lines(spark, tables_dir), 20)


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count_report(spark, tables.text_lines(spark, tables_dir), 20)


def note_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.note_word_weights(tables.text_lines(spark, tables_dir))

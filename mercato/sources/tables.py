"""Readers for the Parquet tables of a workload folder.

A workload folder holds one ``<name>.parquet`` per table.  Every reader applies
the declared schema, so downstream operators see stable types.  Event times are
UTC: the session's time zone (``spark.sql.session.timeZone``) has to be UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_events")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")

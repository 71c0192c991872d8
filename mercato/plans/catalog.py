"""Catalog reconciliation jobs over ``purchases.parquet`` and ``products.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import catalog, events, names, prices
from mercato.operators.sales import enrich_sales
from mercato.sources import tables


def catalog_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_enrich(tables.purchases(spark, tables_dir), tables.products(spark, tables_dir))


def catalog_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_reconcile(tables.purchases(spark, tables_dir), tables.products(spark, tables_dir))


def known_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.known_product_sales(tables.purchases(spark, tables_dir), tables.products(spark, tables_dir))


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_sales(tables.purchases(spark, tables_dir), tables.products(spark, tables_dir))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unsold_products(tables.products(spark, tables_dir), tables.purchases(spark, tables_dir))


def union_sales_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export files, regular ones and corrections, as one table without repeated rows."""
    return catalog.union_sales_batches(tables.purchases(spark, tables_dir))


def parse_event_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.parse_event_attrs(tables.sale_events(spark, tables_dir))


def corrected_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.corrected_sales(tables.purchases(spark, tables_dir))


def watermark_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.watermark_coverage(tables.sale_events(spark, tables_dir))


def price_in_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_in_effect(tables.sale_events(spark, tables_dir), enrich_sales(tables.purchases(spark, tables_dir)))


def product_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.product_name_matches(tables.purchases(spark, tables_dir), tables.products(spark, tables_dir))

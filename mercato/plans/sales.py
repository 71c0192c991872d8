"""Sales report jobs over a folder of tables holding ``purchases.parquet``.

Each function reads the export with its declared schema, enriches it and
returns the report as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import calendar, customers, products, sales
from mercato.sources import tables


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.enrich_sales(tables.purchases(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_metrics(_sales(spark, tables_dir))


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales(spark, tables_dir)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_category(_sales(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_region(_sales(spark, tables_dir))


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.region_share(_sales(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.distinct_counts(tables.purchases(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_distinct_counts(tables.purchases(spark, tables_dir))


def sales_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_describe(_sales(spark, tables_dir))


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.executive_kpis(_sales(spark, tables_dir))


def sales_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_preview(tables.purchases(spark, tables_dir))


def filter_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.filter_sales(tables.purchases(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.calendar_columns(_sales(spark, tables_dir))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_trends(_sales(spark, tables_dir))



def monthly_category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_category_trends(_sales(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_growth(_sales(spark, tables_dir))


def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.weekday_pattern(_sales(spark, tables_dir))


def day_of_month_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.day_of_month_pattern(_sales(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_tiers(_metrics(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(_metrics(spark, tables_dir))


def customer_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_describe(_metrics(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers(_metrics(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products(_sales(spark, tables_dir))


def top_products_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_by_name(tables.purchases(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_performance(_sales(spark, tables_dir))


def product_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_rank(_sales(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_catalog(tables.purchases(spark, tables_dir))

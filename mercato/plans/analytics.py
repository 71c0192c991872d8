"""Analytics jobs over a folder of tables holding ``purchases.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import analytics, baskets, change_points, forecast, groups, quality, sequences, versions
from mercato.operators.sales import enrich_sales
from mercato.sources import tables


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_sales(tables.purchases(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cohort_retention(_sales(spark, tables_dir))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_anomalies(_sales(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rfm_scores(_sales(spark, tables_dir))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_rfm_scores(_sales(spark, tables_dir))


def daily_revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_revenue_series(_sales(spark, tables_dir))


def regional_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.regional_category_mix(_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(_sales(spark, tables_dir))


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality(tables.purchases(spark, tables_dir))


def copurchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.copurchase_pairs(tables.purchases(spark, tables_dir))


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_rules(tables.purchases(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_recommendations(tables.purchases(spark, tables_dir))


def month_close_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.month_close_revisions(_sales(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.revenue_forecast(_sales(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.purchase_sequences(_sales(spark, tables_dir))


def revenue_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.revenue_change_points(daily_revenue_series(spark, tables_dir))


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.product_groups(copurchase_pairs(spark, tables_dir))

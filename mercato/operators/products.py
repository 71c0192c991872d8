"""Product reports: rankings by units and revenue, performance by name, the derived catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.money import mean_money, rounded_quotient, to_money
from mercato.operators.summaries import Summary


_PRODUCT_KEYS = ("product_id", "product_name", "category")


def _finish_top_products(grouped: DataFrame, k: int = 10) -> DataFrame:
    return (
        grouped.select(
            *_PRODUCT_KEYS,
            F.col("qty_total").cast("bigint").alias("total_sold"),
            to_money("rev_total").alias("total_revenue"),
            F.col("rows").alias("num_transactions"),
        )
        .orderBy(F.desc_nulls_last("total_sold"), *[F.asc_nulls_first(c) for c in _PRODUCT_KEYS])
        .limit(k)
    )


TOP_PRODUCTS = Summary(_PRODUCT_KEYS, ("qty_total", "rev_total", "rows"), _finish_top_products)


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product_id, product_name, category) groups with the most units sold.

    Ranked by units, not revenue; ties are broken by the keys, NULL first.
    """
    return Summary(TOP_PRODUCTS.keys, TOP_PRODUCTS.measures, lambda g: _finish_top_products(g, k)).run(sales)


TOP_PRODUCTS_SQL = osql.with_sales(
    """SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS total_sold,
       CAST(sum(rev) AS DOUBLE) AS total_revenue, count(*) AS num_transactions
FROM sales GROUP BY ALL
ORDER BY total_sold DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
         category ASC NULLS FIRST
LIMIT 10"""
)


def top_products_by_name(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most units sold, merging ids that share a name."""
    return (
        purchases.groupBy("product_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_sold"))
        .orderBy(F.desc_nulls_last("total_sold"), F.asc_nulls_first("product_name"))
        .limit(k)
    )


TOP_PRODUCTS_BY_NAME_SQL = """SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM purchases GROUP BY product_name
ORDER BY total_sold DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10"""


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (category, product_name): sales, units, revenue, mean price, mean units per sale.

    Grouped by name, not id, so ids sharing a name are merged.  The mean price
    is over rows, not weighted by quantity.
    """
    return PRODUCT_PERFORMANCE.run(sales)


def _performance_columns(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "category",
        "product_name",
        F.col("rows").alias("num_sales"),
        F.col("qty_total").cast("bigint").alias("total_quantity"),
        to_money("rev_total").alias("total_revenue"),
        mean_money("price_total", "price_n").alias("avg_price"),
        rounded_quotient("qty_total", "qty_n").alias("avg_quantity_per_sale"),
    )


def _finish_product_performance(grouped: DataFrame) -> DataFrame:
    return _performance_columns(grouped).orderBy(
        F.asc_nulls_first("category"), F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_name")
    )


_PERFORMANCE_MEASURES = ("rows", "qty_total", "qty_n", "rev_total", "price_total", "price_n")
PRODUCT_PERFORMANCE = Summary(("category", "product_name"), _PERFORMANCE_MEASURES, _finish_product_performance)


def _performance_rows(sales: DataFrame) -> DataFrame:
    return Summary(("category", "product_name"), _PERFORMANCE_MEASURES, _performance_columns).run(sales)


PRODUCT_PERFORMANCE_BODY = f"""SELECT category, product_name, count(*) AS num_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       {osql.rounded_quotient('sum(CAST(price AS DECIMAL(18,2)))', 'count(price)')} AS avg_price,
       {osql.rounded_quotient('sum(quantity)', 'count(quantity)')} AS avg_quantity_per_sale
FROM sales GROUP BY category, product_name"""
PRODUCT_PERFORMANCE_SQL = osql.with_sales(
    f"""{PRODUCT_PERFORMANCE_BODY}
ORDER BY category ASC NULLS FIRST, total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST"""
)


def product_rank(sales: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` product names by revenue within each category, with ``rank``.

    Equal revenues share a rank and the next rank skips, so a category may
    return more than ``k`` rows.  The window runs over the per-name aggregate,
    partitioned by category.
    """
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_revenue"))
    return (
        _performance_rows(sales)
        .select("category", "product_name", "total_revenue", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= k)
    )


PRODUCT_RANK_SQL = osql.with_sales(
    f"""SELECT * FROM (
SELECT category, product_name, total_revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM ({PRODUCT_PERFORMANCE_BODY})) WHERE rank <= 3"""
)


def product_catalog(purchases: DataFrame) -> DataFrame:
    """The product dimension derived from sold rows: one row per (id, name, category), lowest price."""
    return purchases.groupBy("product_id", "product_name", "category").agg(
        F.min("price").alias("base_price")
    )


PRODUCT_CATALOG_SQL = """SELECT product_id, product_name, category, min(price) AS base_price
FROM purchases GROUP BY ALL"""

"""Sales enrichment and the headline sales reports.

Every report takes the enriched sales table (:func:`enrich_sales`).  Group keys
are used exactly as stored: case, white space and accents matter, and NULL is a
group of its own.  Money is summed in exact cents and means are rounded half
away from zero (:mod:`mercato.functions.money`).  Sorted reports break ties on
their keys so the order is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.dates import parse_day
from mercato.functions.money import cents, line_cents, line_revenue, mean_money, rounded_quotient, to_money
from mercato.operators.summaries import Summary

PURCHASE_COLUMNS = (
    "transaction_id", "date", "customer_id", "product_id", "product_name",
    "category", "quantity", "price", "region", "source_file",
)


def enrich_sales(purchases: DataFrame) -> DataFrame:
    """Type the sale day and add ``revenue = quantity * price``.

    ``date`` becomes the day it names when it is a real day written yyyy-MM-dd
    (surrounding white space ignored) and NULL otherwise; the row is kept either
    way.  ``revenue`` is computed in exact cents and is NULL when quantity or
    price is NULL.  Works on batch and streaming DataFrames alike.
    """
    return purchases.withColumns(
        {
            "date": parse_day("date"),
            "revenue": line_revenue("quantity", "price"),
        }
    )


ENRICH_SALES_SQL = osql.with_sales(
    "SELECT * EXCLUDE (rev) FROM sales"
)


def _money_measures() -> list:
    """Exact revenue total in cents and the number of rows with a revenue.

    Revenue is recomputed in cents from quantity and price, which is what the
    enriched ``revenue`` column holds, without going through the double.
    """
    rev = line_cents()
    return [F.sum(rev).alias("rev_total"), F.count(rev).alias("rev_n")]


def _finish_revenue_by_category(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "category",
        to_money("rev_total").alias("total_revenue"),
        F.col("rows").alias("num_transactions"),
        mean_money("rev_total", "rev_n").alias("avg_revenue"),
        F.col("qty_total").cast("bigint").alias("total_quantity"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))


REVENUE_BY_CATEGORY = Summary(("category",), ("rev_total", "rows", "rev_n", "qty_total"), _finish_revenue_by_category)


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, mean revenue and units per category, largest revenue first."""
    return REVENUE_BY_CATEGORY.run(sales)


REVENUE_BY_CATEGORY_SQL = osql.with_sales(
    f"""SELECT category,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       count(*) AS num_transactions,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS FIRST"""
)


def _finish_sales_by_region(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "region",
        F.col("rows").alias("num_transactions"),
        to_money("rev_total").alias("total_revenue"),
        mean_money("rev_total", "rev_n").alias("avg_transaction_value"),
        F.col("qty_total").cast("bigint").alias("total_items_sold"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("region"))


SALES_BY_REGION = Summary(("region",), ("rows", "rev_total", "rev_n", "qty_total"), _finish_sales_by_region)


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, mean transaction value and units per region, largest revenue first."""
    return SALES_BY_REGION.run(sales)


SALES_BY_REGION_SQL = osql.with_sales(
    f"""SELECT region,
       count(*) AS num_transactions,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_transaction_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM sales GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS FIRST"""
)


def region_share(sales: DataFrame) -> DataFrame:
    """Each region's revenue and its percentage of the grand total.

    The grand total is taken over the per-region totals, which are few, with a
    window over the aggregated rows: the fact table itself is scanned once.
    """
    grouped = sales.groupBy("region").agg(F.sum(line_cents()).alias("rev_total"))
    grand = F.sum("rev_total").over(Window.partitionBy())
    return grouped.select(
        "region",
        to_money("rev_total").alias("total_revenue"),
        rounded_quotient(F.col("rev_total") * 100, grand).alias("percentage"),
    )


REGION_SHARE_SQL = osql.with_sales(
    f"""SELECT region, CAST(r AS DOUBLE) AS total_revenue,
       {osql.rounded_quotient('r * 100', 'g')} AS percentage
FROM (SELECT region, sum(rev) AS r, sum(sum(rev)) OVER () AS g FROM sales GROUP BY region)"""
)


def _distinct_with_null(c: str):
    """Distinct values of ``c``, NULL counting as one value when present."""
    return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def distinct_counts(purchases: DataFrame) -> DataFrame:
    """One-row profile: rows and distinct customers, products, categories and regions."""
    return purchases.agg(
        F.count(F.lit(1)).alias("num_rows"),
        _distinct_with_null("customer_id").cast("bigint").alias("num_customers"),
        _distinct_with_null("product_id").cast("bigint").alias("num_products"),
        _distinct_with_null("category").cast("bigint").alias("num_categories"),
        _distinct_with_null("region").cast("bigint").alias("num_regions"),
    )


def _sql_distinct_with_null(c: str) -> str:
    return f"count(DISTINCT {c}) + coalesce(max(CAST({c} IS NULL AS INTEGER)), 0)"


DISTINCT_COUNTS_SQL = f"""SELECT count(*) AS num_rows,
       CAST({_sql_distinct_with_null('customer_id')} AS BIGINT) AS num_customers,
       CAST({_sql_distinct_with_null('product_id')} AS BIGINT) AS num_products,
       CAST({_sql_distinct_with_null('category')} AS BIGINT) AS num_categories,
       CAST({_sql_distinct_with_null('region')} AS BIGINT) AS num_regions
FROM purchases"""


# Relative standard deviation of the HyperLogLog sketches: lgConfigK 16 gives
# about 0.4%, so 5% is more than ten deviations; small sets are counted exactly.
SKETCH_LG_K = 16


def approx_distinct_counts(purchases: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Fast one-row profile with estimated distinct non-NULL values per column.

    HyperLogLog sketches merge map-side, so the cost stays one pass with a fixed
    few kilobytes of state per task however many distinct values there are.
    Sketches skip empty strings, which therefore count separately as one value.
    """
    def estimate(c: str):
        empty = F.coalesce(F.max((F.col(c) == "").cast("int")), F.lit(0))
        return (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)) + empty).cast("bigint")

    return purchases.agg(
        F.count(F.lit(1)).alias("num_rows"),
        estimate("customer_id").alias("num_customers"),
        estimate("product_id").alias("num_products"),
        estimate("category").alias("num_categories"),
        estimate("region").alias("num_regions"),
    )


def _describe(df: DataFrame, columns: dict) -> DataFrame:
    """count, mean, sample standard deviation, min and max of several columns, one row each.

    ``columns`` maps an output name to a pair ``(value, exact_total)``: the column
    as double and, when available, its exact sum as a double-valued column
    expression, so the mean is not subject to the order of floating-point additions.
    """
    aggs, rows = [], []
    for i, (name, (value, total)) in enumerate(columns.items()):
        aggs += [
            F.count(value).alias(f"c{i}"),
            (total if total is not None else F.sum(value)).alias(f"t{i}"),
            F.stddev_samp(value).alias(f"s{i}"),
            F.min(value).alias(f"lo{i}"),
            F.max(value).alias(f"hi{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.try_divide(F.col(f"t{i}").cast("double"), F.col(f"c{i}")).alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").cast("double").alias("min"),
                F.col(f"hi{i}").cast("double").alias("max"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def sales_describe(sales: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of quantity, price and revenue."""
    return _describe(
        sales,
        {
            "quantity": (F.col("quantity").cast("double"), F.sum("quantity")),
            "price": (F.col("price"), to_money(F.sum(cents("price")))),
            "revenue": (F.col("revenue"), to_money(F.sum(line_cents()))),
        },
    )


def _sql_describe(source: str, columns: dict) -> str:
    parts = []
    for name, (value, total) in columns.items():
        parts.append(
            f"""SELECT '{name}' AS column_name, count({value}) AS count,
       CAST({total} AS DOUBLE) / count({value}) AS mean,
       stddev_samp({value}) AS stddev,
       CAST(min({value}) AS DOUBLE) AS min, CAST(max({value}) AS DOUBLE) AS max
FROM {source}"""
        )
    return "\nUNION ALL\n".join(parts)


SALES_DESCRIBE_SQL = osql.with_sales(
    _sql_describe(
        "sales",
        {
            "quantity": ("CAST(quantity AS DOUBLE)", "sum(quantity)"),
            "price": ("price", "sum(CAST(price AS DECIMAL(18,2)))"),
            "revenue": ("revenue", "sum(rev)"),
        },
    )
)


def executive_kpis(sales: DataFrame) -> DataFrame:
    """One-row summary: total revenue, transactions, mean ticket, distinct customers and products.

    One aggregation replaces five separate actions.  The mean ticket is per row,
    over non-NULL revenues; customers and products count NULL as one value.
    """
    return sales.agg(
        *_money_measures(),
        F.count(F.lit(1)).alias("total_transactions"),
        _distinct_with_null("customer_id").cast("bigint").alias("num_customers"),
        _distinct_with_null("product_id").cast("bigint").alias("num_products"),
    ).select(
        to_money("rev_total").alias("total_revenue"),
        "total_transactions",
        mean_money("rev_total", "rev_n").alias("avg_ticket"),
        "num_customers",
        "num_products",
    )


EXECUTIVE_KPIS_SQL = osql.with_sales(
    f"""SELECT CAST(sum(rev) AS DOUBLE) AS total_revenue,
       count(*) AS total_transactions,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_ticket,
       CAST({_sql_distinct_with_null('customer_id')} AS BIGINT) AS num_customers,
       CAST({_sql_distinct_with_null('product_id')} AS BIGINT) AS num_products
FROM sales"""
)


def sales_preview(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a reproducible order: every column ascending, NULL first.

    Planned as a top-k (each task keeps its best ``n`` rows), not as a full sort.
    """
    return purchases.orderBy(*[F.asc_nulls_first(c) for c in purchases.columns]).limit(n)


SALES_PREVIEW_SQL = (
    "SELECT * FROM purchases ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in PURCHASE_COLUMNS)
    + " LIMIT 10"
)


def filter_sales(
    purchases: DataFrame,
    min_price: float = 100.0,
    columns: tuple[str, ...] = ("transaction_id", "customer_id", "product_id", "price"),
    predicate=None,
) -> DataFrame:
    """Rows with a price strictly above ``min_price``, projected to ``columns``.

    ``predicate``, a Column or SQL condition, replaces the price rule when
    given.  Both the predicate and the projection reach the Parquet scan.
    """
    condition = F.col("price") > F.lit(min_price) if predicate is None else predicate
    if isinstance(condition, str):
        condition = F.expr(condition)
    return purchases.where(condition).select(*columns)


FILTER_SALES_SQL = (
    "SELECT transaction_id, customer_id, product_id, price FROM purchases WHERE price > 100"
)

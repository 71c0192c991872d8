"""Per-customer metrics, tiers and the customer rankings.

Rows with a NULL customer_id (guest checkouts) form one group of their own.
The reseller account that holds a large share of all rows is a single hot key:
every aggregation here is partial on the map side, so the hot key is reduced
to one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.money import cents, mean_money, to_money
from mercato.operators.sales import _describe, _sql_describe
from mercato.operators.summaries import Summary

# Spend thresholds of the VIP, Premium and Regular tiers.
DEFAULT_THRESHOLDS = (5000.0, 2000.0, 500.0)
TIER_NAMES = ("VIP", "Premium", "Regular")
BASIC = "Basic"


def _finish_customer_metrics(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "customer_id",
        F.col("rows").alias("num_purchases"),
        to_money("rev_total").alias("total_spent"),
        mean_money("rev_total", "rev_n").alias("avg_ticket"),
        F.col("last_day").alias("last_purchase"),
    )


CUSTOMER_METRICS = Summary(("customer_id",), ("rows", "rev_total", "rev_n", "last_day"), _finish_customer_metrics)


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Per customer: purchases, total and mean spend (rounded to cents), last day bought."""
    return CUSTOMER_METRICS.run(sales)


CUSTOMER_METRICS_BODY = f"""SELECT customer_id, count(*) AS num_purchases,
       CAST(sum(rev) AS DOUBLE) AS total_spent,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_ticket,
       max(date) AS last_purchase
FROM sales GROUP BY customer_id"""
CUSTOMER_METRICS_SQL = osql.with_sales(CUSTOMER_METRICS_BODY)


def tier(total_spent, thresholds=DEFAULT_THRESHOLDS):
    """Tier of a rounded total spend: the first threshold it reaches, else Basic (NULL too)."""
    expr = None
    for name, limit in zip(TIER_NAMES, thresholds):
        cond = F.col(total_spent) >= F.lit(float(limit))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(BASIC)


def customer_tiers(metrics: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """customer_id, total_spent and segment for every row of :func:`customer_metrics`."""
    return metrics.select("customer_id", "total_spent", tier("total_spent", thresholds).alias("segment"))


def _sql_tier(thresholds=DEFAULT_THRESHOLDS) -> str:
    whens = " ".join(
        f"WHEN total_spent >= {float(t)} THEN '{n}'" for n, t in zip(TIER_NAMES, thresholds)
    )
    return f"CASE {whens} ELSE '{BASIC}' END"


CUSTOMER_TIERS_SQL = osql.with_sales(
    f"""SELECT customer_id, total_spent, {_sql_tier()} AS segment
FROM ({CUSTOMER_METRICS_BODY})"""
)


def customer_segments(metrics: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Tier sizes and mean spend, highest mean first; tiers without customers are absent."""
    spent = cents("total_spent")
    return (
        customer_tiers(metrics, thresholds)
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.sum(spent).alias("spent_total"),
            F.count(spent).alias("spent_n"),
        )
        .select(
            "segment",
            "num_customers",
            mean_money("spent_total", "spent_n").alias("avg_spent"),
        )
        .orderBy(F.desc_nulls_last("avg_spent"), F.asc("segment"))
    )


CUSTOMER_SEGMENTS_SQL = osql.with_sales(
    f"""SELECT segment, count(*) AS num_customers,
       {osql.rounded_quotient('sum(CAST(total_spent AS DECIMAL(18,2)))', 'count(total_spent)')} AS avg_spent
FROM (SELECT {_sql_tier()} AS segment, total_spent FROM ({CUSTOMER_METRICS_BODY}))
GROUP BY segment ORDER BY avg_spent DESC NULLS LAST, segment"""
)


def customer_describe(metrics: DataFrame) -> DataFrame:
    """Statistics of the per-customer purchase count, total spend and mean ticket."""
    return _describe(
        metrics,
        {
            "num_purchases": (F.col("num_purchases").cast("double"), F.sum("num_purchases")),
            "total_spent": (F.col("total_spent"), to_money(F.sum(cents("total_spent")))),
            "avg_ticket": (F.col("avg_ticket"), to_money(F.sum(cents("avg_ticket")))),
        },
    )


CUSTOMER_DESCRIBE_SQL = osql.with_sales(
    "SELECT * FROM (WITH m AS ("
    + CUSTOMER_METRICS_BODY
    + ")\n"
    + _sql_describe(
        "m",
        {
            "num_purchases": ("CAST(num_purchases AS DOUBLE)", "sum(num_purchases)"),
            "total_spent": ("total_spent", "sum(CAST(total_spent AS DECIMAL(18,2)))"),
            "avg_ticket": ("avg_ticket", "sum(CAST(avg_ticket AS DECIMAL(18,2)))"),
        },
    )
    + ")"
)


def top_customers(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers who spent the most; ties broken by customer_id, NULL first."""
    return metrics.orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("customer_id")).limit(k)


TOP_CUSTOMERS_SQL = osql.with_sales(
    f"""SELECT * FROM ({CUSTOMER_METRICS_BODY})
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 20"""
)

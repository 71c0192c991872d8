"""Data-quality rules over the raw sales export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import is_invalid_day
from mercato.operators.sales import PURCHASE_COLUMNS


def data_quality(purchases: DataFrame) -> DataFrame:
    """``rule, violations`` for every rule, zero counts included.

    Rules: ``null_<column>`` per column, ``invalid_date``, ``nonpositive_quantity``,
    ``nonpositive_price``, ``repeated_row`` (rows minus distinct rows) and
    ``repeated_transaction_id`` (rows minus distinct ids).  The export is read
    once: equal rows are counted first, map-side, then the rows of each
    transaction id, and the rules are sums over those counts.
    """
    row_rules = {f"null_{c}": F.col(c).isNull() for c in purchases.columns}
    row_rules["invalid_date"] = is_invalid_day("date")
    row_rules["nonpositive_quantity"] = F.col("quantity") <= 0
    row_rules["nonpositive_price"] = F.col("price") <= 0
    copies = F.col("__copies")
    distinct_rows = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = distinct_rows.groupBy("transaction_id").agg(
        *[F.sum(F.when(broken, copies).otherwise(0)).alias(rule) for rule, broken in row_rules.items()],
        F.sum(copies - 1).alias("repeated_row"),
        (F.sum(copies) - 1).alias("repeated_transaction_id"),
    )
    rules = [*row_rules, "repeated_row", "repeated_transaction_id"]
    totals = per_id.agg(*[F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in rules])
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules]))
    )


DATA_QUALITY_SQL = (
    "SELECT rule, CAST(violations AS BIGINT) AS violations FROM (\n"
    + "\nUNION ALL\n".join(
        [f"SELECT 'null_{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM purchases"
         for c in PURCHASE_COLUMNS]
        + [
            r"SELECT 'invalid_date', count(*) FILTER (WHERE date IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(date, '^[\s\v]*(\d{4}-\d{2}-\d{2})[\s\v]*$', 1), '') AS DATE) IS NULL) FROM purchases",
            "SELECT 'nonpositive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM purchases",
            "SELECT 'nonpositive_price', count(*) FILTER (WHERE price <= 0) FROM purchases",
            "SELECT 'repeated_row', (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))",
            "SELECT 'repeated_transaction_id', (SELECT count(*) FROM purchases) - (SELECT count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) FROM purchases)",
        ]
    )
    + ")"
)

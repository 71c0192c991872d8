"""DuckDB expressions shared by the reference SQL kept next to each query.

The reference SQL states, independently of the Spark code, what each query
returns; tests run it in DuckDB over the same tables and compare.  These helpers
spell out the exact-cents rules of :mod:`mercato.functions.money` in DuckDB.
"""

from __future__ import annotations


def rounded_quotient(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as DOUBLE."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    unit = 10**scale
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {unit} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {unit} END)"
    )


# The sales export typed: the day parsed strictly, revenue in exact cents.
ENRICHED_SALES = r"""
SELECT transaction_id,
       TRY_CAST(NULLIF(regexp_extract(date, '^[\s\v]*(\d{4}-\d{2}-\d{2})[\s\v]*$', 1), '') AS DATE) AS date,
       customer_id, product_id, product_name, category, quantity, price, region, source_file,
       CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS DOUBLE) AS revenue,
       CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS rev
FROM purchases
"""


def with_sales(body: str) -> str:
    """Prefix ``body`` with a ``sales`` CTE holding the enriched export."""
    return f"WITH sales AS ({ENRICHED_SALES})\n{body}"

"""Sales whose transactions were delivered more than once: the trusted table, and what changed after a month's close.

Late files and corrections deliver a transaction id again; the row of its last
file is the valid one.  Rows of one file that share a transaction id are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.money import line_cents, to_money
from mercato.operators.sales import enrich_sales
from mercato.session import dealt_out, stored


def tidy_spaces(text: Column) -> Column:
    """``text`` without outer white space, inner runs of it as one space; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def usual_spellings(texts: DataFrame, column: str) -> DataFrame:
    """``folded, usual``: of the spellings that differ only in case, the most frequent, then the lowest one."""
    counts = texts.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.groupBy(F.lower(column).alias("folded")).agg(
        F.min_by(column, F.struct(-F.col("count"), F.col(column))).alias("usual")
    )


def clean_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per transaction as its last file states it, with catalog names, tidy regions and typed date and revenue.

    ``problems`` lists what makes a row unusable (no valid date, no quantity, no
    price) and is empty for the others; ``delivered`` then holds the row's
    original values and is NULL for the others.  Product name and category are
    the catalog's, or the row's own where the catalog has none.
    """
    last = purchases.groupBy("transaction_id").agg(
        F.max_by(F.struct(*purchases.columns), "source_file").alias("delivered")
    )
    typed = enrich_sales(last.select("delivered.*", "delivered"))
    problems = F.array_compact(F.array(
        F.when(F.col("date").isNull(), "no valid date"),
        F.when(F.col("quantity").isNull(), "no quantity"),
        F.when(F.col("price").isNull(), "no price"),
    ))
    catalog = products.select(
        "product_id", F.col("product_name").alias("catalog_name"), F.col("category").alias("catalog_category")
    )
    # Stored, so that Spark knows how few regions there are and doesn't gather the sales of each in one task.
    regions = stored(usual_spellings(purchases.select(tidy_spaces(F.col("region")).alias("region")), "region"), "regions")
    joined = typed.join(catalog, "product_id", "left").join(
        regions, F.lower(tidy_spaces(F.col("region"))) == F.col("folded"), "left"
    )
    cleaned = {
        "product_name": F.coalesce("catalog_name", "product_name"),
        "category": F.coalesce("catalog_category", "category"),
        "region": F.col("usual"),
        "problems": problems,
        "delivered": F.when(F.size(problems) > 0, F.col("delivered")),
    }
    return joined.withColumns(cleaned).select(*purchases.columns, "revenue", "problems", "delivered")


CLEAN_SALES_SQL = osql.with_sales(
    r""", r AS (SELECT *, NULLIF(trim(regexp_replace(region,
    '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS tidy FROM sales),
u AS (SELECT lower(tidy) AS folded, first(tidy ORDER BY n DESC, tidy) AS usual
      FROM (SELECT tidy, count(*) AS n FROM r WHERE tidy IS NOT NULL GROUP BY tidy) GROUP BY lower(tidy)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC) = 1)
SELECT transaction_id, date, customer_id, l.product_id, coalesce(c.product_name, l.product_name) AS product_name,
       coalesce(c.category, l.category) AS category, quantity, price, usual AS region, source_file, revenue
FROM l LEFT JOIN products c ON c.product_id = l.product_id LEFT JOIN u ON u.folded = lower(tidy)
WHERE date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL"""
)


def month_close_revisions(sales: DataFrame) -> DataFrame:
    """Each month's sales and revenue as known at its last day, and as known now.

    A file is known from its load day on, the day in ``exports/<day>/``; one
    without a real day comes after all others.  A version of a transaction
    counts at its month's close if it was loaded by then and the next one was
    not, so one window over a transaction's few versions settles both states.
    """
    load_day = F.regexp_extract("source_file", r"^exports/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    delivered = sales.select("transaction_id", "source_file", "date", line_cents().alias("cents"), load_day.alias("load_day"))
    versions = dealt_out(delivered, "transaction_id").dropDuplicates(["transaction_id", "source_file"])
    in_order = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_last("load_day"), "source_file")
    close = F.last_day("date")
    states = versions.select(
        "date",
        "cents",
        ((F.col("load_day") <= close) & F.coalesce(F.lead("load_day").over(in_order) > close, F.lit(True))).alias("known"),
        F.lead("source_file").over(in_order).isNull().alias("valid"),
    ).select("date", "cents", F.coalesce("known", F.lit(False)).alias("at_close"), F.col("valid").alias("now"))
    measures = []
    for state in ("at_close", "now"):
        revenue = F.coalesce(F.sum(F.when(F.col(state), F.col("cents"))), F.lit(0))
        measures += [F.count_if(state).alias(f"sales_{state}"), to_money(revenue).alias(f"revenue_{state}")]
    return (
        states.where(F.col("date").isNotNull() & (F.col("at_close") | F.col("now")))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*measures)
    )


MONTH_CLOSE_REVISIONS_SQL = osql.with_sales(
    r""", v AS (SELECT DISTINCT ON (transaction_id, source_file) *, last_day(date) AS close,
             TRY_CAST(NULLIF(regexp_extract(source_file, '^exports/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS load_day FROM sales),
m AS (SELECT DISTINCT close AS month_end FROM v WHERE close IS NOT NULL),
s AS (SELECT * FROM m JOIN v ON load_day <= month_end
      QUALIFY row_number() OVER (PARTITION BY month_end, transaction_id ORDER BY load_day DESC, source_file DESC) = 1),
a AS (SELECT close, count(*) AS n, coalesce(sum(rev), 0) AS rev FROM s WHERE close = month_end GROUP BY close),
p AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_day DESC NULLS FIRST, source_file DESC) = 1),
b AS (SELECT close, count(*) AS n, coalesce(sum(rev), 0) AS rev FROM p WHERE close IS NOT NULL GROUP BY close)
SELECT CAST(year(close) AS INTEGER) AS year, CAST(month(close) AS INTEGER) AS month,
       coalesce(a.n, 0) AS sales_at_close, CAST(coalesce(a.rev, 0) AS DOUBLE) AS revenue_at_close,
       coalesce(b.n, 0) AS sales_now, CAST(coalesce(b.rev, 0) AS DOUBLE) AS revenue_now
FROM a FULL JOIN b USING (close)"""
)

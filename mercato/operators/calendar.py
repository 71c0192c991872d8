"""Calendar columns and the time-based sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.dates import DAY_NAMES_PT, day_name, month_index
from mercato.functions.money import line_cents, mean_money, rounded_quotient, to_money
from mercato.operators.summaries import Summary


def calendar_columns(sales: DataFrame, day_names: tuple[str, ...] = DAY_NAMES_PT) -> DataFrame:
    """transaction_id and date with year, month, weekday number (1 = Sunday) and weekday name."""
    dow = F.dayofweek("date")
    return sales.select(
        "transaction_id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        dow.alias("day_of_week"),
        day_name(dow, day_names).alias("day_name"),
    )


def _sql_day_name(dow: str) -> str:
    whens = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(DAY_NAMES_PT, start=1))
    return f"CASE {dow} {whens} END"


CALENDAR_COLUMNS_SQL = osql.with_sales(
    f"""SELECT transaction_id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       {_sql_day_name('CAST(dayofweek(date) + 1 AS INTEGER)')} AS day_name
FROM sales"""
)


def _finish_monthly_trends(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "year", "month", to_money("rev_total").alias("total_revenue"), F.col("rows").alias("num_transactions")
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


MONTHLY_TRENDS = Summary(
    ("year", "month"),
    ("rev_total", "rows"),
    _finish_monthly_trends,
    derived={"year": lambda: F.year("date"), "month": lambda: F.month("date")},
)


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per calendar month in time order; NULL days form the last row."""
    return MONTHLY_TRENDS.run(sales)


MONTHLY_TRENDS_BODY = """SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(rev) AS DOUBLE) AS total_revenue, count(*) AS num_transactions, sum(rev) AS rev_total
FROM sales GROUP BY ALL"""
MONTHLY_TRENDS_SQL = osql.with_sales(
    f"""SELECT year, month, total_revenue, num_transactions FROM ({MONTHLY_TRENDS_BODY})
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST"""
)



def _finish_monthly_category_trends(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "year", "month", "category", to_money("rev_total").alias("total_revenue"), F.col("rows").alias("num_transactions")
    ).orderBy(*map(F.asc_nulls_last, ("year", "month", "category")))


MONTHLY_CATEGORY_TRENDS = Summary(
    ("year", "month", "category"), MONTHLY_TRENDS.measures, _finish_monthly_category_trends, MONTHLY_TRENDS.derived
)


def monthly_category_trends(sales: DataFrame) -> DataFrame:
    """:func:`monthly_trends` for each category; months in which a category sold nothing are absent."""
    return MONTHLY_CATEGORY_TRENDS.run(sales)


MONTHLY_CATEGORY_TRENDS_SQL = osql.with_sales(
    """SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, category,
       CAST(sum(rev) AS DOUBLE) AS total_revenue, count(*) AS num_transactions
FROM sales GROUP BY ALL ORDER BY year ASC NULLS LAST, month ASC NULLS LAST, category ASC NULLS LAST"""
)


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the growth in percent.

    The sales are scanned once into one row per month; the previous row of that
    small table counts only when it is the immediately preceding calendar
    month, so a gap gives NULL rather than the last month that had sales.
    """
    rev = line_cents()
    monthly = (
        sales.groupBy(month_index("date").alias("m"))
        .agg(F.sum(rev).alias("rev_total"), F.count(F.lit(1)).alias("num_transactions"))
        .where(F.col("m").isNotNull())
    )
    # One row per calendar month with sales: a window over it is small.
    by_month = Window.orderBy("m")
    joined = monthly.withColumn(
        "prev_total",
        F.when(F.lag("m").over(by_month) == F.col("m") - 1, F.lag("rev_total").over(by_month)),
    )
    return joined.select(
        ((F.col("m") - 1) / 12).cast("int").alias("year"),
        (F.pmod(F.col("m") - 1, F.lit(12)) + 1).cast("int").alias("month"),
        to_money("rev_total").alias("total_revenue"),
        "num_transactions",
        to_money("prev_total").alias("prev_revenue"),
        rounded_quotient((F.col("rev_total") - F.col("prev_total")) * 100, F.col("prev_total")).alias(
            "growth_pct"
        ),
    ).orderBy("year", "month")


MONTHLY_GROWTH_SQL = osql.with_sales(
    f"""SELECT c.year, c.month, c.total_revenue, c.num_transactions,
       CAST(p.rev_total AS DOUBLE) AS prev_revenue,
       {osql.rounded_quotient('(c.rev_total - p.rev_total) * 100', 'p.rev_total')} AS growth_pct
FROM ({MONTHLY_TRENDS_BODY}) c
LEFT JOIN ({MONTHLY_TRENDS_BODY}) p ON p.year * 12 + p.month = c.year * 12 + c.month - 1
WHERE c.year IS NOT NULL ORDER BY c.year, c.month"""
)


def _pattern(sales: DataFrame, key, name: str) -> DataFrame:
    rev = line_cents()
    return sales.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(rev).alias("rev_total"),
        F.count(rev).alias("rev_n"),
    )


def weekday_pattern(sales: DataFrame, day_names: tuple[str, ...] = DAY_NAMES_PT) -> DataFrame:
    """Transactions, revenue and mean transaction per weekday, Sunday first; NULL days last."""
    return (
        _pattern(sales, F.dayofweek("date"), "dow")
        .orderBy(F.asc_nulls_last("dow"))
        .select(
            day_name("dow", day_names).alias("day_name"),
            "num_transactions",
            to_money("rev_total").alias("total_revenue"),
            mean_money("rev_total", "rev_n").alias("avg_transaction"),
        )
    )


WEEKDAY_PATTERN_SQL = osql.with_sales(
    f"""SELECT {_sql_day_name('dow')} AS day_name, num_transactions, total_revenue, avg_transaction FROM (
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS dow, count(*) AS num_transactions,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_transaction
FROM sales GROUP BY ALL) ORDER BY dow ASC NULLS LAST"""
)


def day_of_month_pattern(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and mean transaction per day of the month; NULL days last."""
    return (
        _pattern(sales, F.dayofmonth("date"), "day_of_month")
        .select(
            "day_of_month",
            "num_transactions",
            to_money("rev_total").alias("total_revenue"),
            mean_money("rev_total", "rev_n").alias("avg_transaction"),
        )
        .orderBy(F.asc_nulls_last("day_of_month"))
    )


DAY_OF_MONTH_PATTERN_SQL = osql.with_sales(
    f"""SELECT CAST(dayofmonth(date) AS INTEGER) AS day_of_month, count(*) AS num_transactions,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       {osql.rounded_quotient('sum(rev)', 'count(rev)')} AS avg_transaction
FROM sales GROUP BY ALL ORDER BY day_of_month ASC NULLS LAST"""
)

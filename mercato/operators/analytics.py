"""Customer and revenue analytics: cohorts, anomalies, RFM, series, regional mix, lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.dates import month_index
from mercato.functions.money import line_cents, to_money
from mercato.functions.quantiles import approx_percentiles, count_below, exact_percentiles
from mercato.session import reliable_checkpoint

QUINTILES = (0.2, 0.4, 0.6, 0.8)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Retention by first-purchase month: active cohort customers n months after joining.

    Sales are reduced to distinct (customer, month) pairs first; the cohort of
    each customer is the earliest of their months, found with a window over
    that customer's few months.  The cohort size is the count at month 0, so no
    join back to the customers is needed.
    """
    months = (
        sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .select("customer_id", F.trunc("date", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    placed = months.select(
        cohort.alias("cohort_month"),
        (month_index("month") - month_index(cohort)).alias("months_since"),
    )
    counts = placed.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


COHORT_RETENTION_SQL = osql.with_sales(
    """, m AS (SELECT DISTINCT customer_id, date_trunc('month', date) AS month FROM sales
           WHERE customer_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT c.cohort_month, CAST((year(m.month) * 12 + month(m.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN c USING (customer_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, months_since, cohort_size, active_customers,
       active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)"""
)


def revenue_anomalies(sales: DataFrame, z: float = 3.0) -> DataFrame:
    """Category-days whose revenue is more than ``z`` sample deviations from the category's daily mean.

    Daily totals are exact; the per-category mean and deviation come from a
    window over the daily totals, which hold at most one row per calendar day.
    """
    daily = (
        sales.where(F.col("date").isNotNull())
        .groupBy("category", "date")
        .agg(F.sum(line_cents()).alias("rev"), F.count(line_cents()).alias("rev_n"))
        .where(F.col("rev_n") > 0)
    )
    per_category = Window.partitionBy("category")
    stats = daily.select(
        "category",
        "date",
        to_money("rev").alias("daily_revenue"),
        (to_money(F.sum("rev").over(per_category)) / F.count(F.lit(1)).over(per_category)).alias("mean_revenue"),
        F.stddev_samp(to_money("rev")).over(per_category).alias("stddev_revenue"),
    )
    deviation = F.col("daily_revenue") - F.col("mean_revenue")
    return stats.where(
        F.col("stddev_revenue").isNotNull()
        & (F.col("stddev_revenue") > 0)
        & (F.abs(deviation) > F.lit(float(z)) * F.col("stddev_revenue"))
    ).withColumn("z_score", deviation / F.col("stddev_revenue"))


REVENUE_ANOMALIES_SQL = osql.with_sales(
    """, d AS (SELECT category, date, sum(rev) AS rev FROM sales WHERE date IS NOT NULL
           GROUP BY ALL HAVING count(rev) > 0),
s AS (SELECT category, date, CAST(rev AS DOUBLE) AS daily_revenue,
             CAST(sum(rev) OVER (PARTITION BY category) AS DOUBLE) / count(*) OVER (PARTITION BY category) AS mean_revenue,
             stddev_samp(CAST(rev AS DOUBLE)) OVER (PARTITION BY category) AS stddev_revenue FROM d)
SELECT *, (daily_revenue - mean_revenue) / stddev_revenue AS z_score FROM s
WHERE stddev_revenue > 0 AND abs(daily_revenue - mean_revenue) > 3 * stddev_revenue"""
)


def _rfm_measures(sales: DataFrame, as_of=None) -> DataFrame:
    """Per customer: days since the last purchase, purchases and exact spend.

    The totals are checkpointed with the sales that name no customer, since the
    latest day may be one of theirs; so the sales are read once.
    """
    totals = reliable_checkpoint(
        sales.groupBy("customer_id").agg(
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(line_cents()).alias("spend"),
        )
    )
    as_of = totals.select(F.max("last_day")).scalar() if as_of is None else F.lit(as_of).cast("date")
    return totals.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.datediff(as_of, F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        to_money("spend").alias("monetary"),
    )


def _score(measures: DataFrame, cuts: DataFrame) -> DataFrame:
    """Attach quintile scores given a ``measure, cuts`` table with rows r, f and m."""
    def cut_array(name: str):
        return cuts.where(F.col("measure") == name).select("cuts").scalar()

    return measures.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(5) - count_below(cut_array("r"), "recency_days", len(QUINTILES))).cast("int").alias("r_score"),
        (F.lit(1) + count_below(cut_array("f"), "frequency", len(QUINTILES))).cast("int").alias("f_score"),
        (F.lit(1) + count_below(cut_array("m"), "monetary", len(QUINTILES))).cast("int").alias("m_score"),
    )


def _long_measures(measures: DataFrame) -> DataFrame:
    return measures.select(
        F.inline(
            F.array(
                F.struct(F.lit("r").alias("measure"), F.col("recency_days").cast("double").alias("value")),
                F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("double").alias("value")),
                F.struct(F.lit("m").alias("measure"), F.col("monetary").alias("value")),
            )
        )
    )


def rfm_scores(sales: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1-5 on exact quintile cut points.

    The per-customer table and the (three-row) cut-point table are
    checkpointed to the shared checkpoint folder, so the sales are read once
    and the cut points are computed once for the three scores.
    """
    measures = _rfm_measures(sales, as_of)
    cuts = reliable_checkpoint(exact_percentiles(_long_measures(measures), "measure", "value", QUINTILES))
    return _score(measures, cuts)


def approx_rfm_scores(sales: DataFrame, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """RFM scores with cut points from a mergeable quantile sketch (rank error at most 1/accuracy)."""
    measures = _rfm_measures(sales, as_of)
    cuts = reliable_checkpoint(approx_percentiles(_long_measures(measures), "measure", "value", QUINTILES, accuracy))
    return _score(measures, cuts)


RFM_SCORES_SQL = osql.with_sales(
    """, c AS (SELECT customer_id,
                  CAST((SELECT max(date) FROM sales) - max(date) AS INTEGER) AS recency_days,
                  count(*) AS frequency, CAST(sum(rev) AS DOUBLE) AS monetary
           FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
             quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CASE WHEN recency_days IS NOT NULL THEN CAST(5 - len(list_filter(q.r, lambda x: x < recency_days)) AS INTEGER) END AS r_score,
       CASE WHEN frequency IS NOT NULL THEN CAST(1 + len(list_filter(q.f, lambda x: x < frequency)) AS INTEGER) END AS f_score,
       CASE WHEN monetary IS NOT NULL THEN CAST(1 + len(list_filter(q.m, lambda x: x < monetary)) AS INTEGER) END AS m_score
FROM c, q"""
)


def daily_revenue_series(sales: DataFrame, days: int = 7) -> DataFrame:
    """Zero-filled daily revenue per category with a trailing mean and a running total.

    The calendar runs from the first to the last sale day of all rows; each
    category gets every day of it through ``explode(sequence(...))`` on the
    (small) list of categories, then the daily totals are joined in.  The totals
    are checkpointed, so the sales are read once.
    """
    daily = reliable_checkpoint(
        sales.where(F.col("date").isNotNull())
        .groupBy("category", "date")
        .agg(F.coalesce(F.sum(line_cents()), F.lit(0).cast("long")).alias("rev"))
    )
    first_day = daily.select(F.min("date")).scalar()
    last_day = daily.select(F.max("date")).scalar()
    calendar = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(first_day, last_day)).alias("date")
    )
    # NULL is a category of its own, so the categories match null-safely.
    cal, day = calendar.alias("cal"), daily.alias("day")
    filled = cal.join(
        day,
        F.col("cal.category").eqNullSafe(F.col("day.category")) & (F.col("cal.date") == F.col("day.date")),
        "left",
    ).select(
        F.col("cal.category").alias("category"),
        F.col("cal.date").alias("date"),
        F.coalesce(F.col("day.rev"), F.lit(0).cast("long")).alias("rev"),
    )
    by_day = Window.partitionBy("category").orderBy("date")
    trailing = by_day.rowsBetween(-(days - 1), 0)
    return filled.select(
        "category",
        "date",
        to_money("rev").alias("daily_revenue"),
        (to_money(F.sum("rev").over(trailing)) / F.count(F.lit(1)).over(trailing)).alias("trailing_mean_7d"),
        to_money(F.sum("rev").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).alias("running_total"),
    )


DAILY_REVENUE_SERIES_SQL = osql.with_sales(
    """, d AS (SELECT category, date, coalesce(sum(rev), 0) AS rev FROM sales WHERE date IS NOT NULL GROUP BY ALL),
cal AS (SELECT category, CAST(unnest(generate_series((SELECT min(date) FROM d), (SELECT max(date) FROM d), INTERVAL 1 DAY)) AS DATE) AS date
        FROM (SELECT DISTINCT category FROM d)),
f AS (SELECT cal.category, cal.date, coalesce(d.rev, 0) AS rev FROM cal LEFT JOIN d
      ON cal.category IS NOT DISTINCT FROM d.category AND cal.date = d.date)
SELECT category, date, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(sum(rev) OVER w7 AS DOUBLE) / count(*) OVER w7 AS trailing_mean_7d,
       CAST(sum(rev) OVER (PARTITION BY category ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM f WINDOW w7 AS (PARTITION BY category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""
)


def regional_category_mix(sales: DataFrame) -> DataFrame:
    """Each category's share of its region's revenue, against its share of all revenue.

    One aggregation over the sales; the region, category and grand totals are
    windows over the (region, category) table, which is small.
    """
    mix = sales.groupBy("region", "category").agg(
        F.coalesce(F.sum(line_cents()), F.lit(0).cast("long")).alias("rev")
    )
    region_total = F.sum("rev").over(Window.partitionBy("region"))
    category_total = F.sum("rev").over(Window.partitionBy("category"))
    grand_total = F.sum("rev").over(Window.partitionBy())

    def ratio(num, den):
        return F.when(den != 0, to_money(num) / to_money(den))

    shares = mix.select(
        "region",
        "category",
        to_money("rev").alias("revenue"),
        ratio(F.col("rev"), region_total).alias("share_in_region"),
        ratio(category_total, grand_total).alias("overall_share"),
    )
    return shares.withColumn(
        "mix_index", F.when(F.col("overall_share") != 0, F.col("share_in_region") / F.col("overall_share"))
    )


REGIONAL_CATEGORY_MIX_SQL = osql.with_sales(
    """, x AS (SELECT region, category, coalesce(sum(rev), 0) AS rev FROM sales GROUP BY ALL),
y AS (SELECT region, category, CAST(rev AS DOUBLE) AS revenue,
             CASE WHEN sum(rev) OVER (PARTITION BY region) <> 0
                  THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY region) AS DOUBLE) END AS share_in_region,
             CASE WHEN sum(rev) OVER () <> 0
                  THEN CAST(sum(rev) OVER (PARTITION BY category) AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) END AS overall_share
      FROM x)
SELECT *, CASE WHEN overall_share <> 0 THEN share_in_region / overall_share END AS mix_index FROM y"""
)


def customer_lifetime_value(sales: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Per customer: exact spend per active calendar month, projected over ``horizon_months``."""
    per_customer = (
        sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(line_cents()), F.lit(0).cast("long")).alias("spend"),
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
        )
    )
    active = (month_index("last_purchase") - month_index("first_purchase") + 1).cast("int")
    monthly = to_money("spend") / active
    return per_customer.select(
        "customer_id",
        to_money("spend").alias("total_spent"),
        "first_purchase",
        "last_purchase",
        active.alias("active_months"),
        monthly.alias("monthly_value"),
        (monthly * F.lit(horizon_months)).alias("clv"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = osql.with_sales(
    """, c AS (SELECT customer_id, coalesce(sum(rev), 0) AS spend, min(date) AS first_purchase, max(date) AS last_purchase
           FROM sales WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(spend AS DOUBLE) AS total_spent, first_purchase, last_purchase,
       CAST((year(last_purchase) * 12 + month(last_purchase)) - (year(first_purchase) * 12 + month(first_purchase)) + 1 AS INTEGER) AS active_months,
       CAST(spend AS DOUBLE) / active_months AS monthly_value,
       CAST(spend AS DOUBLE) / active_months * 12 AS clv
FROM c"""
)

"""Daily revenue forecasts per category, tested on the last days known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.analytics import daily_revenue_series
from mercato.session import reliable_checkpoint

#: Days of history from which the shop's weekly pattern is learned: 52 whole weeks.
PATTERN_DAYS = 364


def revenue_forecast(sales: DataFrame, days: int = 28) -> DataFrame:
    """``category, date, forecast, actual, baseline`` for the last ``days`` days known and the ``days`` after them.

    Each of the two forecasts learns only from the days before it begins.  A
    category's level is the middle between mean and median of its last ``days``
    days, so that a single peak day does not lift it much; it follows the weekly
    pattern of the whole shop.  ``baseline`` is the mean alone.  ``actual`` is
    NULL after the last day.  A history shorter than twice ``days`` gives no rows.
    """
    series = reliable_checkpoint(daily_revenue_series(sales).select("category", "date", "daily_revenue"))
    first_day, last_day = series.select(F.min("date")).scalar(), series.select(F.max("date")).scalar()
    begins = F.explode(F.array(F.date_sub(last_day, days), last_day))
    history = (
        series.where(F.datediff(last_day, first_day) + 1 >= 2 * days)
        .withColumn("learned_to", begins)
        .withColumn("age", F.datediff("learned_to", "date"))
        .where(F.col("age").between(0, PATTERN_DAYS - 1))
    )
    levels = history.where(F.col("age") < days).groupBy("category", "learned_to").agg(
        F.avg("daily_revenue").alias("baseline"), F.median("daily_revenue").alias("middle")
    )
    shop = history.groupBy("learned_to", "date").agg(F.sum("daily_revenue").alias("total"))
    usual = shop.groupBy("learned_to").agg(F.median("total").alias("usual"))
    pattern = (
        shop.groupBy("learned_to", F.dayofweek("date").alias("weekday")).agg(F.median("total").alias("on_weekday"))
        .join(usual, "learned_to")
        .select("learned_to", "weekday", F.coalesce(F.try_divide("on_weekday", "usual"), F.lit(1.0)).alias("factor"))
    )
    ahead = levels.withColumn(
        "date", F.explode(F.sequence(F.date_add("learned_to", 1), F.date_add("learned_to", days)))
    ).withColumn("weekday", F.dayofweek("date"))
    forecast = ahead.join(pattern, ["learned_to", "weekday"]).alias("f")
    known = series.alias("k")
    # NULL is a category of its own, so the categories match null-safely.
    same = F.col("f.category").eqNullSafe(F.col("k.category")) & (F.col("f.date") == F.col("k.date"))
    return forecast.join(known, same, "left").select(
        "f.category",
        "f.date",
        ((F.col("baseline") + F.col("middle")) / 2 * F.col("factor")).alias("forecast"),
        F.col("k.daily_revenue").alias("actual"),
        "baseline",
    )

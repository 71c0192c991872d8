"""Revenue forecasts: their shape, their error, and that tested days are not learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.forecast import revenue_forecast
from mercato.operators.sales import enrich_sales
from mercato.sources import tables
from tests.conftest import workload


def test_forecast_beats_no_less_than_the_mean_and_ignores_tested_days(spark):
    sales = enrich_sales(tables.purchases(spark, workload("sf0.01")))
    rows = revenue_forecast(sales).collect()
    categories = {r[0] for r in sales.where("date is not null").select("category").distinct().collect()}
    assert len(rows) == 56 * len(categories) == len({(r.category, r.date) for r in rows})
    assert all(r.forecast is not None for r in rows)
    tested = [r for r in rows if r.actual is not None]
    assert len(tested) == 28 * len(categories)
    assert sum(abs(r.forecast - r.actual) for r in tested) <= 1.1 * sum(abs(r.baseline - r.actual) for r in tested)

    begin = min(r.date for r in tested)
    raised = sales.withColumn("quantity", F.when(F.col("date") >= begin, F.col("quantity") * 7).otherwise(F.col("quantity")))
    again = {(r.category, r.date): r for r in revenue_forecast(raised).collect()}
    for r in tested:
        other = again[r.category, r.date]
        assert abs(other.forecast - r.forecast) < 1e-6 and abs(other.baseline - r.baseline) < 1e-6


def test_constant_revenue_and_short_history(spark):
    def sales(n_days):  # made-up sales of 10.00 a day in a category without a name
        days = [(None, dt.date(2025, 1, 1) + dt.timedelta(i), 1, 10.0) for i in range(n_days)]
        return spark.createDataFrame(days, "category string, date date, quantity int, price double")

    rows = revenue_forecast(sales(56)).collect()
    assert len(rows) == 56 and {(r.category, r.forecast, r.baseline) for r in rows} == {(None, 10.0, 10.0)}
    assert revenue_forecast(sales(55)).collect() == []

"""Analyses over a few made-up sales, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from mercato.operators import analytics, calendar, catalog, quality
from mercato.operators.sales import enrich_sales
from mercato.plans import analytics as analytics_jobs
from mercato.plans import catalog as catalog_jobs
from mercato.sources.schemas import PURCHASES
from tests.conftest import workload


def _sale(spark, *rows):
    """Sales from (id, date, customer, product, category, quantity, price, region)."""
    full = [(t, day, c, p, p and f"name {p}", cat, q, price, region, "exports/d/f.csv")
            for t, day, c, p, cat, q, price, region in rows]
    return spark.createDataFrame(full, PURCHASES)


@pytest.fixture()
def purchases(spark):
    return _sale(
        spark,
        ("T1", "2026-01-30", "C1", "P1", "A", 1, 10.0, "Sul"),
        ("T1", "2026-01-30", "C1", "P1", "A", 1, 10.0, "Sul"),
        ("T2", "2026-02-01", "C1", "P2", "B", 2, 5.0, "Sul"),
        ("T3", "2026-02-01", "C2", "P1", "A", 3, 10.0, "Norte"),
        ("T4", "2026-02-02", None, "P1", "A", -1, 0.0, None),
        ("T4", "2026-02-30", "C2", "P1", None, None, 1.0, "Sul"),
    )


def test_rule_violations(purchases):
    found = {r.rule: r.violations for r in quality.data_quality(purchases).collect() if r.violations}
    assert found == {
        "null_customer_id": 1, "null_category": 1, "null_quantity": 1, "null_region": 1, "invalid_date": 1,
        "nonpositive_quantity": 1, "nonpositive_price": 1, "repeated_row": 1, "repeated_transaction_id": 2,
    }


def test_rules_of_an_empty_export_are_all_zero(purchases):
    rows = quality.data_quality(purchases.limit(0)).collect()
    assert len(rows) == 15 and not any(r.violations for r in rows)


def test_recency_counts_from_the_last_day_of_all_sales(purchases):
    rows = analytics.rfm_scores(enrich_sales(purchases)).orderBy("customer_id").collect()
    assert [tuple(r)[:4] for r in rows] == [("C1", 1, 3, 30.0), ("C2", 1, 2, 30.0)]


def test_daily_series_fills_days_without_sales(purchases):
    rows = analytics.daily_revenue_series(enrich_sales(purchases)).where("category = 'A'").orderBy("date").collect()
    assert [(r.date.day, r.daily_revenue, r.running_total) for r in rows] == [
        (30, 20.0, 20.0), (31, 0.0, 20.0), (1, 30.0, 50.0), (2, 0.0, 50.0),
    ]
    assert [r.trailing_mean_7d for r in rows] == [20.0, 10.0, pytest.approx(50 / 3), 12.5]


def test_months_of_each_category(purchases):
    rows = calendar.monthly_category_trends(enrich_sales(purchases)).collect()
    assert [tuple(r) for r in rows] == [
        (2026, 1, "A", 20.0, 2), (2026, 2, "A", 30.0, 2), (2026, 2, "B", 10.0, 1), (None, None, None, None, 1),
    ]


def test_months_until_a_cohort_buys_again(purchases):
    rows = analytics.cohort_retention(enrich_sales(purchases)).orderBy("cohort_month", "months_since").collect()
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert [tuple(r) for r in rows] == [(january, 0, 1, 1, 1.0), (january, 1, 1, 1, 1.0), (february, 0, 1, 1, 1.0)]


@pytest.mark.parametrize(
    "job",
    [analytics_jobs.data_quality, catalog_jobs.corrected_sales, catalog_jobs.union_sales_batches],
)
def test_export_is_scanned_once(spark, job):
    plan = job(spark, workload("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1

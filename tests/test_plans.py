"""Physical plans: pruning and pushdown reach the scan, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from mercato.plans import analytics, catalog, jobs, sales, text
from tests.conftest import workload


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [sales.revenue_by_category, sales.customer_segments, sales.region_share, sales.monthly_growth,
     text.word_count_report, catalog.catalog_enrich, analytics.copurchase_pairs, analytics.daily_revenue_series,
     analytics.cohort_retention, analytics.data_quality, jobs.generate_sales],
)
def test_no_python_evaluation_or_cartesian_product(spark, job):
    plan = _plan(job(spark, workload("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(sales.filter_sales(spark, workload("sf0.001")))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100.0)]" in plan
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,product_id:string,price:double>" in plan


def test_reports_read_only_needed_columns(spark):
    plan = _plan(sales.revenue_by_category(spark, workload("sf0.001")))
    assert "ReadSchema: struct<category:string,quantity:int,price:double>" in plan

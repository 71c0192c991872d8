"""Analytics, data quality and basket queries against their reference SQL."""

from __future__ import annotations

import pytest

from mercato.operators import analytics, baskets, quality
from mercato.plans import analytics as jobs
from tests.conftest import workload
from tests.oracle import assert_same_rows

CASES = {
    "cohort_retention": (jobs.cohort_retention, analytics.COHORT_RETENTION_SQL),
    "revenue_anomalies": (jobs.revenue_anomalies, analytics.REVENUE_ANOMALIES_SQL),
    "rfm_scores": (jobs.rfm_scores, analytics.RFM_SCORES_SQL),
    "daily_revenue_series": (jobs.daily_revenue_series, analytics.DAILY_REVENUE_SERIES_SQL),
    "regional_category_mix": (jobs.regional_category_mix, analytics.REGIONAL_CATEGORY_MIX_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    "data_quality": (jobs.data_quality, quality.DATA_QUALITY_SQL),
    "copurchase_pairs": (jobs.copurchase_pairs, baskets.COPURCHASE_PAIRS_SQL),
    "basket_rules": (jobs.basket_rules, baskets.BASKET_RULES_SQL),
}


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, workload_name):
    job, sql = CASES[name]
    tables_dir = workload(workload_name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)

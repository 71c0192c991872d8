"""Sales reports against their reference SQL on the sf0.01 workload and the odd copy."""

from __future__ import annotations

import pytest

from mercato.operators import calendar, customers, products, sales
from mercato.plans import sales as jobs
from tests.conftest import workload
from tests.oracle import assert_same_rows

CASES = {
    "enrich_sales": (jobs.enrich_sales, sales.ENRICH_SALES_SQL),
    "revenue_by_category": (jobs.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    "sales_by_region": (jobs.sales_by_region, sales.SALES_BY_REGION_SQL),
    "region_share": (jobs.region_share, sales.REGION_SHARE_SQL),
    "distinct_counts": (jobs.distinct_counts, sales.DISTINCT_COUNTS_SQL),
    "sales_describe": (jobs.sales_describe, sales.SALES_DESCRIBE_SQL),
    "executive_kpis": (jobs.executive_kpis, sales.EXECUTIVE_KPIS_SQL),
    "sales_preview": (jobs.sales_preview, sales.SALES_PREVIEW_SQL),
    "filter_sales": (jobs.filter_sales, sales.FILTER_SALES_SQL),
    "calendar_columns": (jobs.calendar_columns, calendar.CALENDAR_COLUMNS_SQL),
    "monthly_trends": (jobs.monthly_trends, calendar.MONTHLY_TRENDS_SQL),
    "monthly_category_trends": (jobs.monthly_category_trends, calendar.MONTHLY_CATEGORY_TRENDS_SQL),
    "monthly_growth": (jobs.monthly_growth, calendar.MONTHLY_GROWTH_SQL),
    "weekday_pattern": (jobs.weekday_pattern, calendar.WEEKDAY_PATTERN_SQL),
    "day_of_month_pattern": (jobs.day_of_month_pattern, calendar.DAY_OF_MONTH_PATTERN_SQL),
    "customer_metrics": (jobs.customer_metrics, customers.CUSTOMER_METRICS_SQL),
    "customer_tiers": (jobs.customer_tiers, customers.CUSTOMER_TIERS_SQL),
    "customer_segments": (jobs.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    "customer_describe": (jobs.customer_describe, customers.CUSTOMER_DESCRIBE_SQL),
    "top_customers": (jobs.top_customers, customers.TOP_CUSTOMERS_SQL),
    "top_products": (jobs.top_products, products.TOP_PRODUCTS_SQL),
    "top_products_by_name": (jobs.top_products_by_name, products.TOP_PRODUCTS_BY_NAME_SQL),
    "product_performance": (jobs.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    "product_rank": (jobs.product_rank, products.PRODUCT_RANK_SQL),
    "product_catalog": (jobs.product_catalog, products.PRODUCT_CATALOG_SQL),
}
SORTED = {
    "revenue_by_category", "sales_by_region", "sales_preview", "monthly_trends", "monthly_category_trends",
    "monthly_growth",
    "weekday_pattern", "day_of_month_pattern", "customer_segments", "top_customers", "top_products",
    "top_products_by_name", "product_performance",
}


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, workload_name):
    job, sql = CASES[name]
    tables_dir = workload(workload_name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, ordered=name in SORTED)

"""Cross-report invariants on the odd workload (NULLs, repeats, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators import calendar, customers, products, sales, text
from mercato.sources import tables
from tests.conftest import workload


def _enriched(spark):
    return sales.enrich_sales(tables.purchases(spark, workload("odd")))


def _total(df, column):
    return round(df.agg(F.sum(column)).first()[0], 2)


def test_revenue_totals_agree_across_reports(spark):
    enriched = _enriched(spark)
    kpi = sales.executive_kpis(enriched).first()
    for report, column in (
        (sales.revenue_by_category(enriched), "total_revenue"),
        (sales.sales_by_region(enriched), "total_revenue"),
        (calendar.monthly_trends(enriched), "total_revenue"),
        (customers.customer_metrics(enriched), "total_spent"),
        (products.product_performance(enriched), "total_revenue"),
    ):
        assert _total(report, column) == round(kpi.total_revenue, 2)
    assert sales.revenue_by_category(enriched).agg(F.sum("num_transactions")).first()[0] == kpi.total_transactions


def test_segments_cover_every_customer_group(spark):
    metrics = customers.customer_metrics(_enriched(spark))
    sizes = customers.customer_segments(metrics).agg(F.sum("num_customers")).first()[0]
    assert sizes == metrics.count()


def test_region_shares_add_up_to_about_one_hundred(spark):
    total = sales.region_share(_enriched(spark)).agg(F.sum("percentage")).first()[0]
    assert abs(total - 100) < 0.01 * 15


def test_sql_and_dataframe_word_counts_agree(spark):
    lines = tables.text_lines(spark, workload("odd"))
    assert text.top_words_sql(spark, lines, 50).collect() == text.top_words(lines, "alpha", 50).collect()


def test_results_do_not_depend_on_shuffle_width(spark):
    enriched = _enriched(spark)
    before = customers.customer_metrics(enriched).orderBy("customer_id").collect()
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = customers.customer_metrics(enriched).orderBy("customer_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert before == after

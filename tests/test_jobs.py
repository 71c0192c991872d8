"""The report and ingest jobs: written files, lossless CSV and reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercato.functions.dates import parse_day
from mercato.operators import calendar, customers, products, sales
from mercato.plans import jobs
from mercato.sources import tables
from mercato.sources.files import csv_scan, csv_sink
from tests.conftest import workload


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_reports_write_exact_rows_and_rerun_replaces(spark, scratch_dir):
    purchases = tables.purchases(spark, workload("odd"))
    out = os.path.join(scratch_dir, "reports")
    first = {r.report: r.num_rows for r in jobs.write_sales_reports(purchases, out).collect()}
    second = {r.report: r.num_rows for r in jobs.write_sales_reports(purchases, out).collect()}
    assert first == second and set(first) == set(jobs.REPORTS)
    enriched = sales.enrich_sales(purchases)
    expected = {
        "revenue_by_category": sales.revenue_by_category(enriched),
        "top_products": products.top_products(enriched),
        "sales_by_region": sales.sales_by_region(enriched),
        "customer_metrics": customers.customer_metrics(enriched),
        "monthly_trends": calendar.monthly_trends(enriched),
        "product_performance": products.product_performance(enriched),
    }
    for name, df in expected.items():
        back = csv_scan(spark, os.path.join(out, name), schema=df.schema)
        assert back.count() == first[name] == df.count()
        assert _same(back, df), name


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    # Made-up strings covering quotes, commas, padding, empty versus NULL and accents.
    rows = [('Tube 12"', "a,b", "  pad  ", "", None), ("ação", "it's", '"q"', " ", "x\\"), ("\tx", None, "NULL", '""', "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = os.path.join(scratch_dir, "csv")
    csv_sink(df, path)
    assert _same(csv_scan(spark, path, schema=df.schema), df)


def test_ingest_splits_valid_and_quarantined_rows(spark, scratch_dir):
    purchases = tables.purchases(spark, workload("odd"))
    out = os.path.join(scratch_dir, "ingest")
    typed = jobs.ingest(purchases, out)
    rejected = spark.read.schema(purchases.schema.add("date_text", "string")).parquet(os.path.join(out, "outcome=rejected"))
    quarantine = rejected.withColumn("date", F.col("date_text")).drop("date_text")
    assert typed.count() + quarantine.count() == purchases.count()
    assert typed.where(F.col("date").isNull()).count() == 0
    assert quarantine.where(parse_day("date").isNotNull()).count() == 0
    assert _same(quarantine, purchases.where(parse_day("date").isNull()))
    assert dict(typed.dtypes)["date"] == "date" and dict(typed.dtypes)["revenue"] == "double"

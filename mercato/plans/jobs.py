"""Batch jobs that write their results: the six sales reports and the typed ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mercato.operators import calendar, customers, products, sales, versions
from mercato.operators.sales import enrich_sales
from mercato.operators.synthetic import generate_sales as generate
from mercato.operators.summaries import grouped_together, split_together
from mercato.session import reliable_checkpoint, scratch_path
from mercato.sources import tables
from mercato.sources.files import csv_scan, csv_sink
from mercato.sources.schemas import PURCHASES

REPORTS = (
    "revenue_by_category",
    "top_products",
    "sales_by_region",
    "customer_metrics",
    "monthly_trends",
    "product_performance",
)


# The six reports of the main batch job, as summaries of the enriched sales.
REPORT_SUMMARIES = {
    "revenue_by_category": sales.REVENUE_BY_CATEGORY,
    "top_products": products.TOP_PRODUCTS,
    "sales_by_region": sales.SALES_BY_REGION,
    "customer_metrics": customers.CUSTOMER_METRICS,
    "monthly_trends": calendar.MONTHLY_TRENDS,
    "product_performance": products.PRODUCT_PERFORMANCE,
}


def write_sales_reports(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Enrich the export once and write the six reports as headered CSV under ``out_dir``.

    All six are computed by one aggregation with GROUPING SETS, so the export
    is scanned and shuffled once.  That aggregate, far smaller than the export,
    is checkpointed to the shared checkpoint folder and each report is read
    from it.  Each report goes to ``out_dir/<report>`` and replaces what an
    earlier run wrote there.  Returns ``report, num_rows``, counted during the
    write.  A name may hold a line break: read the files with ``multiline=True``.
    """
    spark = purchases.sparkSession
    grouped = reliable_checkpoint(grouped_together(enrich_sales(purchases), REPORT_SUMMARIES))
    reports = split_together(grouped, REPORT_SUMMARIES)
    written = []
    for name in REPORTS:
        report = reports[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        # A rerun of the job replaces the reports it wrote before.
        written_rows = Observation(f"{name} rows")
        csv_sink(report.observe(written_rows, F.count(F.lit(1)).alias("n")), path, mode="overwrite")
        written.append((name, written_rows.get["n"]))
    return spark.createDataFrame(written, "report string, num_rows bigint")


def _write_by_outcome(rows: DataFrame, accepted: Column, out_dir: str) -> DataFrame:
    """Write ``rows`` once, to ``outcome=loaded`` and ``outcome=rejected`` below ``out_dir``; returns the loaded ones."""
    told_apart = rows.withColumn("outcome", F.when(accepted, "loaded").otherwise("rejected"))
    told_apart.write.partitionBy("outcome").parquet(out_dir)
    return rows.sparkSession.read.schema(told_apart.schema).parquet(out_dir).where("outcome = 'loaded'").drop("outcome")


def ingest(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed sales table and quarantine rows with invalid dates, in one pass over the export.

    ``out_dir/outcome=loaded`` receives every row whose date is a real
    yyyy-MM-dd day, typed and with revenue; ``out_dir/outcome=rejected``
    receives the others.  ``date_text`` holds the date as delivered in both.
    Returns the typed table as read back from storage.
    """
    typed = enrich_sales(purchases.withColumn("date_text", F.col("date")))
    return _write_by_outcome(typed, F.col("date").isNotNull(), out_dir).drop("date_text")


def load_sales_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load the sales export from headered CSV files into a typed table below ``out_dir``.

    Records that do not fit the declared schema, such as those with a missing
    field or a price that is no number, go to ``out_dir/outcome=rejected`` with
    their text in column ``record``.  A date that names no day is NULL, and its
    row stays.  Fields may hold line breaks, so one task reads a whole file: a
    large export should come as many files.  Returns the enriched sales as read back from storage.
    """
    schema = StructType([*PURCHASES.fields, StructField("record", StringType())])
    records = csv_scan(spark, csv_path, schema, multiline=True, rejected="record")
    return _write_by_outcome(enrich_sales(records), F.col("record").isNull(), out_dir).drop("record")


def sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main batch job, writing into a new folder under the checkpoint folder."""
    return write_sales_reports(tables.purchases(spark, tables_dir), scratch_path(spark, "sales-reports"))


def ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(tables.purchases(spark, tables_dir), scratch_path(spark, "ingest"))


def write_clean_sales(purchases: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the trusted sales table and quarantine unusable rows, in one write.

    ``out_dir/outcome=loaded`` receives one cleaned row per transaction;
    ``out_dir/outcome=rejected`` receives those without a valid date, quantity or
    price, their original values in ``delivered`` and the reasons in ``problems``.
    Returns the trusted table as read back from storage.
    """
    cleaned = versions.clean_sales(purchases, catalog)
    return _write_by_outcome(cleaned, F.size("problems") == 0, out_dir).drop("problems", "delivered")


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_clean_sales(
        tables.purchases(spark, tables_dir), tables.products(spark, tables_dir), scratch_path(spark, "clean-sales")
    )


# Parameters of the registered generator run: the export's last day and a fixed seed.
GENERATOR_SEED = 42
GENERATOR_END_DAY = "2026-12-31"


def generate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1000 synthetic sales over the catalog of ``tables_dir``."""
    return generate(spark, tables.products(spark, tables_dir), GENERATOR_SEED, GENERATOR_END_DAY)


def generate_sales_at_export_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many synthetic sales as the export holds, for a load test at the export's size.

    The row count comes from the Parquet footers, so it costs no scan.
    """
    n = tables.purchases(spark, tables_dir).count()
    return generate(spark, tables.products(spark, tables_dir), GENERATOR_SEED, GENERATOR_END_DAY, n=n)

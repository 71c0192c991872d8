"""Cleaned sales, revisions after month close, recommendations, word weights and the price watch."""

from __future__ import annotations

import pyarrow as pa
import pytest

from mercato import session
from mercato.operators import baskets, text, versions
from mercato.plans import analytics, jobs, streams
from mercato.plans import text as text_jobs
from mercato.sources.schemas import PRODUCTS, PURCHASES
from mercato.streaming import aggregations
from tests.conftest import workload
from tests.oracle import assert_same_rows

CASES = {
    "clean_sales": (jobs.clean_sales, versions.CLEAN_SALES_SQL),
    "month_close_revisions": (analytics.month_close_revisions, versions.MONTH_CLOSE_REVISIONS_SQL),
    "product_recommendations": (analytics.product_recommendations, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    "note_word_weights": (text_jobs.note_word_weights, text.NOTE_WORD_WEIGHTS_SQL),
    "stream_price_watch": (streams.stream_price_watch, aggregations.STREAM_PRICE_WATCH_SQL),
}


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, workload_name):
    job, sql = CASES[name]
    tables_dir = workload(workload_name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _sale(transaction_id, date, quantity, price, region, source_file):
    """A made-up row of the export for the tests."""
    return (transaction_id, date, "C1", "P1", "own name", "own category", quantity, price, region, source_file)


def test_last_file_counts_and_unusable_rows_are_quarantined(spark, scratch_dir):
    purchases = spark.createDataFrame([
        _sale("T1", "2025-01-05", 1, 2.0, "Sul", "exports/2025-01-05/a.csv"),
        _sale("T1", "2025-01-05", 3, 2.0, " SUL ", "exports/2025-01-06/a.csv"),
        _sale("T2", "2025-01-05", 1, 2.0, "Sul", "exports/2025-01-05/a.csv"),
        _sale("T2", "05/01/2025", None, 2.0, " ", "exports/2025-01-07/a.csv"),
    ], PURCHASES)
    catalog = spark.createDataFrame([("P1", "catalog name", None, 2.5)], PRODUCTS)
    (kept,) = jobs.write_clean_sales(purchases, catalog, f"{scratch_dir}/clean").collect()
    assert (kept.transaction_id, kept.quantity, kept.revenue, kept.region) == ("T1", 3, 6.0, "Sul")
    assert (kept.product_name, kept.category) == ("catalog name", "own category")
    (rejected,) = spark.read.parquet(f"{scratch_dir}/clean/outcome=rejected").collect()
    assert rejected.problems == ["no valid date", "no quantity"]
    assert rejected.delivered.date == "05/01/2025" and rejected.delivered.region == " "


def test_revisions_after_month_close(spark):
    from mercato.operators.sales import enrich_sales

    purchases = spark.createDataFrame([
        _sale("T1", "2025-01-05", 1, 2.0, None, "exports/2025-01-05/a.csv"),
        _sale("T1", "2025-01-05", 5, 2.0, None, "exports/2025-02-01/a.csv"),  # corrected after the close
        _sale("T2", "2025-01-31", 1, 1.0, None, "exports/2025-02-02/a.csv"),  # came late
        _sale("T3", "2025-01-10", 1, 4.0, None, "exports/2025-01-10/a.csv"),
        _sale("T3", "2025-02-10", 1, 4.0, None, "exports/unknown/a.csv"),  # moved to another month, load day unknown
    ], PURCHASES)
    found = {tuple(r) for r in versions.month_close_revisions(enrich_sales(purchases)).collect()}
    assert found == {(2025, 1, 2, 6.0, 2, 11.0), (2025, 2, 0, 0.0, 1, 4.0)}


def test_each_pair_of_products_leaves_a_task_once(monkeypatch):
    """However many baskets hold a pair, and however their pairs are dealt out."""
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 4)
    lists = [[1, 3, 5, 7], [3, 5], [2], [1, 3, 5, 7], [5, 7]]
    batches = [pa.record_batch({"items": pa.array(part, pa.list_(pa.int32()))}) for part in (lists[:3], lists[3:])]
    passed_on = [row for batch in baskets._pair_counter(2)(iter(batches)) for row in batch.to_pylist()]
    found = {(row["pair"] >> 32, row["pair"] & 0xFFFFFFFF): row["n"] for row in passed_on}
    assert len(found) == len(passed_on)
    # Lists are paired from their first two items on; the pairs of later ones are another part's.
    assert found == {(1, 3): 2, (1, 5): 2, (1, 7): 2, (3, 5): 3, (3, 7): 2, (5, 7): 1}


def test_sales_of_one_region_are_not_gathered(spark):
    """The sales are dealt out by transaction only, although the export is too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        tables = [spark.read.parquet(f"{workload('sf0.01')}/{name}.parquet") for name in ("purchases", "products")]
        plan = versions.clean_sales(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_more_sales_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    from mercato.operators.sales import enrich_sales

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = [(f"T{i}", "2025-01-02", "C", "P", "n", "c", 1, 1.0, "r", "exports/2025-01-02/a.csv") for i in range(195)]
    sales = enrich_sales(spark.createDataFrame(rows, PURCHASES))
    revisions = versions.month_close_revisions(sales)
    assert ", 20), REPARTITION_BY_NUM" in revisions._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in revisions.collect()] == [(2025, 1, 195, 195.0, 195, 195.0)]

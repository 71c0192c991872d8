"""Streaming jobs: final state against reference SQL, batch parity and late data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import streams
from mercato.sources.schemas import SALE_EVENTS
from mercato.streaming import aggregations, best_sellers, silences, sinks
from mercato.streaming.sources import stream_files
from tests.conftest import workload
from tests.oracle import assert_same_rows


def test_stream_word_count_matches_reference_sql(spark):
    tables_dir = workload("sf0.01")
    assert_same_rows(streams.stream_word_count(spark, tables_dir), aggregations.STREAM_WORD_COUNT_SQL, tables_dir)


def test_stream_sales_window_matches_reference_sql(spark):
    for name in ("sf0.01", "odd"):
        tables_dir = workload(name)
        assert_same_rows(
            streams.stream_sales_window(spark, tables_dir), aggregations.STREAM_SALES_WINDOW_SQL, tables_dir
        )


def test_stream_equals_batch(spark):
    tables_dir = workload("sf0.001")
    streamed = streams.stream_sales_window(spark, tables_dir)
    batch = aggregations.stream_sales_window(spark.read.schema(SALE_EVENTS).parquet(f"{tables_dir}/sale_events.parquet"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _event(ts: str, category: str = "c", price: float = 1.0, quantity: int = 1, event_id: int = 0):
    """A made-up sale event for the tests."""
    return (event_id, ts, dt.datetime(2026, 12, 1), "P1", category, price, quantity, "R", None)


def _write_batch(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, SALE_EVENTS).coalesce(1).write.parquet(folder)


def _run_batches(spark, scratch_dir, transform, mode, keys=()):
    """Feed three batches one at a time and return the final state and per-batch output."""
    landing = os.path.join(scratch_dir, "landing")
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    batches = [
        [_event("2026-12-01 00:00:01", event_id=1), _event("2026-12-01 00:10:00", event_id=2)],
        [_event("2026-12-01 00:00:02", event_id=3)],
        [_event("2026-12-01 00:00:03", event_id=4)],
    ]
    for i, rows in enumerate(batches):
        _write_batch(spark, os.path.join(landing, f"b{i}"), rows)
        stream = stream_files(spark, os.path.join(landing, "*"), SALE_EVENTS)
        query = sinks.start_batch_table(transform(stream), out, checkpoint, mode)
        query.awaitTermination()
    return sinks.final_state(spark, out, mode, keys), spark.read.parquet(out)


def test_late_rows_update_windows_without_watermark(spark, scratch_dir):
    final, emitted = _run_batches(
        spark, scratch_dir, aggregations.stream_sales_window, "update", ("window_start", "category")
    )
    first = emitted.where(F.col("window_start") == dt.datetime(2026, 12, 1, 0, 0, 0))
    assert sorted(r.num_sales for r in first.collect()) == [1, 2, 3]
    row = final.where(F.col("window_start") == dt.datetime(2026, 12, 1, 0, 0, 0)).collect()
    assert [r.num_sales for r in row] == [3]


def test_watermark_drops_late_rows_and_emits_windows_once(spark, scratch_dir):
    final, _ = _run_batches(spark, scratch_dir, aggregations.stream_watermarked_window, "append")
    row = final.where(F.col("window_start") == dt.datetime(2026, 12, 1, 0, 0, 0)).collect()
    # After the first batch the watermark is 00:09:00, so the rows of later
    # batches for the first window are dropped, and that window is emitted once.
    assert [r.num_sales for r in row] == [1]
    # The window of 00:10:00 is still open: append mode has not emitted it.
    assert final.where(F.col("window_start") == dt.datetime(2026, 12, 1, 0, 10, 0)).count() == 0


def test_window_bounds(spark):
    events = spark.createDataFrame(
        [_event("2026-12-01 00:00:09.999"), _event("2026-12-01 00:00:10"), _event("2026-12-01T00:00:10.5"),
         _event("31/12/2026 25:61:00"), _event(""), _event(None)],
        SALE_EVENTS,
    )
    rows = aggregations.stream_sales_window(events).orderBy("window_start").collect()
    assert [(r.window_start.second, r.num_sales) for r in rows] == [(0, 1), (10, 2)]


def test_event_table_survives_a_restart_without_loss_or_repeats(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    rows = [_event(f"2026-12-01 00:00:{i:02d}", event_id=i) for i in range(40)]
    rows.append(rows[0])  # delivered twice, and stays twice
    expected = spark.createDataFrame(rows, SALE_EVENTS)
    expected.repartition(5).write.parquet(landing)
    first = streams.copy_events(spark, landing, out, files_at_once=2, one_batch=True)
    copied = first.count()
    assert 0 < copied < len(rows)
    written = streams.copy_events(spark, landing, out, files_at_once=2)
    assert written.count() == len(rows)
    assert written.drop("event_ts").exceptAll(expected).count() == 0
    assert expected.exceptAll(written.drop("event_ts")).count() == 0
    assert written.where(F.col("event_ts").isNull()).count() == 0


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(streams.sales_bursts, aggregations.SALES_BURSTS_SQL), (streams.silent_products, silences.SILENT_PRODUCTS_SQL)],
)
def test_bursts_and_silences_match_reference_sql(spark, job, sql, workload_name):
    tables_dir = workload(workload_name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _in_batches(spark, scratch_dir, transform, mode, batches, keys=()):
    """The state of ``transform`` after each batch of events."""
    landing = os.path.join(scratch_dir, "landing")
    for i, rows in enumerate(batches):
        _write_batch(spark, os.path.join(landing, f"b{i}"), rows)
        stream = stream_files(spark, os.path.join(landing, "*"), SALE_EVENTS)
        query = sinks.start_batch_table(transform(stream), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", mode)
        query.awaitTermination()
        yield sinks.final_state(spark, f"{scratch_dir}/out", mode, keys)


def test_a_late_sale_joins_two_bursts(spark, scratch_dir):
    events = [_event(f"2026-12-01 00:{minute}:00", event_id=i) for i, minute in enumerate(("00", "20", "10"))]
    batches = [[events[0], events[1]], [events[0], events[2]]]
    found = [
        sorted((r.burst_start.minute, r.burst_end.minute, r.num_sales) for r in state.collect())
        for state in _in_batches(spark, scratch_dir, aggregations.sales_bursts, "complete", batches)
    ]
    assert found == [[(0, 0, 1), (20, 20, 1)], [(0, 20, 3)]]


def test_a_silence_is_due_by_other_sales_and_withdrawn_by_a_late_one(spark, scratch_dir):
    steady = [_event(f"2026-12-01 {hour:02d}:00:00", event_id=hour) for hour in range(12)]
    other = [(100 + i, f"2026-12-0{day} 00:00:00", None, "P2", "c", 1.0, 1, "R", None) for i, day in enumerate((2, 3))]
    late = _event("2026-12-01 20:00:00", event_id=50)
    batches = [[*steady, other[0]], [other[1], steady[0]], [late]]
    found = [
        [(r.last_sale.hour, r.sales_24h) for r in silences.due_alerts(state).collect()]
        for state in _in_batches(spark, scratch_dir, silences.stream_silences, "update", batches, ("product_id",))
    ]
    assert found == [[(11, 12)], [(11, 12)], [(20, 13)]]


def test_best_sellers_stay_within_their_error(spark, scratch_dir, monkeypatch):
    import random

    monkeypatch.setattr(best_sellers, "COUNTERS", 30)
    chance = random.Random(4)
    units = {f"P{i:03d}": 3000 // (i + 1) + 1 for i in range(300)}
    sales = [(p, min(50, n - at)) for p, n in units.items() for at in range(0, n, 50)] + [("P000", 0), ("P001", -5), ("P002", None)]
    chance.shuffle(sales)
    rows = [(i, "", None, p, "c", 1.0, n, "R", None) for i, (p, n) in enumerate(sales)]
    batches = [rows[:200], rows[200:210], rows[210:]]
    *_, state = _in_batches(spark, scratch_dir, best_sellers.stream_units, "update", batches, ("summary",))
    best = best_sellers.best_sellers(state).collect()
    error = sum(units.values()) / 31
    assert [r["rank"] for r in best] == list(range(1, 11))
    assert all(0 <= units[r["product_id"]] - r["units"] <= error for r in best)
    left_out = set(units) - {r["product_id"] for r in best}
    assert max(units[p] for p in left_out) <= min(units[r["product_id"]] for r in best) + 2 * error

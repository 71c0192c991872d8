"""Streaming jobs: each streams a table of a workload folder to completion and returns its final state.

The stream reads the table's file as it would read new files landing in a
folder; ``availableNow`` processes everything present and stops.  Outputs and
checkpoints go to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import scratch_path
from mercato.sources.schemas import CSV_SALE_EVENTS, SALE_EVENTS
from mercato.sources.tables import products
from mercato.streaming import aggregations, best_sellers, silences, sinks
from mercato.streaming.sources import stream_csv_source, stream_files, stream_table

#: Files in one micro-batch.
FILES_AT_ONCE = 100


def _run(spark: SparkSession, result: DataFrame, name: str, output_mode: str, keys=()) -> DataFrame:
    base = scratch_path(spark, name)
    query = sinks.start_batch_table(result, f"{base}/batches", f"{base}/checkpoint", output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sinks.final_state(spark, f"{base}/batches", output_mode, keys)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw-token counts of the text lines, emitted whole after each batch (complete mode)."""
    counts = aggregations.stream_word_count(stream_table(spark, tables_dir, "text_lines"))
    return _run(spark, counts, "stream-word-count", "complete")


def stream_sales_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second windows per category of the sale events; only changed groups emitted (update mode)."""
    windows = aggregations.stream_sales_window(stream_table(spark, tables_dir, "sale_events"))
    return _run(spark, windows, "stream-sales-window", "update", keys=("window_start", "category"))



def stream_csv_sales_window(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The windows of :func:`stream_sales_window` over headered CSV files of sales in ``csv_dir``."""
    events = stream_csv_source(spark, csv_dir, CSV_SALE_EVENTS, max_files_per_trigger=FILES_AT_ONCE)
    windows = aggregations.stream_sales_window(events, time_column="timestamp")
    return _run(spark, windows, "stream-csv-sales-window", "update", keys=("window_start", "category"))


def stream_price_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sales per product of the sale events, compared with list prices (update mode)."""
    events = stream_table(spark, tables_dir, "sale_events", max_files_per_trigger=FILES_AT_ONCE)
    watched = aggregations.stream_price_watch(events, products(spark, tables_dir))
    return _run(spark, watched, "stream-price-watch", "update", keys=("hour_start", "product_id"))


def stream_watermarked_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second windows with a one-minute watermark; each window emitted once (append mode).

    Windows that the watermark has not passed when the input ends stay open and are not returned.
    """
    windows = aggregations.stream_watermarked_window(stream_table(spark, tables_dir, "sale_events"))
    return _run(spark, windows, "stream-watermarked-window", "append")


def sales_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of each product's sale events without a pause of more than ten minutes (complete mode)."""
    events = stream_table(spark, tables_dir, "sale_events", max_files_per_trigger=FILES_AT_ONCE)
    return _run(spark, aggregations.sales_bursts(events), "sales-bursts", "complete")


def silent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for products that sold steadily and then not at all for twelve hours."""
    events = stream_table(spark, tables_dir, "sale_events", max_files_per_trigger=FILES_AT_ONCE)
    revisions = _run(spark, silences.stream_silences(events), "silent-products", "update", keys=("product_id",))
    return silences.due_alerts(revisions)


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most units in the sale events, estimated in fixed memory."""
    events = stream_table(spark, tables_dir, "sale_events", max_files_per_trigger=FILES_AT_ONCE)
    summaries = _run(spark, best_sellers.stream_units(events), "stream-top-products", "update", keys=("summary",))
    return best_sellers.best_sellers(summaries)


def copy_events(spark: SparkSession, events_dir: str, out_dir: str, files_at_once: int, one_batch: bool = False) -> DataFrame:
    """Copy the sale events arriving in ``events_dir``, with their parsed time, into a Parquet table below ``out_dir``.

    A run goes on where the last one into ``out_dir`` stopped, and ends when all
    files are copied, or with ``one_batch`` after the first ``files_at_once`` of them.
    """
    events = stream_files(spark, events_dir, SALE_EVENTS, max_files_per_trigger=files_at_once)
    # A second batch would start a day later.
    pace = {"available_now": False, "processing_time": "1 day"} if one_batch else {}
    query = sinks.start_events_table(events, f"{out_dir}/table", f"{out_dir}/checkpoint", **pace)
    if one_batch:
        sinks.stop_after_batch(query)
    else:
        query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/table")

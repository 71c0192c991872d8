"""Streaming sinks: a checkpointed Parquet table, and per-batch result folders.

:func:`start_batch_table` writes each micro-batch's output to its own folder
``batch_id=<n>``; a retried batch rewrites its own folder, so the output is
exactly-once.  :func:`final_state` then reads the result as of the last batch
for the output mode used: all rows (append), the last table (complete) or the
latest revision of every key (update).
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators.events import with_event_time


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_batch_table(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    output_mode: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` writing every micro-batch's output to ``out_dir/batch_id=<n>`` as Parquet."""
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a failure rewrites only its own folder.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def final_state(spark: SparkSession, out_dir: str, output_mode: str, keys: Sequence[str] = ()) -> DataFrame:
    """The result of a :func:`start_batch_table` query as of its last micro-batch."""
    batches = spark.read.parquet(out_dir)
    columns = [c for c in batches.columns if c != "batch_id"]
    if output_mode == "append":
        return batches.select(*columns)
    if output_mode == "complete":
        last = batches.select(F.max("batch_id")).scalar()
        return batches.where(F.col("batch_id") == last).select(*columns)
    if output_mode == "update":
        if not keys:
            raise ValueError("update mode needs the key columns of the aggregate")
        values = [c for c in columns if c not in keys]
        latest = batches.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
        )
        return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values]).select(*columns)
    raise ValueError(f"unknown output mode {output_mode!r}")


def run_stream(
    df: DataFrame,
    output_mode: str,
    fmt: str = "console",
    timeout: float | None = None,
    checkpoint: str | None = None,
    path: str | None = None,
    query_name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start ``df`` into a sink and wait for it, at most ``timeout`` seconds.

    The query processes the input available at start (``availableNow``) and
    ends on its own; when the timeout passes first it is stopped, so a caller
    never blocks forever.  ``memory`` sinks keep results on the driver and are
    meant for small checks only.
    """
    writer = df.writeStream.outputMode(output_mode).format(fmt).options(**options).trigger(availableNow=True)
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start(path) if path is not None else writer.start()
    finished = query.awaitTermination(timeout) if timeout is not None else query.awaitTermination()
    if finished is False:
        query.stop()
    return query


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a running query once it has committed a batch; it can be started again from its checkpoint."""
    while query.isActive and not (query.lastProgress or {}).get("numInputRows"):
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_events_table(
    events: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Copy a sale-event stream, with its parsed event time, into a Parquet table.

    The file sink records every committed batch in the table's metadata log
    under the checkpoint's control, so a query stopped at any point and
    restarted from ``checkpoint`` neither loses nor repeats rows; readers of
    ``table_dir`` see committed batches only.
    """
    writer = (
        with_event_time(events)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start(table_dir)

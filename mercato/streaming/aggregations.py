"""Streaming aggregates: running word counts and event-time windows of sales.

The transforms accept batch and streaming DataFrames alike, so a stream's
final state can be checked against the same code run as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import parse_event_time
from mercato.functions.money import line_cents, to_money
from mercato.functions.text import split_tokens


def stream_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running ``word, count`` of raw tokens: split at every single space, case kept, no filter."""
    words = lines.select(F.explode(split_tokens(F.col(column), "raw")).alias("word"))
    return words.groupBy("word").count()


def _windowed(events: DataFrame, duration: str, watermark: str | None, time_column: str) -> DataFrame:
    timed = events.withColumns(
        {
            "event_ts": parse_event_time(time_column),
            "revenue_cents": line_cents("quantity", "price"),
        }
    )
    if watermark is not None:
        timed = timed.withWatermark("event_ts", watermark)
    grouped = timed.groupBy(F.window("event_ts", duration).alias("w"), "category").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum("revenue_cents").alias("rev_total"),
        F.count("revenue_cents").alias("rev_n"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "category",
        "num_sales",
        to_money("rev_total").alias("total_revenue"),
        F.try_divide(to_money("rev_total"), F.col("rev_n")).alias("avg_revenue"),
    )


def stream_sales_window(
    events: DataFrame, duration: str = "10 seconds", time_column: str = "event_time"
) -> DataFrame:
    """Sales count, revenue total and mean per tumbling event-time window and category.

    Windows are ``[start, start + duration)`` aligned to whole multiples of the
    duration.  Rows without a parseable event time are left out.  There is no
    watermark, so a late row still updates its window and the state keeps
    every window; :func:`stream_watermarked_window` bounds it.
    """
    return _windowed(events, duration, None, time_column)


def stream_watermarked_window(
    events: DataFrame, duration: str = "10 seconds", delay: str = "1 minute", time_column: str = "event_time"
) -> DataFrame:
    """:func:`stream_sales_window` with bounded state.

    Rows later than ``delay`` behind the latest event time seen are dropped,
    and in append mode each window is emitted once, when it can no longer change.
    """
    return _windowed(events, duration, delay, time_column)


def stream_price_watch(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product and UTC hour, and how their prices compare with the catalog's.

    ``price_ratio`` is revenue over what the same units cost at list price: 1 is
    list price, 0.6 is 40% off.  An event delivered again counts once, however
    late, so the state keeps every event id.  Events without a usable time,
    price, quantity or list price are left out.
    """
    listed = products.where("base_price is not null").select("product_id", "base_price")
    usable = (
        events.select("event_id", "product_id", "quantity", "price", parse_event_time("event_time").alias("event_ts"))
        .where("event_ts is not null and price is not null and quantity is not null")
        .join(listed, "product_id")
        .dropDuplicates(["event_id"])
    )
    totals = usable.groupBy(F.window("event_ts", "1 hour")["start"].alias("hour_start"), "product_id").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum("quantity").alias("units"),
        F.sum(line_cents("quantity", "price")).alias("paid"),
        F.sum(line_cents("quantity", "base_price")).alias("listed"),
    )
    return totals.select(
        "hour_start", "product_id", "num_sales", "units", to_money("paid").alias("revenue"),
        F.try_divide(F.col("paid").cast("double"), F.col("listed")).alias("price_ratio"),
    )


def sales_bursts(events: DataFrame, pause: str = "10 minutes") -> DataFrame:
    """Runs of one product's sales that follow each other within ``pause``.

    A late sale extends a run or joins two into one, however late it is, so the
    state keeps all runs and event ids, and the result is sent whole (complete
    mode).  An event delivered again counts once; events without a usable time
    are left out.
    """
    timed = events.select(
        "event_id", "product_id", "quantity", line_cents().alias("cents"), parse_event_time("event_time").alias("event_ts")
    ).where("event_ts is not null").dropDuplicates(["event_id"])
    return timed.groupBy("product_id", F.session_window("event_ts", pause).alias("run")).agg(
        F.min("event_ts").alias("burst_start"), F.max("event_ts").alias("burst_end"), F.count(F.lit(1)).alias("num_sales"),
        F.sum("quantity").alias("units"), to_money(F.sum("cents")).alias("revenue"),
    ).drop("run")


# Reference SQL (DuckDB) for the final state of the running aggregates.
STREAM_WORD_COUNT_SQL = """SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word"""

_EVENT_TS_SQL = (r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') "
                 r"THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END")
STREAM_SALES_WINDOW_SQL = f"""SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       category, count(*) AS num_sales, CAST(sum(rev) AS DOUBLE) AS total_revenue,
       CAST(sum(rev) AS DOUBLE) / count(rev) AS avg_revenue
FROM (SELECT {_EVENT_TS_SQL} AS ts, category,
             CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS rev FROM sale_events)
WHERE ts IS NOT NULL GROUP BY ALL"""
STREAM_PRICE_WATCH_SQL = f"""SELECT date_trunc('hour', ts) AS hour_start, product_id, count(*) AS num_sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * paid) AS DOUBLE) AS revenue,
       CAST(sum(quantity * paid) AS DOUBLE) / NULLIF(CAST(sum(quantity * listed) AS DOUBLE), 0) AS price_ratio
FROM (SELECT DISTINCT ON (event_id) {_EVENT_TS_SQL} AS ts, product_id, quantity, CAST(price AS DECIMAL(18,2)) AS paid,
             CAST(base_price AS DECIMAL(18,2)) AS listed
      FROM sale_events JOIN (SELECT product_id, base_price FROM products) USING (product_id))
WHERE ts IS NOT NULL AND paid IS NOT NULL AND quantity IS NOT NULL AND listed IS NOT NULL GROUP BY ALL"""
SALES_BURSTS_SQL = f"""WITH e AS (SELECT DISTINCT ON (event_id) product_id, {_EVENT_TS_SQL} AS ts, quantity,
       CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS rev FROM sale_events),
s AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY product_id ORDER BY ts) + INTERVAL 10 MINUTES, true) AS first
      FROM e WHERE ts IS NOT NULL),
b AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY product_id ORDER BY ts) AS burst FROM s)
SELECT product_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS num_sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DOUBLE) AS revenue
FROM b GROUP BY product_id, burst"""

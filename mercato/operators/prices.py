"""Live prices next to the last price that the shops sold a product at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.dates import parse_event_time
from mercato.operators.events import EVENT_TS_SQL


def price_in_effect(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Each sale event with the last shop price of its product on an earlier day.

    ``last_sold`` is the last day before the event's UTC day on which a shop sold
    the product for more than nothing; of several sales on that day the one with
    the highest transaction id, then the last file, sets ``last_price``.  An
    event delivered again counts once.  Events without a usable time or an
    earlier shop sale stay, with NULL.

    Only the distinct days of events and sales are put in order for each product,
    a few hundred rows whatever the number of events, and events then look up
    their day.
    """
    received = events.dropDuplicates(["event_id"]).select(
        "event_id", parse_event_time("event_time").alias("event_ts"), "product_id", "price"
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_ts") / 86_400_000_000).cast("int"))
    timed = received.withColumn("day", day)
    sold = (
        sales.where("price > 0 and date is not null")
        .groupBy("product_id", F.col("date").alias("day"))
        .agg(F.max(F.struct("transaction_id", "source_file", "price"))["price"].alias("price"))
        .select("product_id", "day", F.struct(F.col("day").alias("last_sold"), F.col("price").alias("last_price")).alias("sold"))
    )
    asked = timed.where("day is not null").select("product_id", "day").distinct().withColumn(
        "sold", F.lit(None).cast(sold.schema["sold"].dataType)
    )
    # On the day of an event, its row comes before the shops' sales of that day.
    in_order = Window.partitionBy("product_id").orderBy("day", F.col("sold").isNotNull())
    before = (
        asked.unionByName(sold)
        .withColumn("before", F.last("sold", ignorenulls=True).over(in_order))
        .where("sold is null").select("product_id", "day", "before.*")
    )
    return timed.join(before, ["product_id", "day"], "left").select(
        "event_id", "event_ts", "product_id", "price", "last_sold", "last_price",
        (F.col("price") / F.col("last_price")).alias("price_ratio"),
    )


PRICE_IN_EFFECT_SQL = osql.with_sales(
    f""", e AS (SELECT DISTINCT ON (event_id) event_id, {EVENT_TS_SQL} AS event_ts, product_id, price FROM sale_events),
d AS (SELECT product_id, date, price FROM sales WHERE price > 0 AND date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY transaction_id DESC, source_file DESC) = 1)
SELECT event_id, event_ts, e.product_id, e.price, d.date AS last_sold, d.price AS last_price, e.price / d.price AS price_ratio
FROM e ASOF LEFT JOIN d ON e.product_id = d.product_id AND CAST(event_ts AS DATE) > d.date"""
)

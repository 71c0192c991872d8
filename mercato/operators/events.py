"""Sale-event parsing: event time and the JSON attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import parse_event_time

def _json_string(parsed, name: str):
    """Field ``name`` of a parsed JSON object when its value is a JSON string."""
    value = F.variant_get(parsed, f"$.{name}", "variant")
    return F.when(F.to_json(value).startswith('"'), F.try_variant_get(parsed, f"$.{name}", "string"))


def _json_int(parsed, name: str):
    """Field ``name`` of a parsed JSON object when its value is a JSON integer that fits an int."""
    value = F.variant_get(parsed, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("BIGINT"), F.try_variant_get(parsed, f"$.{name}", "int"))


def parse_event_attrs(events: DataFrame) -> DataFrame:
    """event_id with the channel, installments and coupon of the JSON attrs.

    channel and coupon are taken only when their JSON value is a string, and
    installments only when it is a JSON integer that fits an int: a quoted
    number, a fraction or another type gives NULL for that field alone.  NULL,
    invalid JSON or a value that is not an object gives NULL in all three;
    missing keys give NULL and extra keys are ignored.  The text is parsed once
    into Spark's binary variant form and the fields are read from it.
    """
    # A path into a value that is not an object reads NULL, so arrays and
    # scalars need no separate check.
    # The parser stops after the first value, so the text is read as the only
    # entry of an array: text behind the value then makes it invalid.  Only a
    # text that closes the array itself needs a second look, as an object's entry.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("attrs"), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("attrs"), F.lit("}")))
    closes = F.col("attrs").rlike(r"\}\s*\]")
    parsed = events.select("event_id", F.when(~closes | held.isNotNull(), listed).alias("a"))
    whole = F.when(F.variant_get("a", "$[1]", "variant").isNull(), F.variant_get("a", "$[0]", "variant"))
    return parsed.select("event_id", whole.alias("a")).select(
        "event_id",
        _json_string(F.col("a"), "channel").alias("channel"),
        _json_int(F.col("a"), "installments").alias("installments"),
        _json_string(F.col("a"), "coupon").alias("coupon"),
    )


def with_event_time(events: DataFrame, column: str = "event_ts") -> DataFrame:
    """Add the parsed UTC event time (NULL when missing or unparseable)."""
    return events.withColumn(column, parse_event_time("event_time"))


PARSE_EVENT_ATTRS_SQL = """SELECT event_id,
       CASE WHEN json_type(a, '$.channel') = 'VARCHAR' THEN json_extract_string(a, '$.channel') END AS channel,
       CASE WHEN json_type(a, '$.installments') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(a, '$.installments') AS INTEGER) END AS installments,
       CASE WHEN json_type(a, '$.coupon') = 'VARCHAR' THEN json_extract_string(a, '$.coupon') END AS coupon
FROM (SELECT event_id, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS a
      FROM sale_events)"""

# Event time as a UTC instant, for the streaming reference SQL.
EVENT_TS_SQL = (r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') "
                r"THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END")
STREAM_EVENTS_TO_TABLE_SQL = f"SELECT *, {EVENT_TS_SQL} AS event_ts FROM sale_events"


# Candidate watermark delays: label and length in seconds.
DEFAULT_DELAYS = (
    ("1 minute", 60),
    ("10 minutes", 600),
    ("1 hour", 3600),
    ("3 hours", 10800),
    ("1 day", 86400),
    ("3 days", 259200),
)


def watermark_coverage(events: DataFrame, delays=DEFAULT_DELAYS) -> DataFrame:
    """For each candidate watermark delay, the events that arrive later than it.

    Lateness is ``received_at`` minus the parsed event time; events without a
    parseable time are left out.  Returns ``delay, delay_seconds,
    timed_events, late_events, late_share`` from one aggregation, to choose the
    delay of a watermarked stream.
    """
    timed = events.select(
        ((F.unix_micros("received_at") - F.unix_micros(parse_event_time("event_time"))) / 1_000_000).alias("lateness")
    ).where(F.col("lateness").isNotNull())
    counts = timed.agg(
        F.count(F.lit(1)).alias("timed"),
        *[F.count_if(F.col("lateness") > seconds).alias(f"late_{i}") for i, (_, seconds) in enumerate(delays)],
    )
    rows = [
        F.struct(
            F.lit(label).alias("delay"),
            F.lit(seconds).cast("bigint").alias("delay_seconds"),
            F.col("timed").alias("timed_events"),
            F.col(f"late_{i}").alias("late_events"),
            F.try_divide(F.col(f"late_{i}"), F.col("timed")).alias("late_share"),
        )
        for i, (label, seconds) in enumerate(delays)
    ]
    return counts.select(F.inline(F.array(*rows)))


WATERMARK_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS delay, CAST({seconds} AS BIGINT) AS delay_seconds, count(*) AS timed_events,
       count(*) FILTER (WHERE lateness > {seconds}) AS late_events,
       count(*) FILTER (WHERE lateness > {seconds}) / count(*) AS late_share
FROM (SELECT epoch_us(received_at) / 1e6 - epoch_us({EVENT_TS_SQL}) / 1e6 AS lateness FROM sale_events)
WHERE lateness IS NOT NULL"""
    for label, seconds in DEFAULT_DELAYS
)

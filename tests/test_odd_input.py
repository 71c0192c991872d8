"""Rare but legal input, with rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.functions.money import mean_money
from mercato.functions.quantiles import exact_percentiles
from mercato.operators.events import parse_event_attrs
from mercato.operators.sales import approx_distinct_counts
from mercato.operators.text import vocabulary_size
from mercato.plans import streams
from mercato.plans.jobs import write_sales_reports
from mercato.sources import schemas
from mercato.sources.files import csv_scan, csv_sink
from mercato.streaming.sources import stream_csv_source

PURCHASES = "transaction_id string, date string, customer_id string, product_id string, product_name string, " \
            "category string, quantity int, price double, region string, source_file string"


def test_vocabulary_has_a_row_for_a_mode_without_words(spark):
    lines = spark.createDataFrame([("123 456 123",)], "value string")
    found = dict(map(tuple, vocabulary_size(lines).collect()))
    assert set(found) == {"loose", "alpha"} and found["alpha"] == 0


def test_distinct_estimate_counts_the_empty_string(spark):
    rows = [("T1", None, "c", "p", "n", "", 1, 1.0, "r", "f"), ("T2", None, "c", "p", "n", "x", 1, 1.0, None, "f")]
    row = approx_distinct_counts(spark.createDataFrame(rows, PURCHASES)).first()
    assert (row.num_categories, row.num_regions, row.num_customers) == (2, 1, 1)


def test_attributes_followed_by_other_text_are_invalid(spark):
    # Deliberately corrupted attributes, made up for the test.
    texts = ['{"channel":"app"}', '{"channel":"app"} trailing', '{"channel":"app"},{"x":1}', '{"channel":"app"}]', '[]', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "event_id long, attrs string")
    assert [r.channel for r in parse_event_attrs(rows).orderBy("event_id").collect()] == ["app"] + [None] * 5


def test_small_negative_mean_has_no_signed_zero(spark):
    (mean,) = spark.range(1).select(mean_money(F.lit(-1), F.lit(1000))).first()
    assert str(mean) == "0.0"


def test_report_rows_are_counted_with_line_breaks_in_names(spark, scratch_dir):
    rows = [("T1", "2026-01-02", "c", "p1", "two\nlines", "x", 1, 1.0, "r", "f"), ("T2", "2026-01-02", "c", "p2", "b", "x", 2, 1.0, "r", "f")]
    out = f"{scratch_dir}/reports"
    counts = dict(map(tuple, write_sales_reports(spark.createDataFrame(rows, PURCHASES), out).collect()))
    assert counts["top_products"] == 2
    assert csv_scan(spark, f"{out}/top_products", multiline=True).count() == 2


def test_csv_stream_reads_what_the_sink_wrote(spark, scratch_dir):
    rows = [("", "a"), (None, "b"), ("x", "c")]
    written = spark.createDataFrame(rows, "k string, v string")
    csv_sink(written, f"{scratch_dir}/in")
    stream = stream_csv_source(spark, f"{scratch_dir}/in", written.schema)
    query = stream.writeStream.format("memory").queryName("csv_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {tuple(r) for r in spark.table("csv_rows").collect()} == set(rows)


def test_streams_read_a_table_stored_as_a_folder(spark, scratch_dir):
    lines = spark.createDataFrame([(i, "f", i, "one two" if i % 2 else "two") for i in range(8)], schemas.TABLES["text_lines"])
    lines.repartition(4).write.parquet(f"{scratch_dir}/text_lines.parquet")
    lines.limit(1).write.parquet(f"{scratch_dir}/text_lines_old.parquet")
    assert {tuple(r)[:2] for r in streams.stream_word_count(spark, scratch_dir).collect()} == {("one", 4), ("two", 8)}


def test_percentiles_of_hand_computed_values(spark):
    rows = spark.createDataFrame([("m", v) for v in (10.0, 20.0, 30.0, 40.0)], "g string, v double")
    assert exact_percentiles(rows, "g", "v", [0.25, 0.5, 1.0]).first().cuts == [17.5, 25.0, 40.0]

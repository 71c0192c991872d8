"""Declared schemas of the raw inputs.

Reading with a declared schema skips inference, fails fast when an export
changes shape, and lets Parquet prune columns and push filters to the scan.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sales export: one product per row, as delivered by the shops.
PURCHASES = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("date", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("region", StringType()),
        StructField("source_file", StringType()),
    ]
)

# The product catalog.
PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("base_price", DoubleType()),
    ]
)

# Sale events as received by the stream collector.
SALE_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_time", StringType()),
        StructField("received_at", TimestampType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("region", StringType()),
        StructField("attrs", StringType()),
    ]
)

# Sale events as shops deliver them in CSV files.
CSV_SALE_EVENTS = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("region", StringType()),
    ]
)

# Lines of review notes, one row per line of a text file.
TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

TABLES = {
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "sale_events": SALE_EVENTS,
    "text_lines": TEXT_LINES,
}

"""File sources and sinks: headered CSV, plain text and Parquet.

The CSV options make a write/read round trip lossless for strings: quotes are
escaped by doubling (RFC 4180), leading and trailing spaces are kept, an empty
string is written as ``""`` and NULL as an empty field, and the reader maps
only the unquoted empty field back to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader turns a field equal to nullValue into NULL.  Unquoted empty fields
# are NULL regardless; a marker that never occurs keeps quoted "" as an empty string.
#: Records in a written CSV file at most: files with line breaks in their fields are read by one task each.
RECORDS_PER_FILE = 500_000
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000"}


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = False,
    rejected: str | None = None,
) -> DataFrame:
    """Read headered CSV written by :func:`csv_sink` (or any RFC 4180 file).

    Without a schema, types are inferred, which costs an extra pass over the
    data; declare one for large inputs.  ``multiline`` allows line breaks inside
    quoted fields but stops files from being split across tasks.  ``rejected``
    names a string column of the schema that takes the text of records which do
    not fit the other columns; it is NULL for all others.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.option("multiLine", str(multiline).lower())
    if rejected is not None:
        reader = reader.option("columnNameOfCorruptRecord", rejected)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV to the folder ``path``.

    By default an existing folder is an error; ``mode="overwrite"`` replaces
    what an earlier run wrote there.  A large table becomes many files.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``."""
    return spark.read.text(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)

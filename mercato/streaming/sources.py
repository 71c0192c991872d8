"""Streaming sources: folders watched for new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercato.sources.files import CSV_READ_OPTIONS
from mercato.sources.schemas import TABLES
from mercato.sources.tables import table_path


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """A stream of the rows of files arriving in the folder ``path``.

    ``glob`` keeps only matching file names; ``max_files_per_trigger`` bounds
    each micro-batch, which keeps batches small when a backlog has built up.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` of a workload folder, stored as one file or as a folder of part files."""
    path = table_path(tables_dir, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return stream_files(spark, path, TABLES[name], max_files_per_trigger=max_files_per_trigger)
    return stream_files(
        spark, tables_dir, TABLES[name], glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger
    )


def stream_text_source(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files arriving in ``path``, one file per micro-batch by default."""
    return spark.readStream.option("maxFilesPerTrigger", int(max_files_per_trigger)).text(path)


def stream_csv_source(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headered CSV files arriving in ``path``, read with a declared schema; quoted fields may hold line breaks."""
    options = CSV_READ_OPTIONS | {"multiLine": "true"}
    return stream_files(spark, path, schema, fmt="csv", max_files_per_trigger=max_files_per_trigger, **options)

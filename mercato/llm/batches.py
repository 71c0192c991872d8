"""Size of the batches in which texts are passed to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Texts run to thousands of characters, so Spark's usual 10,000 rows would take hundreds of MB in each worker.
TEXTS_AT_ONCE = 2_000


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, in a session that passes at most TEXTS_AT_ONCE rows to Python at a time."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
    return texts

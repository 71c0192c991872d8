"""Session helpers: the shared scratch folder and checkpoints in it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows for one task where it holds them all.
ROWS_PER_TASK = 1_000_000
#: Whether Spark deletes a query's shuffle files when the query ends, not when the driver next collects its garbage.
EARLY_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and registered as the checkpoint folder.  On a cluster the
    setting is required, since a machine-local folder is not visible to the
    executors that would need to read it back.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="mercato-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's tables, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote at a path from scratch_path(); nothing may read it any more."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def early_cleanup(spark: SparkSession) -> Iterator[None]:
    """For jobs of many steps: shuffle files of each step go when it ends.  Afterwards the session is as it was."""
    before = spark.conf.get(EARLY_CLEANUP, None)
    spark.conf.set(EARLY_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(EARLY_CLEANUP)
        else:
            spark.conf.set(EARLY_CLEANUP, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` partitioned by ``columns``, with more partitions the more rows there are, so that a task's memory stays the same.

    The rows are counted first; for Parquet files that takes no scan.
    """
    width = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(width, *columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to and read from the shared checkpoint folder, for steps that are repeated many times.

    Spark then plans each step by the size of the files.  After a checkpoint it
    keeps its estimates, which grow with every step.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

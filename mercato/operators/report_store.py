"""Sales reports that are brought up to date file by file.

A store is a folder with one ``update-<n>`` folder for each delivery.  It holds

* ``files``: what the delivered files hold, in a few numbers each,
* ``versions``: the delivered rows that are now valid for their transaction,
  each with the row it replaced, and
* ``reports``: the totals of all items after this delivery.

An update reads the new files, the stored versions of their transactions and the
last totals, but no earlier file.  Totals are sums and counts, so what a
corrected row had added can be taken back.  Files that were delivered before and
hold the same transactions are left out at once.  ``reports`` is written last; an
update that stopped before is ignored, and delivering its files again repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import oracle_sql as osql
from mercato.functions.money import line_cents, to_money
from mercato.operators.sales import enrich_sales
from mercato.session import ROWS_PER_TASK

#: The item of a sale in each report.
ITEMS = {
    "category": "category", "region": "region", "product": "product_id", "customer": "customer_id", "month": "month",
}
VALUES = [*ITEMS.values(), "quantity", "cents"]
TOTALS = ["num_transactions", "quantity", "with_quantity", "cents", "with_revenue"]


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def finished_updates(spark: SparkSession, store: str) -> tuple[list[str], str]:
    """Folders of the finished updates in order, and an unused one for the next."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(store)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    numbers = sorted(int(name.removeprefix("update-")) for name in names if name.startswith("update-"))
    path = lambda number: f"{store.rstrip('/')}/update-{number}"
    finished = [path(n) for n in numbers if _exists(spark, f"{path(n)}/reports/_SUCCESS")]
    return finished, path(max(numbers, default=0) + 1)


def _item_totals(rows: DataFrame, sign: int) -> DataFrame:
    """What each of ``rows`` adds to the totals of its items, or takes back if ``sign`` is -1."""
    items = F.inline(F.array(*[F.struct(F.lit(name).alias("report"), F.col(c).alias("item")) for name, c in ITEMS.items()]))
    one = F.lit(sign).cast("long")
    number = lambda c: F.when(F.col(c).isNotNull(), one).otherwise(0)
    amount = lambda c: F.coalesce(F.col(c) * one, F.lit(0))
    return rows.select(
        items, one.alias("num_transactions"), amount("quantity").alias("quantity"), number("quantity").alias("with_quantity"),
        amount("cents").alias("cents"), number("cents").alias("with_revenue"),
    )


def _file_contents(delivered: DataFrame) -> DataFrame:
    """``source_file, num_rows, low, high``: how many rows each file has, and sums that tell its transactions from others."""
    ids = F.xxhash64("transaction_id")
    return delivered.groupBy("source_file").agg(
        F.count("*").alias("num_rows"), F.sum(ids.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(ids, 32)).alias("high"),
    )


def update_reports(delivered: DataFrame, store: str) -> None:
    """Add the export rows ``delivered`` to the reports in the folder ``store``, which is made if it doesn't exist.

    Of all rows of a transaction the one from its last file counts.  Rows that
    the store knows already, or knows later ones of, change nothing.  Only one
    update may run at a time.
    """
    spark = delivered.sparkSession
    finished, folder = finished_updates(spark, store)
    contents = _file_contents(delivered)
    contents.write.parquet(f"{folder}/files")
    files = spark.read.schema(contents.schema).parquet(f"{folder}/files")
    if finished:
        listed = [f"{path}/files" for path in finished if _exists(spark, f"{path}/files")]
        if listed:
            again = files.join(spark.read.schema(contents.schema).parquet(*listed), files.columns, "left_semi")
            files = files.join(again, "source_file", "left_anti")
            delivered = delivered.join(again.select("source_file"), "source_file", "left_anti")
        num_rows = files.agg(F.sum("num_rows")).first()[0]
        if not num_rows:
            return

    typed = enrich_sales(delivered).withColumn("month", F.date_format("date", "yyyy-MM")).withColumn("cents", line_cents())
    last = lambda rows: rows.groupBy("transaction_id").agg(F.max(F.struct("source_file", *VALUES)).alias("row"))
    new = last(typed).select("transaction_id", "row.*")
    if finished:
        known = spark.read.parquet(*[f"{path}/versions" for path in finished])
        if num_rows <= ROWS_PER_TASK:  # so the stored versions of all other transactions stay where they are
            known = known.join(F.broadcast(delivered.select("transaction_id")), "transaction_id", "left_semi")
        new = new.join(last(known).withColumnRenamed("row", "replaced"), "transaction_id", "left").where(
            F.col("replaced").isNull() | (F.col("source_file") > F.col("replaced.source_file"))
        )
    else:
        new = new.withColumn("replaced", F.when(F.lit(False), F.struct("source_file", *VALUES)))
    new.write.parquet(f"{folder}/versions")

    changes = spark.read.schema(new.schema).parquet(f"{folder}/versions")
    totals = _item_totals(changes, 1).unionByName(_item_totals(changes.where("replaced is not null").select("replaced.*"), -1))
    if finished:
        totals = totals.unionByName(spark.read.parquet(f"{finished[-1]}/reports"))
    totals.groupBy("report", "item").agg(*[F.sum(c).alias(c) for c in TOTALS]).where("num_transactions > 0").write.parquet(
        f"{folder}/reports"
    )


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """The reports after the last finished update: transactions, units and revenue of every item."""
    finished, _ = finished_updates(spark, store)
    known = lambda value, n: F.when(F.col(n) > 0, value)
    return spark.read.parquet(f"{finished[-1]}/reports").select(
        "report", "item", "num_transactions", known(F.col("quantity"), "with_quantity").alias("total_quantity"),
        known(to_money("cents"), "with_revenue").alias("total_revenue"),
    )


SALES_REPORTS_BY_ITEM_SQL = osql.with_sales(
    """, l AS (SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC) = 1),
i AS (SELECT 'category' AS report, category AS item, quantity, rev FROM l
      UNION ALL SELECT 'region', region, quantity, rev FROM l
      UNION ALL SELECT 'product', product_id, quantity, rev FROM l
      UNION ALL SELECT 'customer', customer_id, quantity, rev FROM l
      UNION ALL SELECT 'month', strftime(date, '%Y-%m'), quantity, rev FROM l)
SELECT report, item, count(*) AS num_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(rev) AS DOUBLE) AS total_revenue
FROM i GROUP BY report, item"""
)

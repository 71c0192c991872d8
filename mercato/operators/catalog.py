"""Joins of the sales export with the product catalog, and appending export batches.

Spark broadcasts the catalog when its measured size allows and shuffles both
sides otherwise.  Product ids match exactly: case and spaces matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import dealt_out


def catalog_enrich(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales row with catalog_name, catalog_category and base_price (NULL when unknown)."""
    catalog = products.select(
        "product_id",
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        "base_price",
    )
    return purchases.join(catalog, "product_id", "left").select(
        *purchases.columns, "catalog_name", "catalog_category", "base_price"
    )


def known_product_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows whose product is in the catalog (semi join: no catalog column is added)."""
    return purchases.join(products.select("product_id"), "product_id", "left_semi").select(*purchases.columns)


def orphan_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows whose product id is not in the catalog; a NULL id is an orphan."""
    return purchases.join(products.select("product_id"), "product_id", "left_anti").select(*purchases.columns)


def unsold_products(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog rows whose product id never appears in the sales export.

    The sold ids are reduced to distinct values first (a partial aggregate on
    the map side), so only ids, not sales rows, reach the join.
    """
    sold = purchases.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, "product_id", "left_anti").select(*products.columns)


def catalog_reconcile(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product id in either table: sales count, catalog and sales membership."""
    sold = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("num_sales"))
        .withColumn("in_sales", F.lit(True))
    )
    catalog = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("product_name").alias("catalog_name"), "base_price", F.lit(True).alias("in_catalog")
    )
    joined = sold.join(catalog, "product_id", "full")
    return joined.select(
        "product_id",
        F.coalesce("num_sales", F.lit(0)).cast("bigint").alias("num_sales"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        "catalog_name",
        "base_price",
    )


def union_sales_batches(*batches: DataFrame, distinct: bool = True) -> DataFrame:
    """Append export batches by column name; with ``distinct``, keep identical rows once (NULLs equal).

    Rows that share a transaction id but differ anywhere, such as corrections,
    all stay.  Rows are dealt out before they are compared, and a task holds
    copies once, so its memory depends neither on the size of a file nor on the
    number of copies.
    """
    if not batches:
        raise ValueError("at least one batch is required")
    appended = reduce(DataFrame.unionByName, batches)
    if not distinct:
        return appended
    # Fractions are left out of the key: Spark compares them in a form of its own and would shuffle again.
    key = [name for name, kind in appended.dtypes if kind not in ("double", "float")]
    return dealt_out(appended, *key).distinct()


CATALOG_ENRICH_SQL = """SELECT p.*, c.product_name AS catalog_name, c.category AS catalog_category, c.base_price
FROM purchases p LEFT JOIN products c ON p.product_id = c.product_id"""
KNOWN_PRODUCT_SALES_SQL = """SELECT * FROM purchases p
WHERE EXISTS (SELECT 1 FROM products c WHERE c.product_id = p.product_id)"""
ORPHAN_SALES_SQL = """SELECT * FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM products c WHERE c.product_id = p.product_id)"""
UNSOLD_PRODUCTS_SQL = """SELECT * FROM products c
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.product_id = c.product_id)"""
CATALOG_RECONCILE_SQL = """SELECT coalesce(s.product_id, c.product_id) AS product_id,
       CAST(coalesce(s.num_sales, 0) AS BIGINT) AS num_sales,
       c.product_id IS NOT NULL AS in_catalog, s.product_id IS NOT NULL AS in_sales,
       c.product_name AS catalog_name, c.base_price
FROM (SELECT product_id, count(*) AS num_sales FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id) s
FULL OUTER JOIN (SELECT * FROM products WHERE product_id IS NOT NULL) c ON s.product_id = c.product_id"""
UNION_SALES_BATCHES_SQL = "SELECT DISTINCT * FROM purchases"


def _load_day(source_file):
    """The load day folder of an export file, ``exports/<load day>/...``."""
    return F.regexp_extract(source_file, r"^exports/([^/]+)/", 1)


def corrected_sales(purchases: DataFrame) -> DataFrame:
    """The export with corrections applied: each transaction as its latest file states it.

    Exact repeats are kept once.  A transaction id delivered in several files
    keeps only the rows of its latest file, ordered by load day, then
    correction files (``.retificado``) after originals, then file name.  Rows
    without an id or a file name are left out, as no version of them is known.
    The export is read and shuffled once, by transaction id.
    """
    version = F.struct(
        _load_day(F.col("source_file")).alias("day"),
        F.col("source_file").endswith(".retificado").alias("correction"),
        F.col("source_file").alias("file"),
    )
    known = purchases.where(F.col("transaction_id").isNotNull() & F.col("source_file").isNotNull())
    rows = known.repartition("transaction_id").distinct()
    latest = F.max(version).over(Window.partitionBy("transaction_id"))
    return rows.withColumn("__latest", latest["file"]).where("source_file = __latest").drop("__latest")


CORRECTED_SALES_SQL = r"""WITH r AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT transaction_id,
             max({'day': regexp_extract(source_file, '^exports/([^/]+)/', 1),
                  'correction': source_file LIKE '%.retificado',
                  'file': source_file}).file AS source_file
      FROM r GROUP BY transaction_id)
SELECT r.* FROM r SEMI JOIN l ON r.transaction_id = l.transaction_id AND r.source_file = l.source_file"""

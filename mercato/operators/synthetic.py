"""Seeded generator of synthetic sales in the export's layout, for load tests at any size.

Rows come from ``spark.range(n)``; every random draw is a hash of
``(seed, field, row id)``, so the same seed and parameters give the same rows
however the work is partitioned, and generation needs no shuffle: the
category is drawn from an alias table of the (few) category weights, and the
product is an equi-join against the broadcast catalog.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Sales regions used when no list is given.
DEFAULT_REGIONS = ("Sudeste", "Sul", "Nordeste", "Norte", "Centro-Oeste")
# Customer ids are drawn uniformly from C100 to C999.
CUSTOMER_RANGE = (100, 999)
# Quantity bands by unit price: above 1000 sells 1-2 units, above 200 1-3, else 1-10.
QUANTITY_BANDS = ((1000.0, 2), (200.0, 3))
DEFAULT_MAX_QUANTITY = 10
_HASH_BITS = 53


def uniform(seed: int, field: str, row_id) -> "F.Column":
    """A uniform draw in [0, 1) determined by ``(seed, field, row_id)`` alone."""
    bits = F.xxhash64(F.lit(int(seed)), F.lit(field), row_id).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))
    return bits.cast("double") / float(1 << _HASH_BITS)


def alias_table(weights: Sequence[float]) -> tuple[list[float], list[int]]:
    """Walker's alias table for drawing index i with probability ``weights[i] / sum(weights)``.

    A draw takes a uniform slot s and a uniform u: it keeps s when
    ``u < keep[s]`` and takes ``alias[s]`` otherwise, which is exact for any
    weights and needs no search.
    """
    k = len(weights)
    total = float(sum(weights))
    scaled = [w * k / total for w in weights]
    keep, alias = [1.0] * k, list(range(k))
    small = [i for i, p in enumerate(scaled) if p < 1.0]
    large = [i for i, p in enumerate(scaled) if p >= 1.0]
    while small and large:
        s, big = small.pop(), large.pop()
        keep[s], alias[s] = scaled[s], big
        scaled[big] -= 1.0 - scaled[s]
        (small if scaled[big] < 1.0 else large).append(big)
    return keep, alias


def _pick(u, count) -> "F.Column":
    """An integer in [0, count) from a uniform draw."""
    return F.floor(u * count).cast("long")


def generate_sales(
    spark: SparkSession,
    products: DataFrame,
    seed: int,
    end_day: str,
    n: int = 1000,
    days: int = 180,
    regions: Sequence[str] = DEFAULT_REGIONS,
    weights: Mapping[str, float] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` sales drawn over the catalog rows with a category and a base price.

    A category is drawn with ``weights`` (by default each category's share of
    catalog products), then a product uniformly within it; the price is the
    product's base price.  Dates are uniform over ``end_day - days`` to
    ``end_day``, customers over C100-C999 and regions over ``regions``.
    """
    catalog = products.where(F.col("category").isNotNull() & F.col("base_price").isNotNull())
    per_category = catalog.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    if weights is None:
        per_category = per_category.withColumn("weight", F.col("n_products").cast("double"))
    else:
        given = spark.createDataFrame(list(weights.items()), "category string, weight double")
        per_category = per_category.join(given, "category").where(F.col("weight") > 0)
    # One row per category: the catalog's categories are few, so their
    # weights are read to build the alias table of the category draw.
    categories = sorted((r.category, r.weight, r.n_products) for r in per_category.collect())
    if not categories:
        raise ValueError("the catalog has no product with a category and a base price")
    keep, alias = alias_table([w for _, w, _ in categories])
    names = F.array(*[F.lit(c) for c, _, _ in categories])
    sizes = F.array(*[F.lit(n) for _, _, n in categories])

    rows = spark.range(1, n + 1, numPartitions=num_partitions)
    slot = _pick(uniform(seed, "category slot", F.col("id")), len(categories)) + 1
    stays = uniform(seed, "category", F.col("id")) < F.element_at(F.array(*[F.lit(p) for p in keep]), slot.cast("int"))
    chosen = F.when(stays, slot).otherwise(F.element_at(F.array(*[F.lit(a + 1) for a in alias]), slot.cast("int")))
    with_category = rows.select(
        "id",
        F.element_at(names, chosen.cast("int")).alias("category"),
        _pick(uniform(seed, "product", F.col("id")), F.element_at(sizes, chosen.cast("int"))).alias("idx"),
    )
    indexed = catalog.select(
        "product_id",
        "product_name",
        "category",
        "base_price",
        (F.row_number().over(Window.partitionBy("category").orderBy("product_id")) - 1).alias("idx"),
    )
    picked = with_category.join(indexed, ["category", "idx"])

    id_ = F.col("id")
    price = F.col("base_price")
    quantity = F.lit(1) + _pick(uniform(seed, "quantity", id_), DEFAULT_MAX_QUANTITY)
    for limit, top in reversed(QUANTITY_BANDS):
        quantity = F.when(price > limit, F.lit(1) + _pick(uniform(seed, "quantity", id_), top)).otherwise(quantity)
    low, high = CUSTOMER_RANGE
    day = F.date_sub(F.lit(end_day).cast("date"), _pick(uniform(seed, "date", id_), days + 1).cast("int"))
    region = F.element_at(
        F.array(*[F.lit(r) for r in regions]), (_pick(uniform(seed, "region", id_), len(regions)) + 1).cast("int")
    )
    return picked.select(
        F.format_string("TX%06d", id_).alias("transaction_id"),
        F.date_format(day, "yyyy-MM-dd").alias("date"),
        F.concat(F.lit("C"), (F.lit(low) + _pick(uniform(seed, "customer", id_), high - low + 1)).cast("string")).alias(
            "customer_id"
        ),
        "product_id",
        "product_name",
        "category",
        quantity.cast("int").alias("quantity"),
        price.alias("price"),
        region.alias("region"),
    )

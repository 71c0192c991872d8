"""Exact percentiles that never gather a whole group of values into one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, which does not survive a group of a billion customers.  Here the
values are first reduced to ``(value, multiplicity)``, split into about
``buckets`` ranges by approximate cut points, and counted per range; only the
few ranges that contain a wanted rank are then sorted, each on its own task.
The result is the exact linear-interpolation percentile (the ``q * (N - 1)``
position rule), the same as DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    values: DataFrame,
    group: str,
    value: str,
    fractions: Sequence[float],
    buckets: int = 128,
) -> DataFrame:
    """``group, cuts``: per group, the exact percentile of ``value`` for each fraction.

    NULL values are ignored.  ``cuts`` is an array of doubles in the order of
    ``fractions``; groups without values are absent.
    """
    v = F.col(value).cast("double")
    counted = (
        values.where(v.isNotNull())
        .groupBy(group, v.alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Bucket boundaries over the distinct values, so every bucket holds about
    # 1/buckets of them whatever their multiplicities are.  There is one row of
    # them for each group, a measure of the caller, so they are broadcast.
    probes = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy(group).agg(
        F.percentile_approx("v", probes, 10 * buckets).alias("bounds")
    )
    bucketed = counted.join(F.broadcast(bounds), group).select(
        group, "v", "n", F.size(F.filter("bounds", lambda b: b < F.col("v"))).alias("bucket")
    )
    per_bucket = bucketed.groupBy(group, "bucket").agg(F.sum("n").alias("bucket_n"))
    ordered = Window.partitionBy(group).orderBy("bucket")
    per_bucket = per_bucket.select(
        group,
        "bucket",
        "bucket_n",
        F.coalesce(
            F.sum("bucket_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("start"),
        F.sum("bucket_n").over(Window.partitionBy(group)).alias("total"),
    )
    # The two ranks around each fraction's position, and the bucket holding each.
    wanted = per_bucket.select(
        "*", F.posexplode(F.array(*[F.lit(float(q)) for q in fractions])).alias("qi", "q")
    ).withColumn("pos", F.col("q") * (F.col("total") - 1))
    ranks = wanted.select(
        group, "bucket", "start", "bucket_n", "qi", "pos",
        F.explode(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("rank"),
    ).where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("bucket_n")))
    # Sort only the buckets that hold a wanted rank, one bucket per window partition.
    needed = ranks.select(group, "bucket", "start").distinct()
    within = Window.partitionBy(group, "bucket").orderBy("v")
    located = (
        bucketed.join(needed, [group, "bucket"])
        .withColumn("upto", F.col("start") + F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("from", F.col("upto") - F.col("n"))
    )
    hits = ranks.join(located.select(group, "bucket", "v", "from", "upto"), [group, "bucket"]).where(
        (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("upto"))
    )
    per_fraction = hits.groupBy(group, "qi").agg(
        F.first("pos").alias("pos"),
        F.min_by("v", "rank").alias("below"),
        F.max_by("v", "rank").alias("above"),
    )
    cut = F.col("below") + (F.col("pos") - F.floor("pos")) * (F.col("above") - F.col("below"))
    return per_fraction.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("qi", cut.alias("cut")))), lambda s: s["cut"]).alias("cuts")
    )


def approx_percentiles(
    values: DataFrame, group: str, value: str, fractions: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``group, cuts`` from Spark's mergeable quantile sketch.

    Each cut is a value of the column whose rank fraction is within
    ``1 / accuracy`` of the wanted fraction.
    """
    v = F.col(value).cast("double")
    return values.where(v.isNotNull()).groupBy(group).agg(
        F.percentile_approx(v, [float(q) for q in fractions], accuracy).alias("cuts")
    )


def count_below(cuts, value, n_cuts: int) -> "F.Column":
    """Number of the ``n_cuts`` cut points strictly below ``value``; NULL when ``value`` is NULL.

    The comparisons are unrolled, so ``cuts`` may be a scalar subquery.
    """
    value = F.col(value) if isinstance(value, str) else value
    below = [F.coalesce((F.element_at(cuts, i + 1) < value).cast("int"), F.lit(0)) for i in range(n_cuts)]
    total = below[0]
    for term in below[1:]:
        total = total + term
    return F.when(value.isNotNull(), total)

"""Groups of products that the same customers tend to buy.

Products move between groups as long as that raises the quality of the division:
the share of co-purchases within groups, less the share expected if products
were paired by chance.  In each round every product weighs up the groups of its
neighbours, and about half of those that would gain move, so that two products
don't swap places forever.  Then whole groups move in the same way, which merges
them, and at the end single products once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import dealt_out, stored

#: Rounds in which single products move first, whole groups move, and single products move again.
ROUNDS = (7, 8, 3)


def _moved(links: DataFrame, groups: DataFrame, total: float, turn: int) -> DataFrame:
    """``groups`` (node, name, group, weight) after one round over ``links`` (a, b, weight)."""
    sizes = groups.groupBy("group").agg(F.sum("weight").alias("size"))
    ties = (
        links.where("a != b").join(groups.select(F.col("node").alias("b"), "group"), "b")
        .groupBy(F.col("a").alias("node"), "group").agg(F.sum("weight").alias("tied"))
    )
    here = groups.withColumnRenamed("group", "own").join(sizes.withColumnRenamed("group", "own"), "own").withColumn(
        "rest", -F.col("weight") * (F.col("size") - F.col("weight")) / (2 * total)  # what staying is worth without ties
    ).drop("size")
    worth = F.col("tied") + F.when(F.col("group") == F.col("own"), F.col("rest")).otherwise(
        -F.col("weight") * F.col("size") / (2 * total)
    )
    options = ties.join(sizes, "group").join(here.drop("name"), "node").withColumn("worth", worth)
    best = options.groupBy("node").agg(
        F.max(F.struct("worth", "group")).alias("best"), F.max(F.when(F.col("group") == F.col("own"), F.col("worth"))).alias("stay")
    )
    gains = F.col("best.worth") > F.coalesce("stay", "rest") + 1e-9 * total
    drawn = F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) == 0
    return here.join(best, "node", "left").select(
        "node", "name", F.when(gains & drawn, F.col("best.group")).otherwise(F.col("own")).alias("group"), "weight"
    )


def _settled(links: DataFrame, groups: DataFrame, total: float, rounds: int) -> DataFrame:
    return reduce(lambda current, turn: stored(_moved(links, current, total, turn), "product-groups"), range(rounds), groups)


def product_groups(pairs: DataFrame, rounds: tuple[int, int, int] = ROUNDS) -> DataFrame:
    """Each product's group, named after its lowest product, and the group's size.

    ``pairs`` has each pair once: product_a, product_b and num_customers.
    Products are numbered in the order of their ids.  The links of one product
    stay together in memory, or on disk, so that a round only moves groups.
    """
    pairs = stored(pairs.select("product_a", "product_b", "num_customers"), "product-pairs")
    both = pairs.select(F.col("num_customers").alias("weight"), F.inline(F.array(
        F.struct(F.col("product_a").alias("from"), F.col("product_b").alias("to")),
        F.struct(F.col("product_b").alias("from"), F.col("product_a").alias("to")),
    )))
    nodes = both.groupBy(F.col("from").alias("name")).agg(F.sum("weight").cast("double").alias("weight")).orderBy("name")
    alone = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "products").select(
        "node", "name", F.col("node").alias("group"), "weight"
    )
    total = float(pairs.select(F.sum("num_customers")).first()[0] or 0)
    number = lambda name, end: alone.select(F.col("name").alias(name), F.col("node").alias(end))
    links = dealt_out(both.join(number("from", "a"), "from").join(number("to", "b"), "to").select("a", "b", "weight"), "a").persist()
    first = _settled(links, alone, total, rounds[0])

    group_of = lambda end: first.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))
    between = stored(
        links.join(group_of("a"), "a").join(group_of("b"), "b")
        .groupBy(F.col("a_group").alias("a"), F.col("b_group").alias("b")).agg(F.sum("weight").alias("weight")),
        "group-links",
    )
    weights = first.groupBy(F.col("group").alias("node")).agg(F.sum("weight").alias("weight"))
    whole = weights.join(alone.select("node", "name", "group"), "node").select("node", "name", "group", "weight")
    merged = _settled(between, whole, total, rounds[1]).select(F.col("node").alias("group"), F.col("group").alias("into"))
    joined = first.join(merged, "group").select("node", "name", F.col("into").alias("group"), "weight")
    last = _settled(links, joined, total, rounds[2])
    links.unpersist()
    members = Window.partitionBy("group")
    return last.select(
        F.col("name").alias("product_id"), F.min("name").over(members).alias("group_id"), F.count("*").over(members).alias("group_size")
    )

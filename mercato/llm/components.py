"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import reliable_checkpoint


def star_contracted(edges: DataFrame) -> DataFrame:
    """One round: tie every node's larger neighbours, then its smaller ones, to the least node around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component: node, component.

    ``edges`` has columns a and b of one orderable type without NULLs.  Only
    nodes with an edge to another node, and not the component's least node
    itself, are returned.  Every round is written to the shared checkpoint
    folder; a chain of n nodes takes about log n rounds.
    """
    current = reliable_checkpoint(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = signature(current)
    while True:
        current = reliable_checkpoint(star_contracted(current))
        before, state = state, signature(current)
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a cost for a record from a hash of the record's key and the
shard number; the cheapest shard takes the record.  A record therefore moves
only when a new shard outbids all others, so adding one shard to n moves about
one record in n + 1, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups per shard in which rows are numbered independently of each other.
SLOT_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that takes ``key``.

    A shard's share of the keys is proportional to its weight, which must be
    positive.  The draw is -ln(u) / weight with u uniform in (0, 1), so changing
    one weight moves records only into or out of that shard.  A NULL key is an
    ordinary key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    bids = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        bids.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap, as column ``slot``.

    A shard is never sorted in one task: its rows are dealt into SLOT_GROUPS
    groups by a hash of the ``order`` columns, numbered within each group, and
    shifted by the number of rows in the groups before.  Rows equal in every
    ``order`` column get different numbers in an arbitrary order.
    """
    group = "__slot_group"
    dealt = rows.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)).cast("int"))
    before = Window.partitionBy(shard).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(shard, group)
        .agg(F.count("*").alias("__rows"))
        .select(shard, group, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    )
    within = F.row_number().over(Window.partitionBy(shard, group).orderBy(*order))
    return (
        dealt.withColumn("__number", within)
        .join(offsets, [shard, group])
        .withColumn(slot, F.col("__offset") + F.col("__number") - 1)
        .drop(group, "__number", "__offset")
    )


def document_shards(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per document: its size, checksum, shard, slot and its shard after one more is added.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their
    names.  A NULL text counts as empty.  Repeated rows each get a slot, and
    share the shard of their key.  No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)] if weights else []
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(sized, "shard", ["doc_id", "text_crc32", "size"])


def write_shards(documents: DataFrame, path: str, weights: Sequence[float]) -> None:
    """Write all columns of ``documents`` below ``path``, one folder ``shard=N`` for each shard.

    ``path`` must not exist yet.  A column of ``documents`` that is itself named
    ``shard`` is replaced by the folder's number.
    """
    sharded = documents.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
    sharded.write.partitionBy("shard").parquet(path)

"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

Fingerprints that differ in few bits are found in a binary trie: pairs of nodes
are followed down together, their differing bits add up, and a pair is dropped
once it exceeds the budget.  To spread the trie over tasks, a fingerprint is
entered once for each of budget + 1 blocks of its bits, rotated so that the
block comes first: two fingerprints within the budget agree in at least one
block, so they meet below the node which that block leads to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.batches import in_small_batches
from mercato.llm.components import connected_components
from mercato.session import reliable_checkpoint

BITS = 64
SHINGLE_WORDS = 4
MOST_DIFFERING = 4
HASH_SEED = 42
#: Shingles hashed at a time, fingerprints of one node held by a task, and node pairs followed at a time.
SHINGLES_AT_ONCE = 1 << 16
NODE_SIZE = 100_000
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number: a bit is set if it is in over half the shingle hashes."""
    words = text.encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), SHINGLES_AT_ONCE):
        some = zip(starts[first : first + SHINGLES_AT_ONCE], ends[first : first + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in some], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return in_small_batches(documents).select("doc_id", hashed(F.coalesce("text", F.lit(""))).alias("fingerprint"))


class Linked:
    """Components of the entries of a sorted array; ranges that lie in one component are recognised."""

    def __init__(self, size: int) -> None:
        self.label = np.arange(size)
        self.changes = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
        self.label = label
        self.changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])

    def together(self, nodes: np.ndarray) -> np.ndarray:
        """Whether all entries below both nodes of each pair are linked already."""
        a, a_end, b, b_end = nodes
        changes = self.changes
        return (
            (self.label[a] == self.label[b]) & (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
        )


def link_trie(values: np.ndarray, group_starts: np.ndarray, budget: int) -> np.ndarray:
    """For each value, the place of the first one in its component under links of ``budget`` differing bits or fewer.

    ``values`` are unsigned and sorted within each group; groups are tries of
    their own.  A trie node is a range of values with a common prefix.  Pairs of
    nodes wait on a stack in bounded batches, and a pair is dropped when its
    differing bits exceed the budget or when links found meanwhile have joined
    everything below it.
    """
    linked = Linked(len(values))
    ends = np.append(group_starts[1:], len(values))
    inner = np.ones(len(values), bool)
    inner[group_starts] = False
    at = np.flatnonzero(inner)
    near = at[np.bitwise_count(values[at] ^ values[at - 1]) <= budget]
    linked.link(near - 1, near)
    zeros: dict[int, np.ndarray] = {}

    def split(start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        if depth not in zeros:
            unset = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0
            zeros[depth] = np.concatenate([[0], np.cumsum(unset)]).astype(np.int32)
        return start + zeros[depth][end] - zeros[depth][start]

    waiting = [(0, np.stack([group_starts, ends, group_starts, ends]), np.zeros(len(ends), np.int8))]
    while waiting:
        depth, nodes, differing = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            waiting += [(depth, nodes[:, half:], differing[half:]), (depth, nodes[:, :half], differing[:half])]
            continue
        open_ = ~linked.together(nodes)
        nodes, differing = nodes[:, open_], differing[open_]
        a, a_end, b, b_end = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():  # two leaves: the rest of their bits at once
            x, y = a[single], b[single]
            close = np.bitwise_count(values[x] ^ values[y]) <= budget
            linked.link(x[close], y[close])
            nodes, differing = nodes[:, ~single], differing[~single]
            a, a_end, b, b_end = nodes
        if not nodes.shape[1] or depth == BITS:
            continue
        a_mid, b_mid = split(a, a_end, depth), split(b, b_end, depth)
        apart = a != b  # a node paired with itself has its two children paired once
        children = np.concatenate([
            np.stack([a[apart], a_mid[apart], b_mid[apart], b_end[apart]]),
            np.stack([a_mid, a_end, b, b_mid]),
            np.stack([a, a_mid, b, b_mid]),
            np.stack([a_mid, a_end, b_mid, b_end]),
        ], axis=1)
        more = np.concatenate([differing[apart] + 1, differing + 1, differing, differing]).astype(np.int8)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (more <= budget)
        waiting.append((depth + 1, children[:, kept], more[kept]))
    return linked.label


def close_pairs(distinct: DataFrame, budget: int) -> DataFrame:
    """Links a, b between fingerprints that connect all within ``budget`` bits of each other.

    Not every close pair is returned, but those returned have the same
    components.  A trie node with more than NODE_SIZE fingerprints is dealt into
    parts, and each two of its parts meet in a task.
    """
    widths = [BITS // (budget + 1) + (i < BITS % (budget + 1)) for i in range(budget + 1)]
    offsets = [sum(widths[:i]) for i in range(budget + 1)]
    f = F.col("fingerprint")
    entries = distinct.select(F.explode(F.array(*(
        F.struct(
            F.lit(i).alias("block"),
            (F.shiftleft(f, offset).bitwiseOR(F.shiftrightunsigned(f, BITS - offset)) if offset else f).alias("rotated"),
            F.shiftrightunsigned(
                F.shiftleft(f, offset) if offset else f, BITS - width
            ).alias("prefix"),
        )
        for i, (offset, width) in enumerate(zip(offsets, widths, strict=True))
    ))).alias("e")).select("e.*")
    sizes = entries.groupBy("block", "prefix").agg(F.ceil(F.count("*") / NODE_SIZE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("rotated"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != part) | (F.col("parts") == 1))
    dealt = entries.join(sizes.where("parts > 0"), ["block", "prefix"]).select(
        "block", "prefix", "rotated", part.alias("part"), F.explode(others).alias("other")
    ).select("block", "prefix", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "rotated")
    group = ["block", "prefix", "x", "y"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            if len(held) >= NODE_SIZE:
                last = (held[group] == held[group].iloc[-1]).all(axis=1).to_numpy()
                yield linked_pairs(held[~last])
                held = held[last]
        yield linked_pairs(held)

    def linked_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        keys = rows[group].to_numpy()
        new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
        number = np.cumsum(new) - 1
        values = rows["rotated"].to_numpy(np.int64).view(np.uint64)
        order = np.lexsort((values, number))
        values = values[order]
        label = link_trie(values, np.flatnonzero(new), budget)
        at = np.flatnonzero(label != np.arange(len(label)))
        back = np.array(offsets, np.uint64)[rows["block"].to_numpy()[order][at]]
        unrotate = lambda v: ((v >> back) | np.where(back > 0, v << (np.uint64(BITS) - np.maximum(back, 1)), 0)).view(np.int64)
        return pd.DataFrame({"a": unrotate(values[at]), "b": unrotate(values[label[at]])})

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(links, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_differing: int = MOST_DIFFERING
) -> DataFrame:
    """Every document's group of near-duplicates: doc_id, fingerprint, component_id.

    Fingerprints within ``most_differing`` bits are linked, and component_id is
    the least doc_id that links lead to, the document itself included.  Reads
    ``doc_id`` and ``text``; other columns are ignored.  A NULL or empty text has
    the fingerprint 0 and is linked like any other.  Repeated rows stay
    repeated; a group in which every doc_id is NULL has a NULL component_id.
    """
    marked = reliable_checkpoint(fingerprints(documents, shingle_words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(distinct, most_differing)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

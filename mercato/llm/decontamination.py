"""Find documents that hold benchmark passages, by greedy string tiling.

Runs of SEED words that a document shares with a benchmark item are joined by a
rolling hash.  Neighbouring seeds form matches; the longest are marked first,
none overlapping another, so a passage is also found when its sentences were
reordered.  A document counts as contaminated by an item if the marked words
cover enough of it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.batches import in_small_batches

SEED = 5
#: Share of an item's words that must be covered.
COVERED = 0.6
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter that is sent to all tasks: 2 MB whatever the size of the benchmark.
FILTER_BITS = 24
REMEMBERED = 300_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def seed_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """The Karp-Rabin hash of each run of SEED words, case and punctuation apart; empty if there are fewer."""
    words = WORD.findall(text.lower())
    if len(words) < SEED:
        return np.zeros(0, np.int64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    rolled = np.zeros(len(words) - SEED + 1, np.uint64)
    for i in range(SEED):
        rolled = rolled * BASE + values[i : i + len(rolled)]
    return (rolled ^ (rolled >> np.uint64(29))).view(np.int64)


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """All seeds of a benchmark: seed, item_id, item_at, item_words."""

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [seed_hashes(text, hashes) for text in batch["text"]]
            yield pd.DataFrame({
                "seed": np.concatenate([np.zeros(0, np.int64), *found]),
                "item_id": np.repeat(batch["item_id"].to_numpy(np.int64), [len(f) for f in found]),
                "item_at": np.concatenate([np.zeros(0, np.int64), *map(np.arange, map(len, found))]).astype(np.int32),
                "item_words": np.repeat([len(f) + SEED - 1 for f in found], [len(f) for f in found]).astype(np.int32),
            })

    whole = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    return whole.mapInPandas(seeds, "seed long, item_id long, item_at int, item_words int")


def seed_filter(seeds: DataFrame, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """One bit for each value of a seed's lowest ``filter_bits`` bits: whether any seed has it."""
    low = F.col("seed").bitwiseAND(F.lit((1 << filter_bits) - 1))
    parts = (
        seeds.select(low.alias("low"))
        .groupBy(F.bitmap_bucket_number("low").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("low")).alias("bits"))
        .collect()  # 2 ** filter_bits bits at most
    )
    bits = np.zeros((1 << filter_bits) + 1, bool)
    for bucket, part in parts:
        if bucket == 0:  # holds only the value 0, set below
            continue
        values = np.unpackbits(np.frombuffer(part, np.uint8), bitorder="little")
        first = (bucket - 1) * len(values) + 1
        kept = values[: len(bits) - first].astype(bool)
        bits[first : first + len(kept)] |= kept
    bits[0] = any(bucket == 0 for bucket, _ in parts)
    return np.packbits(bits, bitorder="little")


def document_seeds(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Seeds of ``documents`` that pass the filter: seed, doc_id, copy (a hash of the text), doc_at."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bits = WordHashes(), np.unpackbits(shared.value, bitorder="little").view(bool)
        mask = (1 << FILTER_BITS) - 1
        for batch in batches:
            for doc_id, text, copy in zip(batch["doc_id"], batch["text"], batch["copy"], strict=True):
                found = seed_hashes(text, hashes)
                at = np.flatnonzero(bits[found & mask])
                if len(at):
                    yield pd.DataFrame({"seed": found[at], "doc_id": doc_id, "copy": copy, "doc_at": at.astype(np.int32)})

    rows = in_small_batches(documents).select("doc_id", "text", F.xxhash64("text").alias("copy")).where(
        "doc_id is not null and text is not null"
    )
    return rows.mapInPandas(seeds, "seed long, doc_id long, copy long, doc_at int")


def tiled_words(doc_at: np.ndarray, item_at: np.ndarray) -> int:
    """Words of an item covered by greedy tiling, given the places of all shared seeds."""
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    ends = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    starts = np.concatenate([[0], ends])
    lengths = np.diff(np.concatenate([starts, [len(doc_at)]])) + SEED - 1
    matches = [(-int(n), int(d), int(i)) for n, d, i in zip(lengths, doc_at[starts], item_at[starts], strict=True)]
    heapq.heapify(matches)
    marked_doc: set[int] = set()
    marked_item: set[int] = set()
    while matches:
        length, d, i = heapq.heappop(matches)
        free = [d + k not in marked_doc and i + k not in marked_item for k in range(-length)]
        if all(free):
            marked_doc.update(range(d, d - length))
            marked_item.update(range(i, i - length))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):  # what is still unmarked competes again
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= SEED:
                    heapq.heappush(matches, (begin - k, d + begin, i + begin))
                begin = None
    return len(marked_item)


def contaminated(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, coverage.

    ``coverage`` is the share of the item's words that tiles cover, at least
    ``covered``.  Reads ``doc_id`` and ``text`` of ``documents`` and ``item_id``
    and ``text`` of ``benchmark``; other columns are ignored.  Rows with a NULL
    id or text match nothing, nor do items of fewer than SEED words.  Rows that
    share a doc_id are one document for the result, which then has the best
    coverage; so are items that share an item_id.
    """
    seeds = item_seeds(benchmark)
    shared = document_seeds(documents, seed_filter(seeds)).join(seeds, "seed")

    @F.pandas_udf("int")
    def tiled(places: pd.Series) -> pd.Series:
        return pd.Series([
            tiled_words(*np.array([(p["doc_at"], p["item_at"]) for p in pair], np.int64).T) for pair in places
        ], dtype="int32")

    # Otherwise Spark tiles every pair twice, for the filter on the coverage and for the result.
    tiled = tiled.asNondeterministic()
    pairs = shared.groupBy("doc_id", "copy", "item_id", "item_words").agg(
        F.collect_list(F.struct("doc_at", "item_at")).alias("places")
    )
    return (
        pairs.select("doc_id", "item_id", (tiled("places") / F.col("item_words")).alias("coverage"))
        .where(F.col("coverage") >= covered)
        .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
    )

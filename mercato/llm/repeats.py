"""Remove every passage of LENGTH bytes that the corpus already had, wherever it stands.

A byte is removed if a string of LENGTH bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.  Only
places that can hold such strings are compared.  Each window of LENGTH bytes
names an anchor, the ANCHOR-byte string in it with the least hash; equal windows
name equal anchors.  Neighbouring windows with the same anchor form one context.
Repeated contexts are found by their hash.  Different contexts of one anchor may
still share windows: their suffixes are sorted, and runs of neighbours with a
common prefix of LENGTH bytes are the repeated strings with all occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LENGTH = 100
ANCHOR = 32
MULTIPLIER = 0x9FB21C651E98DF25
#: Windows of a document read at a time; places within them take as many low bits of a hash.
WINDOWS_AT_ONCE = 1 << 19
PLACE = np.uint64(2 * WINDOWS_AT_ONCE - 1)
#: Contexts of one anchor compared at a time, and bytes of suffixes sorted at a time.
CONTEXTS_AT_ONCE = 2_000
SORTED_AT_ONCE = 1 << 18
FIRST_ID = -(1 << 63)


def contexts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and length of each context of ``data``, in order; none if it is shorter than LENGTH."""
    found = []
    for first in range(0, len(data) - LENGTH + 1, WINDOWS_AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(WINDOWS_AT_ONCE + LENGTH - 1, len(data) - first), first)
        rolled, width = part.astype(np.uint64) + np.uint64(1), 1
        while width < ANCHOR:  # hashes of 2, 4, 8 ... bytes
            rolled = rolled[:-width] * np.uint64(pow(MULTIPLIER, width, 1 << 64)) + rolled[width:]
            width *= 2
        rolled ^= rolled >> np.uint64(31)
        rolled *= np.uint64(0xD6E8FEB86659FD93)
        rolled ^= rolled >> np.uint64(32)
        least, width, wanted = (rolled & ~PLACE) | np.arange(len(rolled), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        anchor = (least & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        ends = np.append(starts[1:], len(anchor)) - 1 + LENGTH
        found.append((rolled[anchor[starts]].view(np.int64), starts + first, ends - starts))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as separate intervals in order; touching ones become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def context_rows(texts: DataFrame) -> DataFrame:
    """Every context: anchor, body (hash of its bytes), doc, start, size, again.

    Contexts that a batch of documents holds more than once are sent on once;
    the others are known to be repeated and go as merged intervals marked ``again``.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, data in zip(batch["doc"], batch["data"], strict=True):
                anchor, start, size = contexts(data)
                body = [xxhash.xxh3_64_intdigest(data[a : a + n]) for a, n in zip(start.tolist(), size.tolist())]
                parts.append((anchor, np.array(body, np.uint64).view(np.int64), np.full(len(start), doc), start, size))
            anchor, body, doc, start, size = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, doc, body, anchor))
            new = (np.diff(anchor[order], prepend=0) != 0) | (np.diff(body[order], prepend=0) != 0)
            new[:1] = True
            lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]  # the first of each context
            first, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
            first[order] = new
            again[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])  # not so for a repeated row
            frame = pd.DataFrame({"anchor": anchor, "body": body, "doc": doc, "start": start, "size": size, "again": again})
            yield frame[first]
            for doc, known in frame[again].groupby("doc"):
                begin, end = merged(known["start"].to_numpy(), (known["start"] + known["size"]).to_numpy())
                key = np.array([xxhash.xxh3_64_intdigest(f"{doc}:{b}") for b in begin], np.uint64).view(np.int64)
                yield pd.DataFrame(
                    {"anchor": key, "body": key, "doc": doc, "start": begin, "size": end - begin, "again": True}
                )

    return texts.mapInPandas(
        rows, "anchor long not null, body long not null, doc long not null, start long not null, "
        "size long not null, again boolean not null",
    )


def shared_windows(bodies: list[bytes], groups: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Intervals of LENGTH-byte windows that an earlier context of the same group holds: context number, start, end.

    An enhanced suffix array in pieces of whole groups: suffixes that begin a
    window are sorted by their first LENGTH bytes, and neighbours that agree in
    all of them form the intervals of repeated strings.
    """
    counts = np.array([len(body) - LENGTH + 1 for body in bodies])
    data = np.frombuffer(b"".join(bodies), np.uint8)
    base = np.cumsum([0, *map(len, bodies)])[:-1]
    context = np.repeat(np.arange(len(bodies)), counts)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    view = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    group = groups[context].astype(">u8").view(np.uint8).reshape(-1, 8)
    keyed = np.concatenate([group, view[base[context] + offset]], axis=1).view(f"S{LENGTH + 8}").ravel()
    place = starts[context] + offset
    by_place = np.lexsort((place, docs[context]))
    order = by_place[np.argsort(keyed[by_place], kind="stable")]
    new = np.append(True, keyed[order[1:]] != keyed[order[:-1]])
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]  # the first of each run
    again = (docs[context[order]] != docs[context[lead]]) | (place[order] != place[lead])  # not so for a repeated row
    repeated = np.sort(order[again])
    if not len(repeated):
        return np.zeros((3, 0), np.int64)
    new = np.flatnonzero(np.concatenate([[True], np.diff(repeated) != 1]) | (np.diff(context[repeated], prepend=-1) != 0))
    last = repeated[np.append(new[1:], len(repeated)) - 1]
    return np.stack([context[repeated[new]], place[repeated[new]], place[last] + LENGTH])


def compared(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Repeated windows among different contexts of one anchor: doc, start, end.

    ``firsts`` has the first occurrence of each context, and the number of such
    contexts (bodies) with the same anchor.  An anchor with more than
    CONTEXTS_AT_ONCE of them is dealt into parts, and each two parts meet.
    """
    parts = F.ceil(F.col("bodies") / CONTEXTS_AT_ONCE).cast("int").alias("parts")
    wanted = firsts.groupBy("doc").agg(F.collect_list(F.struct("anchor", parts, "start", "size")).alias("places"))

    part = F.pmod(F.xxhash64("doc", "start"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != part) | (F.col("parts") == 1))
    bodies = (
        texts.join(wanted, "doc")
        .select("doc", "data", F.explode("places").alias("p"))
        .select("doc", "p.*", F.substring("data", F.col("p.start").cast("int") + 1, F.col("p.size").cast("int")).alias("body"))
        .where(F.length("body") == F.col("size"))  # rows that share an id may be shorter
        .withColumn("part", part)
        .select("anchor", "doc", "start", "body", "part", F.explode(others).alias("other"))
        .select("anchor", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "doc", "start", "body")
    )
    group = ["anchor", "x", "y"]

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        windows = 0
        for batch in batches:
            held.append(batch)
            windows += int(batch["body"].map(len).sum()) - (LENGTH - 1) * len(batch)
            if windows >= SORTED_AT_ONCE:
                rows = pd.concat(held)
                last = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy()
                yield from sorted_rows(rows[~last])
                held, windows = [rows[last]], int(rows["body"][last].map(len).sum())
        if held:
            yield from sorted_rows(pd.concat(held))

    def sorted_rows(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        keys = rows[group].to_numpy()
        number = np.cumsum((keys[1:] != keys[:-1]).any(axis=1))
        docs, starts = rows["doc"].to_numpy(), rows["start"].to_numpy()
        at, start, end = shared_windows(rows["body"].tolist(), np.concatenate([[0], number]) + 1, docs, starts)
        yield pd.DataFrame({"doc": docs[at], "start": start, "end": end})

    return bodies.repartition(*group).sortWithinPartitions(*group).mapInPandas(intervals, "doc long, start long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the strings of LENGTH bytes that the corpus had before.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of
    the remaining bytes) and kept, those bytes.  Reads ``doc_id`` and ``text``;
    other columns are ignored.  A NULL text counts as empty.  Rows that share a
    doc_id are read as one document, so a place removed in one of them is removed
    in all; a NULL doc_id comes before all others.  Repeated rows stay repeated.
    """
    texts = documents.select(
        F.coalesce("doc_id", F.lit(FIRST_ID)).alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    same = Window.partitionBy("anchor", "body").orderBy("doc", "start")
    ranked = (  # one shuffle, by anchor, serves both windows and both uses
        context_rows(texts).repartition("anchor")
        .withColumn("place", F.rank().over(same))  # 1 for a repeated row of the first document as well
        .withColumn("nth", F.row_number().over(same))
        .withColumn("bodies", F.count_if((F.col("nth") == 1) & ~F.col("again")).over(Window.partitionBy("anchor")))
    )
    repeated = ranked.where("again or place > 1").select("doc", "start", (F.col("start") + F.col("size")).alias("end"))
    removed = (
        repeated.unionByName(compared(texts, ranked.where("nth = 1 and bodies > 1 and not again")))
        .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    )

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for data, removed in batches:
            yield pd.DataFrame(
                [cut_out(d, r) for d, r in zip(data, removed, strict=True)],
                columns=["n_removed", "n_spans", "kept_sha256", "kept"],
            )

    whole = texts.join(removed, "doc", "left").withColumn("result", cut("data", "removed"))
    return whole.select(
        F.when(F.col("doc") != FIRST_ID, F.col("doc")).alias("doc_id"), F.length("data").cast("long").alias("n_bytes"), "result.*"
    )


def cut_out(data: bytes, removed: list[dict] | None) -> tuple[int, int, str, bytes]:
    """``data`` without the given intervals: bytes removed, runs, digest and content of the rest."""
    if removed is None or not len(removed):
        return 0, 0, hashlib.sha256(data).hexdigest(), data
    starts, ends = merged(*np.array([(r["start"], min(r["end"], len(data))) for r in removed], np.int64).T)
    real = starts < ends
    starts, ends = starts[real], ends[real]
    kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
    return len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept

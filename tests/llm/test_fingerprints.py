"""Document fingerprints against plain counting, and how they compare."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mercato.llm import fingerprints
from mercato.llm.fingerprints import BUCKETS, SECOND, THIRD

WORDS = "the of and river stone walks under bright market song window letter green house apple storm quiet".split()


def prose(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def plain_digest(text: str) -> list[int]:
    """Quarter of every bucket, by counting one triplet at a time."""
    data = text.encode() + bytes(THIRD)
    counts = [0] * BUCKETS
    for i in range(len(data) - THIRD):
        value = data[i] + (data[i + SECOND] << 8) + (data[i + THIRD] << 16)
        counts[value * 2654435761 % 2**32 // (2**32 // BUCKETS)] += 1
    limits = [sorted(counts)[BUCKETS * part // 4 - 1] for part in (1, 2, 3)]
    return [sum(count > limit for limit in limits) for count in counts]


def test_digests_match_plain_counting(monkeypatch):
    for text in ("", "a", "é ß ñ", prose(1, 50), prose(2, 2000), "x" * 500):
        value = int(fingerprints.digest(text)[2:], 16)
        quarters = [value >> 2 * (BUCKETS - 1 - i) & 3 for i in range(BUCKETS)]
        assert quarters == plain_digest(text)
    whole = fingerprints.digest(prose(2, 2000))
    monkeypatch.setattr(fingerprints, "BYTES_AT_ONCE", 999)
    assert fingerprints.digest(prose(2, 2000)) == whole


def test_small_edits_change_little(spark):
    story = prose(3, 400)
    rows = [(1, story, "old"), (1, story, "old"), (2, story[:900] + prose(4, 40), "old"), (3, "*#% 12 " * 300, "old"),
            (4, None, "old"), (None, "", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    marked = fingerprints.with_fingerprint(docs)
    assert marked.count() == len(rows)
    whole = marked.where("doc_id = 1").limit(1).select(F.col("fingerprint").alias("whole"))
    found = {
        r["doc_id"]: r["near"]
        for r in marked.join(whole).select("doc_id", fingerprints.likeness(F.col("fingerprint"), F.col("whole")).alias("near")).collect()
    }
    assert found[1] == 1 and 0 <= found[3] < found[2] < 1 and found[4] == found[None] < found[2]
    missing = marked.select(fingerprints.likeness(F.col("fingerprint"), F.lit(None).cast("string"))).first()
    assert missing[0] is None
    assert fingerprints.with_fingerprint(docs.limit(0)).collect() == []

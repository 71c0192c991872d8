"""Ranked search against scoring every document directly."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from mercato.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def direct_ranking(documents: list, items: dict[int, str], k: int) -> set[tuple[int, int, int, int]]:
    held = [(doc_id, terms(text)) for doc_id, text in documents if terms(text)]
    total = sum(sum(found.values()) for _, found in held)
    frequency = Counter(term for _, found in held for term in found)
    ranking = set()
    for item_id, text in items.items():
        scores = []
        for doc_id, found in held:
            length = 25 + 75 * sum(found.values()) * len(held) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * length))
                for term, n in terms(text).items() if term in found
            )
            scores.append((-score, doc_id))
        ranking |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score}
    return ranking


@pytest.mark.parametrize(("entries", "step", "queries"), [(2_000_000, 32, 1000), (500, 1, 3)])
def test_ranking_matches_direct_scoring(spark, monkeypatch, entries, step, queries):
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", step)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", queries)
    chance = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É1", "ß", "UPPER", "don't", "a_b"]
    shares = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(chance.choices(words, shares, k=n))
    documents = [(i, text(chance.choice([3, 40, 40, 400]))) for i in range(300)]
    documents += [(900, documents[3][1]), (901, documents[3][1]), (902, None), (903, ""), (904, " .-, "), (905, text(20_000))]
    items = {i: text(12) for i in range(6)} | {7: documents[3][1], 8: "unknown words", 9: "w64 w64 w64"}
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id long, text string, item_id int, rank int")
    wanted = spark.createDataFrame([*items.items(), (10, None), (None, "w1"), (7, items[7])], "item_id long, text string")
    found = ranked_search.ranked_documents(docs.repartition(3), wanted).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == direct_ranking(documents, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_search.ranked_documents(docs, items.limit(0)).collect() == []

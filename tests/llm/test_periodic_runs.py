"""Runs of repeated words against a direct search for every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mercato.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and least period of every run, by comparing the words with themselves at each distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_text(chance: random.Random) -> list[int]:
    words = [chance.randrange(chance.choice([1, 2, 3, 20, 200])) for _ in range(chance.choice([0, 5, 30, 100, 300]))]
    for _ in range(chance.randrange(3) if len(words) > 10 else 0):
        begin, period = chance.randrange(len(words)), chance.randrange(1, 40)
        for i in range(begin + period, chance.randrange(begin, len(words))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("at_once", [10, periodic_runs.CANDIDATES_AT_ONCE])
def test_runs_match_a_direct_search(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", at_once)
    chance = random.Random(at_once)
    for _ in range(60):
        texts = [made_up_text(chance) for _ in range(chance.randrange(1, 6))]
        texts.append(texts[0])
        bounds = np.cumsum([0, *map(len, texts)])
        expected = [[s + at, e + at, p] for words, at in zip(texts, bounds) for s, e, p in plain_runs(words)]
        assert periodic_runs.find_runs(np.array(sum(texts, []), np.int64), bounds).tolist() == expected


@pytest.mark.parametrize("at_once", [50, periodic_runs.WORDS_AT_ONCE])
def test_documents_are_cut_to_the_first_period(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
    story = " ".join(f"word{i}" for i in range(70))
    rows = [
        (1, f"{story}  buy it now" + " buy it now" * 8 + "\nbuy  the end"), (2, story), (3, None), (4, " \n"), (None, "na " * 30),
        (5, "na " * 23), (6, "na " * 30 + story + " ho ho" * 15), (1, story),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["strongest"] and tuple(r["strongest"]), r["collapsed"])
             for r in periodic_runs.periodic_runs(docs.coalesce(1)).collect()]
    assert found == [
        (1, [(70, 28, 3)], (70, 28, 3), f"{story} buy it now the end"), (2, [], None, story), (3, [], None, ""), (4, [], None, ""),
        (None, [(0, 30, 1)], (0, 30, 1), "na"), (5, [], None, " ".join(["na"] * 23)),
        (6, [(0, 30, 1), (100, 30, 1)], (0, 30, 1), f"na {story} ho"), (1, [], None, story),
    ]
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []

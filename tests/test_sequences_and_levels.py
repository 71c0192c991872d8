"""Purchase sequences, changes of revenue level and product groups against direct searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import change_points, groups, sequences


def test_sequences_match_a_direct_search(spark):
    chance = random.Random(2)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    rows = [(f"C{c}", chance.choice(days), chance.choice("ABCDxyz"[: 4 + 3 * (c % 2)])) for c in range(60) for _ in range(9)]
    rows += [("big", day, product) for day in days for product in "ABCDxyz"] + [(None, days[0], "A"), ("C1", None, "A")]
    sales = spark.createDataFrame([*rows, rows[0]], "customer_id string, date date, product_id string")
    found = {r["sequence"]: (r["length"], r["num_customers"], r["confidence"])
             for r in sequences.purchase_sequences(sales, one_in=8).collect()}

    histories: dict[str, dict] = {}
    for customer, day, product in rows:
        if customer and day:
            histories.setdefault(customer, {}).setdefault(day, set()).add(product)

    def buyers(sequence: tuple[str, ...]) -> int:
        n = 0
        for history in histories.values():
            left = list(sequence)
            for day in sorted(history):
                if left and left[0] in history[day]:
                    left.pop(0)
            n += not left
        return n

    expected, longest = {}, [()]
    while longest:
        grown = [s + (p,) for s, p in itertools.product(longest, "ABCDxyz") if 8 * buyers(s + (p,)) >= len(histories)]
        expected |= {" > ".join(s): (len(s), buyers(s), buyers(s) / buyers(s[:-1])) for s in grown if len(s) > 1}
        longest = grown
    assert found == expected and max(n for n, _, _ in found.values()) > 2
    assert sequences.purchase_sequences(sales.limit(0)).collect() == []


def cost(values: np.ndarray, cuts: list[int]) -> float:
    penalty = 3 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + penalty * len(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_level_changes_have_the_least_cost(seed):
    chance = np.random.default_rng(seed)
    values = np.concatenate([chance.normal(level, 4, size) for level, size in zip(chance.integers(0, 12, 3), chance.integers(28, 45, 3))])
    places = range(28, len(values) - 27)
    options = [[], *([a] for a in places), *([a, b] for a in places for b in places if b - a >= 28)]
    found = change_points.level_changes(values)
    assert np.isclose(cost(values, found), min(cost(values, cuts) for cuts in options))
    assert found == change_points.level_changes(values * 1000)


def test_series_without_a_change(spark):
    assert change_points.level_changes(np.zeros(100)) == change_points.level_changes(np.arange(40.0)) == []
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    rows = [(c, day, float(i >= at)) for c, at in ((None, 30), ("a", 50), ("b", 99)) for i, day in enumerate(days)]
    series = spark.createDataFrame(rows, "category string, date date, daily_revenue double")
    found = {tuple(r) for r in change_points.revenue_change_points(series).collect()}
    assert found == {(None, days[30], 0.0, 1.0), ("a", days[50], 0.0, 1.0)}


def test_products_bought_together_form_a_group(spark):
    name = lambda group, i: f"P{i}{'abc'[group]}"
    pairs = [(name(g, i), name(g, j), 9) for g in range(3) for i in range(8) for j in range(i + 1, 8)]
    pairs += [tuple(sorted((name(g, i), name((g + 1) % 3, i)))) + (1,) for g in range(3) for i in range(8)]
    found = {r["product_id"]: (r["group_id"], r["group_size"]) for r in groups.product_groups(
        spark.createDataFrame(pairs, "product_a string, product_b string, num_customers long")).collect()}
    assert found == {name(g, i): (name(g, 0), 8) for g in range(3) for i in range(8)}


def test_links_of_a_product_stay_together_in_memory(spark, monkeypatch):
    places, moved = [], groups._moved

    def watched(links, *others):
        places.append((links.storageLevel.useMemory, links.select("a", F.spark_partition_id()).distinct().count()))
        return moved(links, *others)

    monkeypatch.setattr(groups, "_moved", watched)
    pairs = [(f"P{i}", f"P{j}", 5) for i in range(10, 30) for j in range(i + 1, 30)]
    groups.product_groups(
        spark.createDataFrame(pairs, "product_a string, product_b string, num_customers long"), rounds=(1, 0, 0)
    )
    assert places == [(True, 20)]

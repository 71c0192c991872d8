"""Shop prices in effect, incremental reports and product name matching."""

from __future__ import annotations

import random
import unicodedata

import pytest

from mercato.operators import names, prices, report_store
from mercato.operators.sales import enrich_sales
from mercato.plans import catalog
from mercato.sources.schemas import PRODUCTS, PURCHASES, SALE_EVENTS
from tests.conftest import workload
from tests.oracle import assert_same_rows


def _sale(transaction_id, source_file="a", name="n", **changed):
    """A made-up row of the export for the tests."""
    row = dict(date="2026-12-01", customer_id="C1", product_id="P1", category="c", quantity=1, price=2.0, region="r") | changed
    return (transaction_id, row["date"], row["customer_id"], row["product_id"], name, row["category"], row["quantity"],
            row["price"], row["region"], source_file)


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
def test_price_in_effect_matches_reference_sql(spark, workload_name):
    tables_dir = workload(workload_name)
    assert_same_rows(catalog.price_in_effect(spark, tables_dir), prices.PRICE_IN_EFFECT_SQL, tables_dir)


def test_only_earlier_days_set_the_price_in_effect(spark):
    sales = spark.createDataFrame([
        _sale("T1", date="2026-11-30", price=4.0), _sale("T3", date="2026-11-30", price=5.0), _sale("T2", date="2026-11-30", price=6.0),
        _sale("T4", date="2026-12-01", price=0.0), _sale("T5", date="2026-12-02", price=9.0),
    ], PURCHASES)
    # The events are made up for the test.
    event = lambda number, time, product="P1": (number, time, None, product, "c", 10.0, 1, "r", None)
    events = spark.createDataFrame([
        event(1, "2026-12-02 23:59:59"), event(1, "2026-12-02 23:59:59"), event(2, "2026-11-30 12:00:00"), event(3, "soon"),
        event(4, "2026-12-03T00:00:00"), event(5, "2026-12-03 00:00:00", "P2"),
    ], SALE_EVENTS)
    found = {r["event_id"]: (r["last_price"], r["price_ratio"]) for r in prices.price_in_effect(events, enrich_sales(sales)).collect()}
    assert found == {1: (5.0, 2.0), 2: (None, None), 3: (None, None), 4: (9.0, 10 / 9), 5: (None, None)}


def test_updated_reports_equal_reports_of_all_files(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    chance = random.Random(3)
    rows = [
        _sale(f"T{chance.randrange(40)}", f"file{day}", date=chance.choice(["2026-01-05", "2026-02-07", "no day"]),
              quantity=chance.choice([1, 2, None]), price=chance.choice([1.5, 2.25, None]), category=chance.choice(["a", "b", None]))
        for day in range(6) for _ in range(15)
    ]
    rows = list({(r[0], r[-1]): r for r in rows}.values())  # a file states a transaction once
    files = {day: spark.createDataFrame([r for r in rows if r[-1] == f"file{day}"], PURCHASES) for day in range(6)}
    for day in (0, 2, 2, 5, 1, 3, 4, 0):  # repeated, late and out of order
        report_store.update_reports(files[day], store)
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.parquet(f"{scratch_dir}/tables/purchases.parquet")
    expected = report_store.SALES_REPORTS_BY_ITEM_SQL.replace(
        "FROM purchases", f"FROM read_parquet('{scratch_dir}/tables/purchases.parquet/*.parquet')"
    )
    assert_same_rows(report_store.read_reports(spark, store), expected, workload("sf0.001"))


def test_files_delivered_again_are_left_out_unless_they_grew(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    sales = lambda *ids: spark.createDataFrame([_sale(i, "file1") for i in ids], PURCHASES)
    report_store.update_reports(sales("T1", "T2"), store)
    report_store.update_reports(sales("T2", "T1"), store)
    assert len(report_store.finished_updates(spark, store)[0]) == 1
    report_store.update_reports(sales("T1", "T2", "T3"), store)
    months = report_store.read_reports(spark, store).where("report = 'month'").collect()
    assert [r["num_transactions"] for r in months] == [3]


def test_an_interrupted_update_is_ignored_and_repeated(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first, second = (spark.createDataFrame([_sale(f"T{i}", f"file{i}")], PURCHASES) for i in (1, 2))
    report_store.update_reports(first, store)
    # What an update leaves that stopped after its first table.
    spark.read.parquet(f"{store}/update-1/versions").write.parquet(f"{store}/update-2/versions")
    report_store.update_reports(second, store)
    months = report_store.read_reports(spark, store).where("report = 'month'").collect()
    assert [tuple(r) for r in months] == [("month", "2026-12", 2, 2, 4.0)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_match_the_closest_of_the_whole_catalog(spark):
    chance = random.Random(1)
    compared = lambda name: unicodedata.normalize("NFC", " ".join(name.lower().split()))
    listed = ["".join(chance.choices("abé ", k=chance.choice([1, 2, 4, 6, 11, 23]))) for _ in range(60)]
    listed += ["Café  Forte", "café forte", "x" * 290, "😀😀😀😀😀"]
    sold = [*listed[::3], "CAFÉ　forte ", "cafe forte", "x" * 240 + "y" * 50, "x" * 230 + "y" * 60, "", " ", "q", "😀😀😀😀"]
    for name in listed[:60]:
        place = chance.randrange(len(name) + 1)
        sold += [name[:place] + chance.choice("abz") + name[place:], name[:place] + name[place + 2 :]]
    purchases = spark.createDataFrame([_sale("T", name=name) for name in [*sold, sold[0]]], PURCHASES)
    products = spark.createDataFrame([(f"P{i}", name, None, None) for i, name in enumerate(listed)], PRODUCTS)
    found = names.product_name_matches(purchases, products).collect()
    assert sorted(r["product_name"] for r in found) == sorted(set(sold))
    for row in found:
        name = row["product_name"]
        near = [
            (n, other != name, other) for other in listed
            if 5 * (n := edits(compared(name), compared(other))) <= max(len(compared(name)), len(compared(other)))
        ]
        best = min(near, default=(None, None, None))
        assert (row["catalog_name"], row["edits"]) == (best[2], best[0]), name
        assert row["num_sales"] == [*sold, sold[0]].count(name)

"""The seeded sales generator: repeatable on any partitioning, values inside their domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.synthetic import DEFAULT_REGIONS, generate_sales
from mercato.sources import tables
from tests.conftest import workload


def test_same_rows_on_any_partitioning(spark):
    catalog = tables.products(spark, workload("sf0.001"))
    one = generate_sales(spark, catalog, seed=7, end_day="2026-06-30", n=3000, num_partitions=1)
    many = generate_sales(spark, catalog, seed=7, end_day="2026-06-30", n=3000, num_partitions=8)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    other = generate_sales(spark, catalog, seed=8, end_day="2026-06-30", n=3000)
    assert other.exceptAll(one).count() > 0


def test_values_stay_in_their_domains(spark):
    catalog = tables.products(spark, workload("sf0.001"))
    rows = generate_sales(spark, catalog, seed=1, end_day="2026-06-30", n=5000).collect()
    assert len(rows) == 5000 and len({r.transaction_id for r in rows}) == 5000
    assert rows[0].transaction_id.startswith("TX") and len(min(r.transaction_id for r in rows)) >= 8
    known = {r.product_id: r for r in catalog.collect()}
    end = dt.date(2026, 6, 30)
    for r in rows:
        assert end - dt.timedelta(days=180) <= dt.date.fromisoformat(r.date) <= end
        assert 100 <= int(r.customer_id[1:]) <= 999 and r.customer_id[0] == "C"
        p = known[r.product_id]
        assert (p.product_name, p.category, p.base_price) == (r.product_name, r.category, r.price)
        top = 2 if r.price > 1000 else 3 if r.price > 200 else 10
        assert 1 <= r.quantity <= top
        assert r.region in DEFAULT_REGIONS


def test_category_weights_are_followed(spark):
    catalog = tables.products(spark, workload("sf0.001"))
    cats = [r.category for r in catalog.where(F.col("category").isNotNull()).select("category").distinct().collect()]
    weights = {cats[0]: 3.0, cats[1]: 1.0}
    rows = generate_sales(spark, catalog, seed=3, end_day="2026-06-30", n=8000, weights=weights)
    counts = {r.category: r["count"] for r in rows.groupBy("category").count().collect()}
    assert set(counts) == {cats[0], cats[1]}
    assert 0.70 < counts[cats[0]] / 8000 < 0.80


def test_generator_at_export_scale_matches_the_export_size(spark):
    from mercato.plans.jobs import generate_sales_at_export_scale

    tables_dir = workload("sf0.001")
    generated = generate_sales_at_export_scale(spark, tables_dir)
    assert generated.count() == tables.purchases(spark, tables_dir).count()
    assert generated.select("transaction_id").distinct().count() == generated.count()


def test_alias_table_gives_the_weights_back():
    from mercato.operators.synthetic import alias_table

    for weights in ([1.0], [3.0, 1.0, 0.5, 5.5], [1.0] * 7, [0.001, 1000.0, 2.0]):
        keep, alias = alias_table(weights)
        k, total = len(weights), sum(weights)
        probability = [0.0] * k
        for slot in range(k):
            probability[slot] += keep[slot] / k
            probability[alias[slot]] += (1 - keep[slot]) / k
        assert all(abs(p - w / total) < 1e-12 for p, w in zip(probability, weights))

"""Hand-built inputs for the rules that are easy to get wrong.

Every table here is made up for the test.
"""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from mercato.operators import baskets, calendar, customers, sales, text
from mercato.sources.schemas import PURCHASES


def _purchases(spark, rows):
    """Rows of (transaction_id, date, customer_id, product_id, quantity, price, region, category)."""
    full = [
        (tx, day, cust, prod, f"name {prod}", cat, qty, price, region, "exports/f.csv")
        for tx, day, cust, prod, qty, price, region, cat in rows
    ]
    return spark.createDataFrame(full, PURCHASES)


def test_half_cent_sums_and_means_exactly(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 1, 1.00, "R", "c"),
                            ("t2", "2025-01-01", "a", "P1", 1, 1.01, "R", "c")])
    row = sales.revenue_by_category(sales.enrich_sales(df)).first()
    assert (row.total_revenue, row.avg_revenue) == (2.01, 1.01)


def test_mean_rounds_half_away_from_zero(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 1, 0.01, "R", "c"),
                            ("t2", "2025-01-01", "a", "P1", 1, 0.02, "R", "c"),
                            ("t3", "2025-01-01", "b", "P1", -1, 0.01, "R", "d"),
                            ("t4", "2025-01-01", "b", "P1", -1, 0.02, "R", "d")])
    got = {r.category: r.avg_revenue for r in sales.revenue_by_category(sales.enrich_sales(df)).collect()}
    assert got == {"c": 0.02, "d": -0.02}


def test_top_k_ties_break_on_keys(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P2", 5, 1.0, "R", "c"),
                            ("t2", "2025-01-01", "a", "P1", 5, 1.0, "R", "c")])
    from mercato.operators.products import top_products
    assert [r.product_id for r in top_products(sales.enrich_sales(df), k=1).collect()] == ["P1"]


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("loose", ["rain", "rain.", "café"]),
        ("alpha", ["rain"]),
        ("raw", ["Rain", "", "rain.", "café", "the"]),
    ],
)
def test_token_modes(spark, mode, expected):
    lines = spark.createDataFrame([(1, "Rain  rain. café the")], "line_id long, value string")
    assert [r.word for r in text.word_tokens(lines, mode).collect()] == expected


def test_unicode_space_splits_loose_only(spark):
    lines = spark.createDataFrame([(1, "wind mill"), (2, "sea　side view\x1cline")],
                                  "line_id long, value string")
    assert [r.word for r in text.word_tokens(lines, "loose").collect()] == ["wind", "mill", "side", "view", "line"]
    assert text.word_tokens(lines, "alpha").count() == 0


def test_sql_variant_splits_on_white_space_not_on_s(spark):
    lines = spark.createDataFrame([(1, "glass house now"), (2, "")], "line_id long, value string")
    got = {(r.word, r["count"]) for r in text.top_words_sql(spark, lines).collect()}
    assert got == {("glass", 1), ("house", 1)}
    assert got == {(r.word, r["count"]) for r in text.top_words(lines, "alpha").collect()}


def test_raw_tokens_of_an_empty_line(spark):
    lines = spark.createDataFrame([(1, ""), (2, " a ")], "line_id long, value string")
    assert [r.word for r in text.word_tokens(lines, "raw").collect()] == ["", "", "a", ""]


def test_null_customers_and_revenues(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 1, 10.0, "R", "c"),
                            ("t2", "2025-01-01", None, "P1", None, 10.0, "R", "c")])
    enriched = sales.enrich_sales(df)
    kpi = sales.executive_kpis(enriched).first()
    assert (kpi.num_customers, kpi.total_transactions, kpi.avg_ticket) == (2, 2, 10.0)
    row = sales.revenue_by_category(enriched).first()
    assert (row.num_transactions, row.avg_revenue) == (2, 10.0)


def test_single_value_has_no_deviation(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 2, 10.0, "R", "c")])
    rows = {r.column_name: r for r in sales.sales_describe(sales.enrich_sales(df)).collect()}
    assert rows["revenue"].stddev is None and rows["revenue"].mean == 20.0


def test_weekday_names_and_bad_dates(spark):
    df = _purchases(spark, [("t1", "2024-01-07", "a", "P1", 1, 1.0, "R", "c"),
                            ("t2", " 2024-01-13\t", "a", "P1", 1, 1.0, "R", "c"),
                            ("t3", "2024-02-30", "a", "P1", 1, 1.0, "R", "c"),
                            ("t4", "13/01/2024", "a", "P1", 1, 1.0, "R", "c")])
    rows = {r.transaction_id: r for r in calendar.calendar_columns(sales.enrich_sales(df)).collect()}
    assert (rows["t1"].day_of_week, rows["t1"].day_name) == (1, "Domingo")
    assert (rows["t2"].day_of_week, rows["t2"].day_name) == (7, "Sábado")
    assert rows["t3"].date is None and rows["t4"].day_name is None


def test_tier_bounds(spark):
    totals = [499.99, 500.0, 1999.99, 2000.0, 4999.99, 5000.0, None]
    metrics = spark.createDataFrame([(f"c{i}", t) for i, t in enumerate(totals)], "customer_id string, total_spent double")
    got = [r.segment for r in customers.customer_tiers(metrics).orderBy("customer_id").collect()]
    assert got == ["Basic", "Regular", "Regular", "Premium", "Premium", "VIP", "Basic"]


def test_zero_grand_total_gives_null_share(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 0, 1.0, "R", "c")])
    assert sales.region_share(sales.enrich_sales(df)).first().percentage is None


def test_empty_table(spark):
    enriched = sales.enrich_sales(spark.createDataFrame([], PURCHASES))
    assert sales.revenue_by_category(enriched).count() == 0
    kpi = sales.executive_kpis(enriched).first()
    assert (kpi.total_transactions, kpi.num_customers, kpi.num_products) == (0, 0, 0)
    assert kpi.total_revenue is None and kpi.avg_ticket is None


def test_repeat_purchase_counts_once(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "A", 1, 1.0, "R", "c"),
                            ("t2", "2025-01-01", "a", "A", 1, 1.0, "R", "c"),
                            ("t3", "2025-01-01", "a", "B", -1, 1.0, "R", "c")])
    rows = baskets.copurchase_pairs(df, min_customers=1).collect()
    assert [(r.product_a, r.product_b, r.num_customers) for r in rows] == [("A", "B", 1)]


def test_split_hot_baskets_count_like_brute_force(spark):
    # One customer buys 40 products, others buy a few; chunks of 4 force the split path.
    rows = [("h", f"P{i:02d}") for i in range(40)]
    rows += [(f"c{j}", f"P{(j * 7 + k) % 40:02d}") for j in range(30) for k in range(5)]
    df = _purchases(spark, [(f"t{i}", "2025-01-01", c, p, 1, 1.0, "R", "x") for i, (c, p) in enumerate(rows)])
    got = {(r.product_a, r.product_b): r.num_customers
           for r in baskets.copurchase_pairs(df, min_customers=2, chunk_size=4).collect()}
    per_customer = {}
    for c, p in rows:
        per_customer.setdefault(c, set()).add(p)
    expected = {}
    for items in per_customer.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == {k: v for k, v in expected.items() if v >= 2}


def test_results_do_not_depend_on_partitioning(spark):
    df = _purchases(spark, [(f"t{i}", f"2025-01-{i % 28 + 1:02d}", f"c{i % 13}", f"P{i % 17}", i % 5 + 1,
                             float(i % 97) + 0.01 * (i % 100), f"R{i % 3}", f"k{i % 4}") for i in range(2000)])
    one = sales.revenue_by_category(sales.enrich_sales(df.coalesce(1))).collect()
    many = sales.revenue_by_category(sales.enrich_sales(df.repartition(16))).collect()
    assert one == many


def test_filter_with_custom_predicate(spark):
    df = _purchases(spark, [("t1", "2025-01-01", "a", "P1", 1, 50.0, "R", "c"),
                            ("t2", "2025-01-01", "b", "P2", 1, 150.0, "R", "c")])
    assert [r.transaction_id for r in sales.filter_sales(df).collect()] == ["t2"]
    assert [r.transaction_id for r in sales.filter_sales(df, predicate="customer_id = 'a'").collect()] == ["t1"]


def test_union_keeps_or_drops_identical_rows(spark):
    from mercato.operators.catalog import union_sales_batches

    row = ("t1", "2025-01-01", "a", "P1", 1, 1.0, "R", "c")
    first, second = _purchases(spark, [row, row]), _purchases(spark, [row])
    assert union_sales_batches(first, second).count() == 1
    assert union_sales_batches(first, second, distinct=False).count() == 3


def test_run_stream_into_memory_sink(spark, scratch_dir):
    import os

    from mercato.streaming.aggregations import stream_word_count
    from mercato.streaming.sinks import run_stream
    from mercato.streaming.sources import stream_text_source

    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as handle:
        handle.write("to be or\nnot to be\n")
    query = run_stream(stream_word_count(stream_text_source(spark, folder)), "complete", fmt="memory",
                       timeout=120, query_name="word_count_check",
                       checkpoint=os.path.join(scratch_dir, "checkpoint"))
    counts = {r.word: r["count"] for r in spark.table("word_count_check").collect()}
    assert not query.isActive
    assert counts == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_corrections_replace_the_original_file(spark):
    from mercato.operators.catalog import corrected_sales

    def row(tx, qty, source):
        return (tx, "2025-01-02", "a", "P1", "name", "c", qty, 1.0, "R", source)

    rows = [
        row("t1", 2, "exports/2025-01-02/vendas_000.csv"),
        row("t1", 2, "exports/2025-01-02/vendas_000.csv"),
        row("t1", 3, "exports/2025-01-02/vendas_000.csv.retificado"),
        row("t2", 1, "exports/2025-01-02/vendas_001.csv"),
        row("t2", 1, "exports/2025-01-02/vendas_001.csv"),
        row("t3", 5, "exports/2025-01-02/vendas_001.csv"),
        row("t3", 6, "exports/2025-01-04/vendas_000.csv"),
    ]
    got = sorted((r.transaction_id, r.quantity) for r in corrected_sales(spark.createDataFrame(rows, PURCHASES)).collect())
    assert got == [("t1", 3), ("t2", 1), ("t3", 6)]


def test_watermark_coverage_counts_late_arrivals(spark):
    import datetime as dt

    from mercato.operators.events import watermark_coverage
    from mercato.sources.schemas import SALE_EVENTS

    def event(ts, received):
        return (1, ts, received, "P1", "c", 1.0, 1, "R", None)

    rows = [
        event("2026-12-01 00:00:00", dt.datetime(2026, 12, 1, 0, 0, 5)),
        event("2026-12-01 00:00:00", dt.datetime(2026, 12, 1, 0, 30, 0)),
        event("2026-12-01 00:00:00", dt.datetime(2026, 12, 3, 0, 0, 0)),
        event("not a time", dt.datetime(2026, 12, 3, 0, 0, 0)),
    ]
    got = {r.delay: (r.timed_events, r.late_events) for r in watermark_coverage(spark.createDataFrame(rows, SALE_EVENTS)).collect()}
    assert got["1 minute"] == (3, 2) and got["1 hour"] == (3, 1) and got["3 days"] == (3, 0)


def test_event_attrs_take_typed_values_only(spark):
    from mercato.operators.events import parse_event_attrs

    # Made-up attribute payloads, including truncated and mistyped ones.
    rows = [(1, '{"channel": "app", "installments": 3}'), (2, '{"channel": "app", "installments": "3"}'),
            (3, '{"channel": "app", "'), (4, '{"channel": "web", "installments": 3.0, "coupon": "X", "extra": {"a": 1}}'),
            (5, None), (6, '{"channel": 5, "coupon": null}'), (7, '[{"channel": "x"}]'),
            (8, '{"installments": 12345678901}'), (9, '{"coupon": {"k": 1}, "installments": -2}')]
    got = {r.event_id: (r.channel, r.installments, r.coupon)
           for r in parse_event_attrs(spark.createDataFrame(rows, "event_id long, attrs string")).collect()}
    assert got == {
        1: ("app", 3, None), 2: ("app", None, None), 3: (None, None, None), 4: ("web", None, "X"),
        5: (None, None, None), 6: (None, None, None), 7: (None, None, None), 8: (None, None, None),
        9: (None, -2, None),
    }


def test_large_batches_are_compared_in_many_tasks(spark, monkeypatch):
    from mercato import session
    from mercato.operators.catalog import union_sales_batches

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    batch = spark.range(100).selectExpr("id", "id / 2 AS price")
    united = union_sales_batches(batch, batch)
    assert united.rdd.getNumPartitions() == 20
    assert united.count() == 100

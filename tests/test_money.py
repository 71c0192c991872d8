"""Exact money rules checked against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.functions.money import cents, line_revenue, mean_money, rounded_quotient

pairs = st.lists(
    st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9).filter(lambda d: d != 0)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_rounded_quotient_matches_decimal_half_up(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.q for r in df.select(rounded_quotient("n", "d").alias("q")).collect()]
    expected = [
        float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in rows
    ]
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-10**7, 10**7)), min_size=1, max_size=40))
def test_revenue_and_mean_are_exact_in_cents(spark, rows):
    # Prices are whole cents written as two-decimal doubles.
    df = spark.createDataFrame([(q, c / 100) for q, c in rows], "quantity int, price double")
    revenue = [r.revenue for r in df.select(line_revenue().alias("revenue")).collect()]
    assert revenue == [float(Decimal(q * c) / 100) for q, c in rows]
    total = sum(q * c for q, c in rows)
    mean = df.agg(mean_money(F.sum(cents("price") * F.col("quantity")), F.count(F.lit(1))).alias("m")).first().m
    expected = (Decimal(total) / len(rows) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert mean == float(expected)


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(5, 0), (None, 3)], "n long, d long")
    assert [r.q for r in df.select(rounded_quotient("n", "d").alias("q")).collect()] == [None, None]

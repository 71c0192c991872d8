"""Approximate profiles and RFM scores stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.functions.quantiles import approx_percentiles, exact_percentiles
from mercato.operators import analytics, sales
from mercato.sources import tables
from tests.conftest import workload


def test_approx_distinct_counts_within_five_percent(spark):
    for name in ("sf0.01", "odd"):
        purchases = tables.purchases(spark, workload(name))
        approx = sales.approx_distinct_counts(purchases).first().asDict()
        exact = purchases.agg(
            F.count(F.lit(1)).alias("num_rows"),
            *[F.count_distinct(c).alias(k) for c, k in (("customer_id", "num_customers"), ("product_id", "num_products"),
                                                         ("category", "num_categories"), ("region", "num_regions"))]
        ).first().asDict()
        assert approx["num_rows"] == exact["num_rows"]
        for key in ("num_customers", "num_products", "num_categories", "num_regions"):
            if exact[key] < 100:
                assert approx[key] == exact[key], key
            else:
                assert abs(approx[key] - exact[key]) <= 0.05 * exact[key], key


def test_exact_percentiles_match_brute_force(spark):
    # Values with heavy repeats and a spread tail, in two groups, plus NULLs.
    rows = [("a", float(i % 7)) for i in range(500)] + [("b", float(i * i)) for i in range(301)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = (0.0, 0.2, 0.37, 0.5, 0.8, 1.0)
    got = {r.g: r.cuts for r in exact_percentiles(df, "g", "v", fractions, buckets=8).collect()}
    for group in ("a", "b"):
        values = sorted(v for g, v in rows if g == group and v is not None)
        for q, cut in zip(fractions, got[group]):
            pos = q * (len(values) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(values) - 1)
            assert abs(cut - (values[lo] + (pos - lo) * (values[hi] - values[lo]))) < 1e-9


def test_approx_rfm_scores_stay_close_to_exact(spark):
    enriched = sales.enrich_sales(tables.purchases(spark, workload("sf0.01")))
    exact = analytics.rfm_scores(enriched).alias("e")
    approx = analytics.approx_rfm_scores(enriched).alias("a")
    joined = exact.join(approx, "customer_id")
    assert joined.count() == exact.count() == approx.count()
    for s in ("r_score", "f_score", "m_score"):
        assert joined.where(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")) > 1).count() == 0


def test_approx_cut_points_rank_within_one_percent(spark):
    rows = [("m", float(v)) for v in range(10_000)]
    df = spark.createDataFrame(rows, "g string, v double")
    cuts = approx_percentiles(df, "g", "v", (0.2, 0.4, 0.6, 0.8)).first().cuts
    for q, cut in zip((0.2, 0.4, 0.6, 0.8), cuts):
        assert abs(cut / 10_000 - q) <= 0.01

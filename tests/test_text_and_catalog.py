"""Word counts, catalog joins and event attributes against their reference SQL."""

from __future__ import annotations

import pytest

from mercato.operators import catalog, events, text
from mercato.plans import catalog as catalog_jobs
from mercato.plans import text as text_jobs
from tests.conftest import workload
from tests.oracle import assert_same_rows

CASES = {
    "word_tokens": (text_jobs.word_tokens, text.WORD_TOKENS_LOOSE_SQL),
    "word_tokens_alpha": (text_jobs.word_tokens_alpha, text.WORD_TOKENS_ALPHA_SQL),
    "word_tokens_raw": (text_jobs.word_tokens_raw, text.WORD_TOKENS_RAW_SQL),
    "word_counts": (text_jobs.word_counts, text.WORD_COUNTS_SQL),
    "vocabulary_size": (text_jobs.vocabulary_size, text.VOCABULARY_SIZE_SQL),
    "top_words_loose": (text_jobs.top_words_loose, text.TOP_WORDS_LOOSE_SQL),
    "top_words_alpha": (text_jobs.top_words_alpha, text.TOP_WORDS_ALPHA_SQL),
    "top_words_sql": (text_jobs.top_words_sql, text.TOP_WORDS_ALPHA_SQL),
    "word_count_report": (text_jobs.word_count_report, text.WORD_COUNT_REPORT_SQL),
    "catalog_enrich": (catalog_jobs.catalog_enrich, catalog.CATALOG_ENRICH_SQL),
    "catalog_reconcile": (catalog_jobs.catalog_reconcile, catalog.CATALOG_RECONCILE_SQL),
    "known_product_sales": (catalog_jobs.known_product_sales, catalog.KNOWN_PRODUCT_SALES_SQL),
    "orphan_sales": (catalog_jobs.orphan_sales, catalog.ORPHAN_SALES_SQL),
    "unsold_products": (catalog_jobs.unsold_products, catalog.UNSOLD_PRODUCTS_SQL),
    "union_sales_batches": (catalog_jobs.union_sales_batches, catalog.UNION_SALES_BATCHES_SQL),
    "parse_event_attrs": (catalog_jobs.parse_event_attrs, events.PARSE_EVENT_ATTRS_SQL),
    "corrected_sales": (catalog_jobs.corrected_sales, catalog.CORRECTED_SALES_SQL),
    "watermark_coverage": (catalog_jobs.watermark_coverage, events.WATERMARK_COVERAGE_SQL),
}
SORTED = {"word_counts", "top_words_loose", "top_words_alpha", "top_words_sql"}


@pytest.mark.parametrize("workload_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, workload_name):
    job, sql = CASES[name]
    tables_dir = workload(workload_name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, ordered=name in SORTED)

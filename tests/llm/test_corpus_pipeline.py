"""The stages of the corpus pipeline in a row, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "the of and river stone walks under bright market song window letter green house apple storm quiet".split()


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=120)) + "."


def test_stages_keep_clean_documents_and_apply_their_decisions(spark, scratch_dir):
    item = " ".join(f"question{i}" for i in range(20))
    # The credential is made up for this test.
    odd = [(100, prose(1)), (101, f"{prose(101)} {item}"), (102, f"{prose(102)} token = abcdefabcdef0123"), (103, "*#% " * 90), (104, None)]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in [*((i, prose(i)) for i in range(60)), *odd]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == {*range(60), 102}
    assert "secret</w>" in found[102]["decoded"] and "abcdef" not in found[102]["decoded"]
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in found.values())

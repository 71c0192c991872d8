"""Jobs that start from files: CSV exports, CSV streams and plain text, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from mercato.plans import jobs, streams, text
from mercato.sources import files

HEADER = "transaction_id,date,customer_id,product_id,product_name,category,quantity,price,region,source_file"


def _file(folder: str, name: str, *lines: str) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return folder


def test_csv_export_is_loaded_and_misfits_are_set_aside(spark, scratch_dir):
    # Made-up records; T3 to T5 are deliberately corrupted.
    files = _file(
        f"{scratch_dir}/export", "a.csv", HEADER,
        'T1,2026-01-05,,P1," say ""a\\b"", ação\nline ",,2,1.15,Sul,f1',
        'T2,05/01/2026,"",P1,x,Y,,2.5,Sul,f1',
        "T3,2026-01-05,C1,P1,x,Y,two,2.5,Sul,f1",
        "T4,2026-01-05,C1,P1,x,Y,2,dear,Sul,f1",
        "T5,2026-01-05,C1,P1,x",
    )
    _file(files, "b.csv", HEADER, "T6,2026-01-06,C1,P2,z,Y,3,2.0,Norte,f2")
    loaded = jobs.load_sales_csv(spark, files, f"{scratch_dir}/out")
    assert [tuple(r) for r in loaded.orderBy("transaction_id").collect()] == [
        ("T1", dt.date(2026, 1, 5), None, "P1", ' say "a\\b", ação\nline ', None, 2, 1.15, "Sul", "f1", 2.3),
        ("T2", None, "", "P1", "x", "Y", None, 2.5, "Sul", "f1", None),
        ("T6", dt.date(2026, 1, 6), "C1", "P2", "z", "Y", 3, 2.0, "Norte", "f2", 6.0),
    ]
    aside = spark.read.parquet(f"{scratch_dir}/out/outcome=rejected").select("record").collect()
    assert sorted(r.record.rstrip() for r in aside) == [
        "T3,2026-01-05,C1,P1,x,Y,two,2.5,Sul,f1", "T4,2026-01-05,C1,P1,x,Y,2,dear,Sul,f1", "T5,2026-01-05,C1,P1,x",
    ]


def test_csv_export_without_rows_loads_as_an_empty_table(spark, scratch_dir):
    files = _file(f"{scratch_dir}/export", "a.csv", HEADER)
    assert jobs.load_sales_csv(spark, files, f"{scratch_dir}/out").collect() == []


def test_windows_over_csv_files(spark, scratch_dir):
    header = "timestamp,product_id,category,price,quantity,region"
    files = _file(
        f"{scratch_dir}/in", "a.csv", header,
        "2026-12-01 10:00:01.000,P1,A,1.5,2,Sul", "2026-12-01 10:00:12.000,P1,A,1.0,1,Sul", "soon,P1,A,1.0,1,Sul",
        '2026-12-01 10:00:02.000,P1,"",1.0,1,Sul',
    )
    _file(files, "b.csv", header, "2026-12-01T10:00:09.999,P2,A,0.5,2,Sul", "2026-12-01 10:00:02.000,P1,,1.0,,Sul")
    rows = streams.stream_csv_sales_window(spark, files).collect()
    found = {(r.window_start.second, r.category): (r.num_sales, r.total_revenue, r.avg_revenue) for r in rows}
    assert found == {
        (0, "A"): (2, 4.0, 2.0), (10, "A"): (1, 1.0, 1.0), (0, ""): (1, 1.0, 1.0), (0, None): (1, None, None),
    }


def test_word_counts_of_text_files(spark, scratch_dir):
    files = _file(f"{scratch_dir}/notes", "a.txt", "Boa compra, boa COMPRA", "", "compra")
    _file(files, "b.txt", "ação compra")
    assert {tuple(r) for r in text.text_file_word_counts(spark, files).collect()} == {
        ("loose", "compra,", 1), ("loose", "compra", 3), ("loose", "ação", 1), ("alpha", "compra", 3),
    }


def test_large_tables_become_many_csv_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_PER_FILE", 10)
    files.csv_sink(spark.range(0, 95, numPartitions=1), f"{scratch_dir}/csv")
    written = files.csv_scan(spark, f"{scratch_dir}/csv", multiline=True)
    assert len(written.inputFiles()) == 10
    assert sorted(r["id"] for r in written.collect()) == list(range(95))

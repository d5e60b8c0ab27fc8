"""Parsing and loading of raw delivered log lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens.sources import log_lines, schemas

# Made-up delivery lines with every known defect.
LINES = [
    ("a.csv", 1, "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
    ("a.csv", 2, "1,100,10,500,70,1111,2"),
    ("a.csv", 3, "1,100,10,500,70,1111,2"),
    ("a.csv", 4, "2,101,11,500,,1111,1\r"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "3, 200 ,20,600,80, 1111,3"),
    ("a.csv", 7, "4,N/A,20,600,80,1111,2"),
    ("a.csv", 8, '"5",201,20,600,81,1111,2'),
    ("a.csv", 9, "6,201,20,600,81,1112,2,"),
    ("a.csv", 10, "7,201,20"),
    ("a.csv", 11, "x" * 24000),
    ("a.csv", 12, "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
    ("a.csv", 13, "8,202,20,600,81,1111,"),
    ("a.csv", 14, "9,203,20,600,99999999999999999999,1111,2"),
    ("b.csv", 1, "10,300,30,700,90,1020,0"),
    ("b.csv", 2, "\r"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def test_parse_rules(spark):
    parsed = {r.line_no if r.file_name == "a.csv" else -r.line_no: r for r in log_lines.parse_lines(_lines(spark)).collect()}
    # Header, empty and carriage-return-only lines are skipped.
    assert set(parsed) == {2, 3, 4, 6, 7, 8, 9, 10, 11, 13, 14, -1}
    assert parsed[4].brand_id is None and parsed[4].action_type == 1 and parsed[4].usable
    assert parsed[6].item_id == 200 and parsed[6].time_stamp == " 1111" and parsed[6].usable
    assert parsed[7].item_id is None and not parsed[7].usable
    assert parsed[8].user_id is None and not parsed[8].usable
    assert parsed[9].action_type == 2 and parsed[9].usable
    assert parsed[10].cat_id == 20 and parsed[10].seller_id is None and not parsed[10].usable
    assert not parsed[11].usable
    assert parsed[13].action_type is None and parsed[13].usable
    assert parsed[14].brand_id is None and parsed[14].usable


def test_load_is_once_per_file(spark, scratch):
    root = os.path.join(scratch, "load_once")
    paths = (f"{root}/lines", f"{root}/ledger")
    first = log_lines.load_log_lines(spark, _lines(spark), *paths).collect()
    again = log_lines.load_log_lines(spark, _lines(spark), *paths).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == 8
    quarantine = log_lines.read_quarantine(spark, paths[0]).collect()
    assert sorted(r.line_no for r in quarantine) == [7, 8, 10, 11]
    # A new delivery adds only its own rows.
    more = _lines(spark, [("c.csv", 1, "11,400,40,800,95,1111,1")])
    after = log_lines.load_log_lines(spark, more, *paths)
    assert after.count() == 9
    assert after.where(F.col("file_name") == "c.csv").count() == 1


def test_rerun_after_stop_before_ledger_adds_nothing_twice(spark, scratch):
    root = os.path.join(scratch, "load_stop")

    def stop(files):
        raise RuntimeError("stopped after the rows were written, before the ledger was")

    with pytest.raises(RuntimeError):
        log_lines.load_log_lines(spark, _lines(spark), f"{root}/lines", f"{root}/ledger", stop)
    loaded = log_lines.load_log_lines(spark, _lines(spark), f"{root}/lines", f"{root}/ledger")
    assert loaded.count() == 8


def test_large_files_are_read_in_parts_with_the_same_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "raw_large")
    os.makedirs(os.path.join(folder, "more"))
    # Made-up lines of very different lengths, the last without a newline.
    texts = {"a.csv": ["x" * (i * 37 % 900) + str(i) for i in range(3000)], "more/a.csv": ["", "é", "1,2", ""] * 500 + ["end"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.text(os.path.join(folder, "a.csv")).rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.line for r in log_lines.scan_text_files(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_scan_text_files_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "raw_drop")
    os.makedirs(folder, exist_ok=True)
    # A made-up delivered file with a header, a CRLF line and a blank line.
    with open(os.path.join(folder, "drop_1.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type\n")
        fh.write("1,100,10,500,70,1111,2\r\n")
        fh.write("\n")
        fh.write("2,101,11,500,,1111,1\n")
    lines = log_lines.scan_text_files(spark, folder)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [
        (1, "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"),
        (2, "1,100,10,500,70,1111,2\r"),
        (3, ""),
        (4, "2,101,11,500,,1111,1"),
    ]
    parsed = log_lines.usable_rows(log_lines.parse_lines(lines)).collect()
    assert sorted((r.user_id, r.action_type) for r in parsed) == [(1, 2), (2, 1)]


def test_load_csv_table_types_fields(spark, scratch):
    folder = os.path.join(scratch, "csv_drop")
    os.makedirs(folder, exist_ok=True)
    # Made-up profile rows; "x" is unparsable and reads as NULL.
    with open(os.path.join(folder, "info.csv"), "w", encoding="utf-8") as fh:
        fh.write("user_id,age_range,gender\n1,3,\n2,x,1\n")
    from basketlens.sources import tables as input_tables

    table = input_tables.load_csv_table(spark, folder, schemas.USER_INFO, os.path.join(scratch, "info_table"))
    assert sorted(tuple(r) for r in table.collect()) == [(1, 3, None), (2, None, 1)]


def test_read_csv_inferred_types_columns(spark, scratch):
    from basketlens.sources import tables as input_tables

    folder = os.path.join(scratch, "csv_inferred")
    os.makedirs(folder, exist_ok=True)
    # Made-up matrix rows as a delivered CSV with a header.
    with open(os.path.join(folder, "m.csv"), "w", encoding="utf-8") as fh:
        fh.write("user_id,merchant_id,label,ratio\n1,500,1,0.5\n2,600,0,\n")
    df = input_tables.read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"user_id": "int", "merchant_id": "int", "label": "int", "ratio": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, 500, 1, 0.5), (2, 600, 0, None)]


def test_every_line_is_loaded_quarantined_or_skipped(spark, sf_mid, scratch):
    from basketlens.sources import tables as input_tables

    lines = input_tables.log_lines(spark, sf_mid)
    root = os.path.join(scratch, "load_all")
    loaded = log_lines.load_log_lines(spark, lines, f"{root}/lines", f"{root}/ledger")
    quarantined = log_lines.read_quarantine(spark, f"{root}/lines")
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    skipped = lines.where((text == "") | (text == log_lines.HEADER)).count()
    assert loaded.count() + quarantined.count() + skipped == lines.count()
    keys = loaded.select("file_name", "line_no").unionByName(quarantined.select("file_name", "line_no"))
    assert keys.distinct().count() == keys.count()

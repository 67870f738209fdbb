"""Readers and writers: line numbering, report folders, CSV binding by header."""

import os

import pytest
from pyspark.sql import functions as F

from driftwood.sources.files import read_text_lines, write_csv_overwrite, write_text_report
from driftwood.sources.position_log import POSITION_COLUMNS, read_position_csv


def test_line_numbers_across_blocks(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(20000):
            fh.write(f"line {i} {'x' * (i % 37)}\n")
    with open(os.path.join(scratch, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("a\n\nc\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, os.path.join(scratch, "*.txt"))
        rows = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20003
    assert rows[("big.txt", 1)] == "line 0 "
    assert rows[("big.txt", 12345)].startswith("line 12344 ")
    assert rows[("small.txt", 2)] == "" and rows[("small.txt", 3)] == "c"


def test_report_folder_is_never_overwritten(spark, scratch):
    target = os.path.join(scratch, "report")
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    write_text_report(lines, target)
    with pytest.raises(Exception):
        write_text_report(lines, target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["a", "b"]


def test_csv_answers_replace_the_folder(spark, scratch):
    target = os.path.join(scratch, "answer")
    write_csv_overwrite(spark.createDataFrame([("x", 1)], "a string, b int"), target)
    write_csv_overwrite(spark.createDataFrame([("y", 2)], "a string, b int"), target)
    assert [tuple(r) for r in spark.read.csv(target).collect()] == [("y", "2")]


def test_position_csv_binds_by_header(spark, scratch):
    # Invented rows: a quoted comma, an empty field and a reordered header.
    path = os.path.join(scratch, "log.csv")
    header = list(reversed(POSITION_COLUMNS))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        fh.write('5,511,"1,5",10.2,37.5,23.5,111, 8006 ,2024-01-01 08:00:00\n')
        fh.write(",,,,,,,,\n")
    rows = read_position_csv(spark, path).collect()
    assert rows[0].asDict() == {
        "timestamp": "2024-01-01 08:00:00",
        "station": " 8006 ",
        "mmsi": "111",
        "longitude": "23.5",
        "latitude": "37.5",
        "speedoverground": "10.2",
        "courseoverground": "1,5",
        "heading": "511",
        "status": "5",
    }
    assert all(v is None for v in rows[1].asDict().values())
    assert read_position_csv(spark, path).columns == list(POSITION_COLUMNS)
    assert spark.read.option("header", True).csv(path).filter(F.col("status").isNull()).count() == 1


def test_line_numbers_in_compressed_files(spark, scratch):
    import gzip

    with gzip.open(os.path.join(scratch, "a.dat.gz"), "wt", encoding="utf-8") as fh:
        for i in range(5000):
            fh.write(f"{i} 1:0.5\n")
    with open(os.path.join(scratch, "b.dat"), "w", encoding="utf-8") as fh:
        fh.write("x 2:1\ny 3:1\n")
    rows = read_text_lines(spark, os.path.join(scratch, "*.dat*")).collect()
    got = {(r.file_name, r.line_no): r.line for r in rows}
    assert len(got) == 5002
    assert got[("a.dat.gz", 1)] == "0 1:0.5" and got[("a.dat.gz", 5000)] == "4999 1:0.5"
    assert got[("b.dat", 2)] == "y 3:1"


def _write_logs(folder, orders):
    # Invented rows; each file has its own header.
    cols = list(POSITION_COLUMNS)
    os.makedirs(folder)
    for i, order in enumerate(orders):
        with open(os.path.join(folder, f"part{i}.logs"), "w", encoding="utf-8") as fh:
            fh.write(",".join(order) + "\n")
            row = {c: f"{c}{i}" for c in cols}
            fh.write(",".join(row[c] for c in order) + "\n")


def test_position_csv_many_files_and_missing_column(spark, scratch):
    cols = list(POSITION_COLUMNS)
    same = os.path.join(scratch, "same")
    _write_logs(same, [list(reversed(cols)), list(reversed(cols))])
    rows = sorted(r.mmsi for r in read_position_csv(spark, os.path.join(same, "*.logs")).collect())
    assert rows == ["mmsi0", "mmsi1"]
    mixed = os.path.join(scratch, "mixed")
    _write_logs(mixed, [cols, list(reversed(cols))])
    with pytest.raises(Exception):
        read_position_csv(spark, os.path.join(mixed, "*.logs")).collect()
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("timestamp,station\n1,2\n")
    with pytest.raises(ValueError):
        read_position_csv(spark, bad)

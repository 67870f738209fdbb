"""Related documents against all pairs, the clean corpus load, and files with headers of their own."""

import os

import numpy as np
import pytest
from driftwood.plans import jobs
from driftwood.sources.position_log import POSITION_COLUMNS, read_position_files
from tests.helpers import line_table

WEIGHTS = "doc_id string, term_id string, weight double"


def test_clean_load_keeps_first_lines_and_sets_bad_ones_aside(spark, scratch):
    topics = line_table(spark, ["A1 7 1", "A1\t7 1", "A1", "", "a1 7 1"])
    vectors = line_table(spark, ["7 1:0.5 2:1e-1 1:0.7 3 4:x", "7 9:1", "8 :: 1:1", "8", "8 1:1", " "])
    stems = line_table(spark, ["run 1 0.5", "run 1 0.7", "lone"])
    got = jobs.corpus_clean_load(spark, topics, vectors, stems, f"{scratch}/load")
    assert {tuple(r) for r in got["term_weights"].collect()} == {("7", "1", 0.7), ("7", "2", 0.1), ("7", "3", 0.0), ("7", "4", 0.0)}
    assert sorted(map(tuple, got["assignments"].collect())) == [("A1", "7"), ("a1", "7")]
    assert [tuple(r) for r in got["stems"].collect()] == [("1", "run")]
    assert sorted((r.source, r.line_no, r.line, r.reason) for r in got["quarantine"].collect()) == [
        ("stem_lines", 3, "lone", "too_few_fields"),
        ("topic_lines", 3, "A1", "too_few_fields"),
        ("vector_lines", 3, "8 :: 1:1", "empty_term"),
    ]


def write_log(folder, name, order, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for row in [dict(zip(POSITION_COLUMNS, POSITION_COLUMNS)), *rows]:
            f.write(",".join(row.get(c) or "" for c in order) + "\n")


def test_each_file_is_read_by_its_own_header(spark, scratch):
    rows = [{"timestamp": f"t{i}", "mmsi": str(i), "station": '"a, ""b"""', "status": " 5 "} for i in range(3)] + [{}]
    header = dict(zip(POSITION_COLUMNS, reversed(POSITION_COLUMNS)))
    for name, order in (("a.csv", POSITION_COLUMNS), ("b.csv", POSITION_COLUMNS[::-1]), ("c.csv", POSITION_COLUMNS[4:] + POSITION_COLUMNS[:4])):
        write_log(scratch, name, order, [*rows, header])  # a later row of names is data
    got = sorted(map(repr, read_position_files(spark, scratch).collect()))
    one = [tuple({**r, "station": 'a, "b"' if r else None}.get(c) for c in POSITION_COLUMNS) for r in rows] + [tuple(header.values())]
    expected = spark.createDataFrame(3 * one, ", ".join(f"{c} string" for c in POSITION_COLUMNS))
    assert got == sorted(map(repr, expected.collect()))


def test_a_file_without_header_fails(spark, scratch):
    write_log(scratch, "a.csv", POSITION_COLUMNS, [{"mmsi": "1"}])
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as f:
        f.write("1,2,3,4,5,6,7,8,9\n1,2,3,4,5,6,7,8,9\n")
    with pytest.raises(Exception, match="no header"):
        read_position_files(spark, scratch).collect()

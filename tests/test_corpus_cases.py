"""Hand-worked corpus cases: the small example, repeated rows, reader edge cases."""

import pytest

from driftwood.operators import corpus
from driftwood.sources.corpus_lines import parse_stem_dictionary, parse_term_vectors, parse_topic_assignments
from tests.helpers import line_table

TOPICS = ["C1 1 1", "C1 2 1", "C2 2 1", "C2 3 0", "C1 9 1", "C3 8 1"]
VECTORS_A = ["1  10:0.5 20:0.25", "2  10:0.1 30:0.9"]
VECTORS_B = ["3  20:0.7 40:0.2 50:0", "4  10:0.3", "5"]
STEMS = ["oil 10 1.2", "bank 20 2.3", "trade 30 3.4", "trade 50 3.4", "unused 60 9.9"]


@pytest.fixture()
def example(spark):
    topics = parse_topic_assignments(line_table(spark, TOPICS))
    vec = line_table(spark, VECTORS_A, "a.dat").unionByName(line_table(spark, VECTORS_B, "b.dat"))
    return topics, parse_term_vectors(vec), parse_stem_dictionary(line_table(spark, STEMS))


def test_marginals_and_cooccurrence(example):
    topics, terms, _ = example
    assert dict(corpus.category_doc_counts(topics).collect()) == {"C1": 3, "C2": 2, "C3": 1}
    assert dict(corpus.term_doc_counts(terms).collect()) == {"10": 3, "20": 2, "30": 1, "40": 1, "50": 1}
    assert corpus.term_category_cooccurrence(terms, topics).count() == 8
    assert corpus.term_category_grid(terms, topics).count() == 15
    row = corpus.corpus_cardinalities(terms, topics).first()
    assert tuple(row) == (5, 3, 15, 3)


def test_report_lines(example):
    topics, terms, stems = example
    lines = sorted(r.line for r in corpus.jaccard_report_lines(corpus.term_category_jaccard(terms, topics, stems)).collect())
    assert lines == sorted(
        [
            "<C1>;<oil>;<0.5>",
            "<C1>;<bank>;<0.25>",
            "<C1>;<trade>;<0.3333333333333333>",
            "<C2>;<oil>;<0.25>",
            "<C2>;<bank>;<0.3333333333333333>",
            "<C2>;<trade>;<0.5>",
            "<C2>;<trade>;<0.5>",
        ]
    )


@pytest.mark.parametrize("term_rows,cat_rows,expected", [(2, 1, 2.0), (2, 2, 0.0), (3, 2, -6.0)])
def test_repeated_rows_count_again(spark, term_rows, cat_rows, expected):
    terms = spark.createDataFrame([("d", "t")] * term_rows, "doc_id string, term_id string")
    cats = spark.createDataFrame([("c", "d")] * cat_rows, "category string, doc_id string")
    stems = spark.createDataFrame([("t", "s")], "term_id string, stem string")
    assert [r.jaccard for r in corpus.term_category_jaccard(terms, cats, stems).collect()] == [expected]


def test_small_scores_print_in_java_style(spark):
    df = spark.createDataFrame([("c", "s", 1 / 4096), ("c", "s", 1.0), ("c", "s", 12345678.0)], "category string, stem string, jaccard double")
    lines = [r.line for r in corpus.jaccard_report_lines(df).collect()]
    assert lines == ["<c>;<s>;<2.44140625E-4>", "<c>;<s>;<1.0>", "<c>;<s>;<1.2345678E7>"]
    back = corpus.parse_jaccard_report(corpus.jaccard_report_lines(df)).collect()
    assert [r.jaccard for r in back] == [1 / 4096, 1.0, 12345678.0]


def test_reader_edge_cases(spark):
    # Tabs, indentation, trailing blanks and blank lines change nothing.
    topics = parse_topic_assignments(line_table(spark, ["\tC1\t7 1  ", "", "   ", "C1", "a12 007 0"]))
    assert sorted(map(tuple, topics.collect())) == [("C1", "7"), ("a12", "007")]
    vec = parse_term_vectors(line_table(spark, ["  1 10 20:0.5\t", "2 :: 30:1", "3", "", "4 :5 0123:1"]))
    assert sorted(map(tuple, vec.collect())) == [("1", "10"), ("1", "20"), ("4", ""), ("4", "0123")]
    stems = parse_stem_dictionary(line_table(spark, ["Straße 5", "x", "é 6 1.0"]))
    assert sorted(map(tuple, stems.collect())) == [("5", "Straße"), ("6", "é")]


def test_distinct_variant_bounds(example):
    topics, terms, stems = example
    scores = corpus.term_category_jaccard_distinct(terms, topics, stems).collect()
    assert scores and all(0 < r.jaccard <= 1 for r in scores)


def test_results_do_not_depend_on_partitioning(example):
    topics, terms, stems = example
    a = sorted(map(tuple, corpus.term_category_jaccard(terms, topics, stems).collect()))
    b = sorted(map(tuple, corpus.term_category_jaccard(terms.repartition(7), topics.repartition(3), stems).collect()))
    assert a == b

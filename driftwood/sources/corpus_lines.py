"""Parsers for the three text files of the labelled news corpus.

Input of every parser is a line table ``(file_name, line_no, line)``.  Lines
are split on runs of whitespace, so tabs, indentation and trailing blanks do
not shift fields, and blank lines give nothing.  Malformed lines give no row;
``classify_*`` exposes the reason so jobs can quarantine them:

* assignment and dictionary lines need at least two fields (``too_few_fields``);
* a term-vector line holding a token made only of colons is rejected whole
  (``empty_term``); a line with only a document id is valid but yields no term.

Ids stay text: ``007`` and ``7`` are different documents or terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import first_colon_part, split_whitespace, token_weight

BLANK = "blank"
VALID = "valid"
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_TERM = "empty_term"


def classify_topic_lines(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (token array) and ``status`` (blank / valid / too_few_fields)."""
    f = split_whitespace("line")
    return lines.withColumn("fields", f).withColumn(
        "status",
        F.when(F.size("fields") == 0, F.lit(BLANK))
        .when(F.size("fields") < 2, F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(VALID)),
    )


classify_stem_lines = classify_topic_lines


def classify_vector_lines(lines: DataFrame) -> DataFrame:
    """Adds ``doc_id``, ``tokens`` (fields after the id) and ``status``.

    ``status`` is blank, valid or empty_term (a token made only of colons).
    """
    f = split_whitespace("line")
    return (
        lines.withColumn("_fields", f)
        .withColumn("doc_id", F.get(F.col("_fields"), 0))
        .withColumn("tokens", F.slice("_fields", 2, F.greatest(F.size("_fields") - 1, F.lit(0))))
        .withColumn(
            "status",
            F.when(F.size("_fields") == 0, F.lit(BLANK))
            .when(F.exists("tokens", lambda t: t.rlike("^:+$")), F.lit(EMPTY_TERM))
            .otherwise(F.lit(VALID)),
        )
        .drop("_fields")
    )


def parse_topic_assignments(lines: DataFrame) -> DataFrame:
    """``CATEGORY DOC_ID [RELEVANCE]`` lines to ``(category, doc_id)`` rows.

    Relevance is ignored (0 counts like 1); repeated lines give repeated rows.
    """
    f = split_whitespace("line")
    return (
        lines.select(f.alias("f"))
        .filter(F.size("f") >= 2)
        .select(F.get(F.col("f"), 0).alias("category"), F.get(F.col("f"), 1).alias("doc_id"))
    )


def parse_stem_dictionary(lines: DataFrame, with_idf: bool = False) -> DataFrame:
    """``STEM TERM_ID [IDF]`` lines to ``(term_id, stem)`` rows (plus ``idf`` text if asked)."""
    f = split_whitespace("line")
    cols = [F.get(F.col("f"), 1).alias("term_id"), F.get(F.col("f"), 0).alias("stem")]
    if with_idf:
        cols.append(F.get(F.col("f"), 2).alias("idf"))
    return lines.select(f.alias("f")).filter(F.size("f") >= 2).select(*cols)


def valid_vector_lines(lines: DataFrame) -> DataFrame:
    """Valid term-vector lines with ``doc_id`` and ``tokens`` (id-only lines included)."""
    return classify_vector_lines(lines).filter(F.col("status") == VALID)


def parse_term_vectors(lines: DataFrame, with_weight: bool = False) -> DataFrame:
    """``DOC_ID TERM:WEIGHT ...`` lines to one ``(doc_id, term_id)`` row per token.

    A document whose line appears twice gives its rows twice; weights are
    dropped unless ``with_weight`` (then ``weight`` is the double after the
    first colon, 0.0 when missing or unreadable).
    """
    v = valid_vector_lines(lines).select("doc_id", F.explode("tokens").alias("tok"))
    cols = [F.col("doc_id"), first_colon_part("tok").alias("term_id")]
    if with_weight:
        cols.append(token_weight("tok").alias("weight"))
    return v.select(*cols)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines without file names or numbers, which the parsers do not need: one scan, no shuffle."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_category_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Parse assignment text files at ``path`` (file or glob)."""
    return parse_topic_assignments(_lines(spark, path))


def read_term_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Parse term-vector text files at ``path`` (file or glob such as ``*.dat``)."""
    return parse_term_vectors(_lines(spark, path))


def read_stem_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Parse the stem dictionary text file at ``path``."""
    return parse_stem_dictionary(_lines(spark, path))

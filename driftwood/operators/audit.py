"""Data-quality audits: duplicates, completeness, unreadable values, rejected lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.values import AIS_NOT_AVAILABLE, decimal_value, is_decimal_text, parse_event_time
from driftwood.operators.common import dealt_evenly
from driftwood.sources.corpus_lines import (
    BLANK,
    VALID,
    classify_topic_lines,
    classify_vector_lines,
)


def duplicate_audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(n_rows, n_distinct)`` over ``cols`` (all columns by default); NULL equals NULL."""
    cols = list(cols or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count("*").alias("_n"))
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"), F.count("*").alias("n_distinct"))
    )


def position_log_duplicate_audit(ais: DataFrame) -> DataFrame:
    """Two rows: distinct rows over all nine columns, and distinct (mmsi, station)."""
    a = duplicate_audit(dealt_evenly(ais, *ais.columns)).select(F.lit("all_columns").alias("scope"), "n_rows", "n_distinct")
    b = duplicate_audit(ais, ["mmsi", "station"]).select(F.lit("mmsi_station").alias("scope"), "n_rows", "n_distinct")
    return a.unionByName(b)


def null_audit(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """``(column_set, n_rows, n_complete)`` for each set, in one pass over ``df``."""
    seen: dict[str, list[str]] = {}
    for s in column_sets:
        seen.setdefault(",".join(s), list(s))
    aggs = [F.count("*").alias("n_rows")]
    names = list(seen)
    for i, name in enumerate(names):
        cond = F.lit(True)
        for c in seen[name]:
            cond = cond & F.col(c).isNotNull()
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_set"), F.col(f"c{i}").alias("n_complete")) for i, n in enumerate(names)])
    )
    return wide.select("n_rows", rows.alias("r")).select("r.column_set", "n_rows", "r.n_complete")


POSITION_NULL_SETS = (
    ("mmsi",),
    ("station",),
    ("mmsi", "status"),
    ("mmsi", "station", "timestamp"),
    ("longitude", "latitude"),
)


def position_log_null_audit(ais: DataFrame) -> DataFrame:
    """Completeness of the checked column sets and of each column alone."""
    sets = list(POSITION_NULL_SETS) + [(c,) for c in ais.columns]
    return null_audit(ais, sets)


def _readability(col: str):
    """(bad, unavailable) conditions for a non-NULL value of a log column."""
    c = F.col(col)
    if col == "timestamp":
        return parse_event_time(c).isNull(), F.lit(False)
    if col == "mmsi":
        return ~c.rlike(r"^[0-9]{9}$"), F.lit(False)
    if col == "station":
        return ~c.rlike(r"^[0-9]+$"), F.lit(False)
    if col == "status":
        v = F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))
        return ~F.coalesce(v.between(0, 15), F.lit(False)), F.lit(False)
    marker = AIS_NOT_AVAILABLE[col]
    return ~is_decimal_text(c), F.coalesce(decimal_value(c) == F.lit(marker), F.lit(False))


def position_value_audit(ais: DataFrame) -> DataFrame:
    """Per column: NULL, unreadable, not-available marker and usable value counts."""
    aggs = []
    for col in ais.columns:
        bad, na = _readability(col)
        nn = F.col(col).isNotNull()
        aggs += [
            F.count_if(~nn).alias(f"{col}__null"),
            F.count_if(nn & bad).alias(f"{col}__bad"),
            F.count_if(nn & ~bad & na).alias(f"{col}__na"),
            F.count_if(nn & ~bad & ~na).alias(f"{col}__ok"),
        ]
    wide = ais.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("n_null"),
                    F.col(f"{c}__bad").alias("n_bad"),
                    F.col(f"{c}__na").alias("n_unavailable"),
                    F.col(f"{c}__ok").alias("n_ok"),
                )
                for c in ais.columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def corpus_line_rejects(topic_lines: DataFrame, vector_lines: DataFrame, stem_lines: DataFrame) -> DataFrame:
    """Every malformed corpus line with ``source``, position, text and ``reason``."""
    out = None
    for source, lines, classify in (
        ("topic_lines", topic_lines, classify_topic_lines),
        ("vector_lines", vector_lines, classify_vector_lines),
        ("stem_lines", stem_lines, classify_topic_lines),
    ):
        part = (
            classify(lines)
            .filter(~F.col("status").isin(BLANK, VALID))
            .select(F.lit(source).alias("source"), "file_name", "line_no", "line", F.col("status").alias("reason"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def qrels_relevance_audit(topic_lines: DataFrame) -> DataFrame:
    """Assignment lines per third-field text (NULL when a line has two fields)."""
    return (
        classify_topic_lines(topic_lines)
        .filter(F.col("status") == VALID)
        .groupBy(F.get(F.col("fields"), 2).alias("relevance"))
        .agg(F.count("*").alias("n_rows"))
    )


def vector_file_stats(vector_lines: DataFrame) -> DataFrame:
    """Per vector file: lines, blank, rejected, documents, tokens, widest line."""
    v = classify_vector_lines(vector_lines)
    valid = F.col("status") == VALID
    ntok = F.size("tokens")
    return v.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == BLANK).alias("n_blank"),
        F.count_if(~F.col("status").isin(BLANK, VALID)).alias("n_rejected"),
        F.count_distinct(F.when(valid, F.col("doc_id"))).alias("n_docs"),
        F.coalesce(F.sum(F.when(valid, ntok)), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.max(F.when(valid, ntok)), F.lit(0)).cast("bigint").alias("max_tokens"),
        F.max(F.length("line")).cast("bigint").alias("max_chars"),
    )

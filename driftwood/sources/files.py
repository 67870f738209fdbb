"""Text and CSV files: a line reader that numbers lines, and report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into ``(file_name, line_no, line)``.

    Files are split into blocks and read in parallel.  Line numbers are exact
    and 1-based per file without funnelling a file through one task: rows of a
    block keep their read order in ``monotonically_increasing_id``, and a small
    per-block table yields each block's first line number by a running sum
    over blocks ordered by byte offset.  It has one row per file block and is
    joined back, which shuffles the lines only where Spark finds it too large
    to broadcast.  Files are scanned twice; the parsers that need no line
    numbers read them directly instead.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_rid").alias("_first_rid"), F.count("*").alias("_n")
    )
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(blocks, ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_rid") - F.col("_first_rid") + 1).alias("line_no"),
        "line",
    )


def write_text_report(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text part files into a new folder.

    Fails, leaving the folder untouched, when ``path`` already exists.
    """
    lines.write.mode("errorifexists").text(path)


def write_csv_overwrite(df: DataFrame, path: str) -> None:
    """Write headerless CSV part files, replacing whatever ``path`` held; no value is trimmed."""
    df.write.mode("overwrite").csv(
        path, header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )

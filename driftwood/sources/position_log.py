"""Reader for the decoded AIS position log in comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine fields of a position report, in the order the analytics expect.
POSITION_COLUMNS = (
    "timestamp",
    "station",
    "mmsi",
    "longitude",
    "latitude",
    "speedoverground",
    "courseoverground",
    "heading",
    "status",
)


def read_position_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files that each list the nine columns in an order of their own.

    Every file's values go to the columns that its own first row names;
    columns beyond the nine are not supported.  Nothing is trimmed, cast or
    checked, and empty fields read as NULL.  All files are read together, by
    position, and joined to their headers: one row per file, found by a scan
    for rows that name all columns.  A file without such a first row fails the read.
    """
    places = [f"field_{i}" for i in range(len(POSITION_COLUMNS))]

    def fields(header: bool) -> DataFrame:
        options = {"header": header, "escape": '"', "multiLine": multi_line, "enforceSchema": True}
        rows = spark.read.schema(", ".join(f"{p} string" for p in places)).options(**options).csv(path)
        return rows.select(F.array(*places).alias("fields"), F.col("_metadata.file_path").alias("file"))

    lines = fields(False).withColumn("line", F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()))
    named = lines.filter(F.get("fields", F.lit(0)).isin(*POSITION_COLUMNS))
    named = named.filter(F.array_sort("fields") == F.array(*map(F.lit, sorted(POSITION_COLUMNS))))
    headers = named.groupBy("file").agg(F.min_by("fields", "line").alias("names"))
    # A shuffle by file would put each file into one task.
    rows = fields(True).join(F.broadcast(headers), "file", "left")
    names = F.coalesce("names", F.raise_error(F.concat(F.lit("no header with all columns in "), F.col("file"))).cast("array<string>"))
    value = lambda name: F.nullif(F.get("fields", F.array_position(names, F.lit(name)).cast("int") - 1), F.lit(""))
    return rows.select(*(value(c).alias(c) for c in POSITION_COLUMNS))


def read_position_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header into the nine position columns, all nullable text.

    Columns bind by header name, in whatever order the files list them;
    nothing is trimmed, cast or checked and empty fields read as NULL.  Quotes
    follow RFC 4180 (``""`` inside a quoted field).  All files read together
    must share one column order: every file's header is checked against the
    first, and a file that lists the columns differently fails the read
    rather than being bound by position.  ``multi_line`` is needed only when
    quoted values hold line breaks; it makes each file one split.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    missing = [c for c in POSITION_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"position log at {path} lacks columns {missing}")
    return raw.select(*POSITION_COLUMNS)

"""Small builders for hand-made inputs."""

from driftwood.sources.position_log import POSITION_COLUMNS


def line_table(spark, lines, file_name="f"):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def log_table(spark, csv_rows):
    rows = []
    for r in csv_rows:
        vals = [v if v != "" else None for v in r.split(",")]
        rows.append(tuple(vals))
    schema = ", ".join(f"{c} string" for c in POSITION_COLUMNS)
    return spark.createDataFrame(rows, schema)

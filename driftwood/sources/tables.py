"""Loading the Parquet tables the analytics run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (only ``columns`` if given)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df if columns is None else df.select(*columns)

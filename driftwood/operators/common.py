"""Skew-safe building blocks shared by the operators.

Each helper avoids putting a whole key, or a whole table, into one task:

* :func:`top_n_per_group` ranks in two stages, first inside spread-out
  sub-groups and then over at most ``n * buckets`` survivors per group;
* :func:`global_row_number` numbers rows 1..n in a global order from a range
  partitioned sort and a per-partition offset table (one row per partition);
* :func:`with_previous` attaches the preceding row of the same key in time
  order by working inside (key, time bucket) slices and stitching the slice
  borders through a one-row-per-slice summary, so a vessel sending a third of
  all reports is still spread over many tasks;
* :func:`dealt_evenly` bounds the rows of one task, for steps that hold a
  partition in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.storage import checkpoint_root


#: Rows that one task holds in memory at most, where a step has to hold them.
ROWS_PER_TASK = 500_000


def dealt_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in partitions of about ``ROWS_PER_TASK`` rows, by ``keys`` if given; unchanged if it has no more than that.

    A file's compressed blocks can unfold to any size in a scan task.  The rows are
    counted first, so ``df`` should be a stored table or cheap to compute.
    """
    parts = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(parts, *keys) if parts > 1 else df


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    spread: Sequence[str] | None = None,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n per ``keys`` by ``order`` (a total order), with a ``rank_col``."""
    keys = list(keys)
    if spread:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
        df = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: Sequence[Column], col: str = "rank") -> DataFrame:
    """Adds ``col`` = 1..n following ``order`` (which must be total) across the table.

    The sorted table is checkpointed so both uses see identical partitions.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    ordered = ordered.checkpoint(eager=True)
    parts = ordered.groupBy("_pid").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        ordered.join(F.broadcast(parts), "_pid")
        .withColumn(col, (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_rid", "_first", "_n", "_before")
    )


def time_bucket(time: Column | str, bucket_seconds: int = 3600) -> Column:
    """The slice of time that :func:`with_previous` puts a row into."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    payload: Sequence[str],
    bucket_seconds: int = 3600,
    prefix: str = "prev_",
    order: Sequence[str] | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Adds ``prefix + c`` for ``time_col`` and each ``payload`` column: the values of
    the previous row of the same ``key`` in ``order`` (default: ``time_col``),
    NULL for the first.

    ``order`` must start with ``time_col`` and be unique within a key.  Work is split by (key, time bucket):
    a window inside each bucket gives every row but the bucket's first its
    predecessor, and the first row takes the last row of the nearest earlier
    non-empty bucket from a one-row-per-bucket summary (built with partial
    aggregation) that is joined back on (key, bucket).  With ``keep_bucket``
    the ``_bucket`` column stays, so a caller can run further windows on the
    same (key, bucket) partitioning without another shuffle.

    Rows without a key or time are left out.  Both the window and the summary
    read the same shuffled rows, so ``df`` is computed once: they need the same
    columns and the same filter for that, hence the whole row in the summary.
    """
    cols = [time_col, *payload]
    order = list(order or [time_col])
    rows = df.withColumn("_bucket", time_bucket(time_col, bucket_seconds)).filter(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
    rows = rows.repartition(key, "_bucket")
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    x = rows.withColumn("_pos", F.row_number().over(w_in))
    for c in cols:
        x = x.withColumn(prefix + c, F.lag(c).over(w_in))

    last = rows.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*df.columns), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carry = last.withColumn("_carry", F.lag("_last").over(w_b)).select(key, "_bucket", "_carry")

    out = x.join(carry, [key, "_bucket"], "left")
    first = F.col("_pos") == 1
    for c in cols:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry." + c)).otherwise(F.col(prefix + c)))
    out = out.drop("_pos", "_carry")
    return out if keep_bucket else out.drop("_bucket")

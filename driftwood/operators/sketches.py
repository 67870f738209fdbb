"""One-pass, bounded-memory summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the non-NULL rows, in one pass.

    Each partition keeps at most ``capacity`` counters (Misra-Gries), so its
    memory is bounded whatever the data; the per-partition summaries are
    added up.  Every estimate undercounts by at most ``N / (capacity + 1)``,
    so all values with share >= ``min_share`` are returned and none below
    ``min_share / 2`` when ``capacity >= 4 / min_share``.  Returns
    ``(col, est_reports)``.
    """

    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf["key"].dropna()
            total += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Decrement every counter by the (capacity+1)-th largest count.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(str), "count": counters.values.astype("int64")})
        # The row with a NULL key carries the partition's number of non-NULL values.
        yield pd.concat([out, pd.DataFrame({"key": [None], "count": [total]})], ignore_index=True)

    summaries = df.select(F.col(col).cast("string").alias("key")).mapInPandas(misra_gries, "key string, count long")
    merged = summaries.groupBy("key").agg(F.sum("count").alias("est"))
    total = merged.filter(F.col("key").isNull()).agg(F.sum("est"))
    cut = F.lit(0.75 * min_share) * total.scalar()
    return merged.filter(F.col("key").isNotNull() & (F.col("est") >= cut)).select(
        F.col("key").alias(col), F.col("est").cast("bigint").alias("est_reports")
    )

"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with a table of its own.  Two
codes that differ in few bits differ in very few bits of some segment, so a
query looks up all segment values within a radius that grows bit by bit.
After radius r in the first j segments and r - 1 in the rest, every code
within a distance of ``segments * r + j - 1`` has been met; a query stops once
its k-th verified distance is no greater.

Equal codes are searched and found once.  Codes and queries are dealt into
blocks of bounded size, and each block of queries meets each block of codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.storage import checkpoint_root

SEGMENT = 16
CODE_BLOCK, QUERY_BLOCK = 200_000, 2_000


def segments(codes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint16).reshape(len(codes), -1)


class SegmentTables:
    """One table per 16-bit segment over distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(c[o], np.arange((1 << SEGMENT) + 1)) for c, o in zip(codes.T, self.order.T)]

    def matches(self, queries: np.ndarray, segment: int, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) whose segment values differ by one of ``flips``."""
        values = queries[:, segment, None] ^ flips
        first = self.starts[segment][values].ravel()
        count = self.starts[segment][values.astype(np.int64) + 1].ravel() - first
        query = np.repeat(np.arange(len(queries)), count.reshape(values.shape).sum(axis=1))
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return query, self.order[np.repeat(first, count) + within, segment]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All codes no farther from a query than its k-th nearest: query, code and distance."""
        parts, bits = self.codes.shape[1], SEGMENT * self.codes.shape[1]
        k = min(k, len(self.codes))
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        active, done = np.arange(len(queries)), []
        for radius in range(SEGMENT + 1):
            flips = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), radius)], np.uint16)
            for segment in range(parts):
                if not len(active):
                    break
                query, code = self.matches(queries[active], segment, flips)
                distance = np.bitwise_count(queries[active[query]] ^ self.codes[code]).sum(axis=1, dtype=np.int64)
                pairs = np.unique(np.stack([*map(np.append, found, (active[query], distance, code))]), axis=1)
                query, distance, code = pairs  # in order of query, then distance
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                farthest = np.full(len(queries), bits + 1)
                farthest[query[rank == k - 1]] = distance[rank == k - 1]
                keep = distance <= farthest[query]
                covered = farthest <= parts * radius + segment
                if radius == SEGMENT and segment == parts - 1:
                    covered[:] = True
                over = covered[query]
                done.append(pairs[:, keep & over])
                found = tuple(pairs[:, keep & ~over])
                active = active[~covered[active]]
        query, distance, code = np.concatenate(done, axis=1) if done else np.zeros((3, 0), np.int64)
        return query, code, distance


def sign_codes(vectors: DataFrame, embedding: str, code: str = "code") -> DataFrame:
    """Add a binary code with one bit per dimension (1: above zero), filled up to whole segments.

    Null vectors get a null code; a null or NaN entry counts as not above zero.
    """

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        def one(vector) -> bytes | None:
            if vector is None:
                return None
            bits = np.asarray(vector, float) > 0
            return np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT))).tobytes()

        return pd.Series([one(v) for v in values], dtype=object)

    return vectors.withColumn(code, pack(embedding))


def nearest_codes(codes: DataFrame, queries: DataFrame, key: str, k: int = 10, code: str = "code") -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` in Hamming distance, exactly.

    Returns ``key`` of the query, ``rank`` (from 1), ``neighbour`` (the other
    row's key) and ``distance``.  Ties go to the smaller key; a row with the
    query's own key is no neighbour.  Codes are binary, of one length; rows
    with a null key or code take no part, repeated rows count once.
    """
    spark = codes.sparkSession
    checkpoint_root(spark)
    rows = codes.where(F.col(code).isNotNull() & F.col(key).isNotNull()).select(F.col(code).alias("code"), F.col(key).alias("neighbour")).distinct()
    # The k + 1 smallest keys of a code are all that can be among anyone's k nearest.
    first = F.row_number().over(Window.partitionBy("code").orderBy("neighbour"))
    rows = rows.withColumn("place", first).where(F.col("place") <= k + 1).drop("place").checkpoint()
    asked = queries.where(F.col(code).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("query"), F.col(code).alias("code")).distinct().checkpoint()
    known, sought = rows.select("code").distinct().checkpoint(), asked.select("code").distinct().checkpoint()
    code_blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((known, CODE_BLOCK), (sought, QUERY_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.expr(f"pmod(xxhash64(code), {blocks})"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(known):
            return pd.DataFrame({"code": [], "found": [], "distance": []})
        query, code, distance = SegmentTables(segments(known["code"])).search(segments(asked["code"]), k + 1)
        return pd.DataFrame({"code": asked["code"].to_numpy()[query], "found": known["code"].to_numpy()[code], "distance": distance})

    left = dealt(sought, "query_block", query_blocks, "code_block", code_blocks).groupBy("query_block", "code_block")
    right = dealt(known, "code_block", code_blocks, "query_block", query_blocks).groupBy("query_block", "code_block")
    near = left.cogroup(right).applyInPandas(search, "code binary, found binary, distance int")
    ranked = near.join(rows.withColumnRenamed("code", "found"), "found").select("code", "distance", "neighbour")
    order = Window.partitionBy("code").orderBy("distance", "neighbour")
    best = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = asked.join(best, "code").where(F.col("query") != F.col("neighbour"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias(key), "rank", "neighbour", "distance")

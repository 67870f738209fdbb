"""Quality rules for texts: fixed limits, then robust multivariate outliers.

Each text is measured as a whole.  Texts that break a fixed limit fail at
once.  The others are compared with texts of their own language and source by
a few transformed statistics: a minimum covariance determinant estimate finds
the centre and spread of the tightest share of the group, and texts too far
away in Mahalanobis distance are rejected.

The estimate covers all texts.  Each improving step is one aggregation: rows
are counted and summed per group and narrow range of distance, which gives
both the tightest share and its new mean and covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.hashing import SubstringHasher, mixed
from driftwood.storage import new_work_dir

#: Characters that mark up or pad a text rather than tell something.
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")
#: Share of a group that the estimate rests on.
TIGHTEST = 0.75
#: Groups of fewer texts are judged by the norm of their whole language, or of all texts.
LEAST_GROUP = 200
#: Added to each variance, so that a statistic without any spread has an inverse too.
RIDGE = 1e-4
#: Words of usual prose that each text is mixed with, so that short texts vary little more than long ones.
MIXED_IN = 100
#: Characters, capitals, ASCII marks and lines per word of that prose.
USUAL = {"word_chars": 5.0, "n_capitals": 0.08, "n_marks": 0.15, "n_lines": 0.025}
#: Ranges of squared distance per doubling.
FINENESS = 16


class Measures:
    """Counts over one whole text, in the order of ``COUNTS``."""

    def __init__(self):
        self.hasher = SubstringHasher()
        self.space = np.zeros(257, bool)
        self.space[[ord(c) for c in SPACES]] = True

    def __call__(self, text: str | None) -> tuple[int, ...]:
        text = text or ""
        data = np.frombuffer(text.encode(), np.uint8)
        edges = np.flatnonzero(np.diff(self.space[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        chars = len(text) - sum(map(text.count, SPACES))
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        capitals, letters = ((data >= 65) & (data <= 90)).sum(), ((data | 32) >= 97) & ((data | 32) <= 122)
        marks = ((data > 32) & (data < 127) & ~letters & ~((data >= 48) & (data <= 57))).sum()
        repeated = self.repeated(data, starts, ends)
        return len(starts), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, int(capitals), int(marks), len(lines)

    def repeated(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> int:
        """Words within three-word windows that the text has more than once."""
        if len(starts) < 4:
            return 0
        words = self.hasher.between(self.hasher.prefixes(data), starts, ends)
        windows = mixed(mixed(words[:-2]) * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:]
        _, which, seen = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.append(seen[which] > 1, [False, False])
        return int(np.count_nonzero(twice | np.roll(twice, 1) | np.roll(twice, 2)))


def chi_square(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def transformed() -> dict[str, Column]:
    """Logarithms of what a text has per word, which vary smoothly in prose of any kind."""
    words = F.col("n_words") + MIXED_IN
    return {f"log_{name}": F.log((F.col(name) + MIXED_IN * usual) / words) for name, usual in USUAL.items()}


def _solve(moments: DataFrame, names: list[str]) -> DataFrame:
    """Mean, inverse covariance and log determinant of each group from its sums."""
    pairs = list(combinations_with_replacement(range(len(names)), 2))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                mean = np.array(row.sums) / row.n
                spread = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, row.products):
                    spread[i, j] = spread[j, i] = value / row.n - mean[i] * mean[j]
                spread += RIDGE * np.eye(len(names))
                rows.append((row.team, mean.tolist(), np.linalg.inv(spread).ravel().tolist(), float(np.linalg.slogdet(spread)[1])))
            yield pd.DataFrame(rows, columns=["team", "mean", "inverse", "log_det"])

    return moments.mapInPandas(solve, "team string, mean array<double>, inverse array<double>, log_det double")


def robust_distances(rows: DataFrame, team: str, statistics: list[str], folder: str) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the robust centre of the row's ``team``.

    Distances are scaled so that a team's median is that of a chi-square
    distribution.  A team's steps end when its determinant falls no further;
    its best estimate stays.
    """
    spark, size = rows.sparkSession, len(statistics)
    pairs = list(combinations_with_replacement(statistics, 2))
    gaps = [F.col(name) - F.col("mean")[i] for i, name in enumerate(statistics)]
    squared = sum(gaps[i] * gaps[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))
    ring = F.floor(FINENESS * F.log2(F.greatest(F.col("distance"), F.lit(1e-6)))).cast("int")

    def far(fits: DataFrame) -> DataFrame:
        return rows.join(fits, team).withColumn("distance", squared).withColumn("ring", ring)

    def moments(df: DataFrame, *by: str) -> DataFrame:
        sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(statistics)]
        products = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
        return df.groupBy(F.col(team).alias("team"), *by).agg(F.count("*").alias("n"), *sums, *products)

    def gathered(df: DataFrame) -> DataFrame:
        columns = [F.array(*(F.sum(f"{p}{i}") for i in range(n))).alias(name) for p, n, name in (("s", size, "sums"), ("p", len(pairs), "products"))]
        return df.groupBy("team").agg(F.sum("n").alias("n"), *columns)

    def kept(fits: DataFrame, step: int) -> DataFrame:
        fits.withColumnRenamed("team", team).write.parquet(f"{folder}/fit-{step}")
        return spark.read.parquet(f"{folder}/fit-{step}")

    # Start from the middle of each statistic and the spread of its middle half.
    middle = rows.groupBy(F.col(team).alias("team")).agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(statistics)))
    start = [F.col(f"q{i}")[1] for i in range(size)]
    width = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + RIDGE for i in range(size)]
    diagonal = F.array(*(1 / width[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)))
    fits = kept(middle.select("team", F.array(*start).alias("mean"), diagonal.alias("inverse"), F.lit(1e9).alias("log_det"), F.lit(True).alias("falling")), 0)

    inwards = Window.partitionBy("team").orderBy("ring")
    step = 0
    while fits.where("falling").limit(1).count():
        step += 1
        rings = moments(far(fits.where("falling")), "ring").withColumn("inner", F.coalesce(F.sum("n").over(inwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        tight = rings.withColumn("all", F.sum("n").over(Window.partitionBy("team"))).where(F.col("inner") < TIGHTEST * F.col("all"))
        tried = _solve(gathered(tight), statistics).select("team", F.struct("mean", "inverse", "log_det").alias("new"))
        old = fits.select(F.col(team).alias("team"), F.struct("mean", "inverse", "log_det").alias("old")).join(tried, "team", "left")
        better = F.coalesce(F.col("new.log_det") < F.col("old.log_det") - 1e-3, F.lit(False))
        fits = kept(old.select("team", F.when(better, F.col("new")).otherwise(F.col("old")).alias("fit"), better.alias("falling")).select("team", "fit.*", "falling"), step)

    rings = far(fits).groupBy(team, "ring").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(team).orderBy("ring")) / F.sum("n").over(Window.partitionBy(team))
    median = rings.withColumn("upto", upto).where("upto >= 0.5").groupBy(team).agg(F.min("ring").alias("middle"))
    scale = F.pow(F.lit(2.0), (F.col("middle") + 0.5) / FINENESS)
    return far(fits).join(median, team).withColumn("distance", F.col("distance") / F.greatest(scale / chi_square(0.5, size), F.lit(1.0))).drop("mean", "inverse", "log_det", "falling", "ring", "middle")


def _teams(rows: DataFrame, by: list[str]) -> DataFrame:
    """Add ``team``, the values of ``by``, fewer of them where a group is small, and ``circles``, the names of all groups around a row."""
    rows = rows.withColumn("team", F.lit("")).withColumn("circles", F.array(F.lit("")))
    for level in range(1, len(by) + 1):
        name = F.concat_ws("\x01", *(F.coalesce(F.col(c).cast("string"), F.lit("\x02")) for c in by[:level]))
        rows = rows.withColumn("named", name)
        large = rows.groupBy("named").count().where(F.col("count") >= LEAST_GROUP).select("named", F.lit(True).alias("large"))
        rows = rows.join(large, "named", "left").withColumn("team", F.when(F.col("large"), F.col("named")).otherwise(F.col("team")))
        rows = rows.withColumn("circles", F.array_append("circles", F.col("named"))).drop("named", "large")
    return rows


def _members(rows: DataFrame, folder: str) -> DataFrame:
    """Every row once for each team around it, as ``circle``; ``own`` marks the team that judges it.

    A wide team's norm thus rests on all its texts, also on those that teams of their own judge.
    """
    rows.select("team").distinct().write.parquet(f"{folder}/teams")
    teams = rows.sparkSession.read.parquet(f"{folder}/teams").withColumnRenamed("team", "circle")
    around = rows.withColumn("circle", F.explode("circles")).drop("circles")
    return around.join(teams, "circle", "left_semi").withColumn("own", F.col("circle") == F.col("team")).drop("team")


def judge(docs: DataFrame, keys: list[str], by: list[str], share: float = 0.9999, text: str = "text") -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``keys``, the counts, ``base_failed`` (under 50 words, or more than
    half of them in repeated three-word windows), ``distance`` (null for those
    that failed) and ``kept``.  ``share`` of a normal group would be kept.
    Null and empty texts have no words and fail.  Null languages or sources
    form groups of their own; repeated rows are judged like others.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "quality-rules")

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        counts = Measures()
        return pd.DataFrame([counts(t) for t in texts], columns=COUNTS)

    names = [f"key_{i}" for i in range(len(keys))]
    groups = [f"by_{i}" for i in range(len(by))]
    columns = [F.col(c).alias(n) for c, n in zip([*keys, *by], names + groups)]
    measured = docs.select(*columns, measure(F.col(text)).alias("counts")).select(*names, *groups, "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured.withColumn("base_failed", failed).write.parquet(f"{folder}/counts")
    measured = spark.read.parquet(f"{folder}/counts")
    passed = _teams(measured.where(~F.col("base_failed")).withColumns(transformed()), groups)
    passed.write.parquet(f"{folder}/passed")
    _members(spark.read.parquet(f"{folder}/passed"), folder).write.parquet(f"{folder}/members")
    judged = robust_distances(spark.read.parquet(f"{folder}/members"), "circle", list(transformed()), folder).where("own")
    result = [*(F.col(n).alias(k) for n, k in zip(names, keys)), *COUNTS, "base_failed", "distance"]
    rest = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    limit = chi_square(share, len(transformed()))
    return judged.select(*result).unionByName(rest.select(*result)).withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))

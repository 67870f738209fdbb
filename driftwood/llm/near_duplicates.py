"""Near duplicates: all texts whose word n-grams have a Jaccard similarity of 0.8 or more.

Texts with the same n-grams form one *class* and are compared once.

1. Every class gets a MinHash signature, cut into bands.  Classes with a band
   in common are candidates.
2. Candidates are compared a few MinHash values at a time.  A pair is dropped
   as soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance.  What is left ties classes into clusters.
3. Inside clusters, every pair is verified on the whole n-gram sets.

Pairs are counted where they are found and never become rows.  A crowded band
or cluster is dealt out over many tasks in chunks, every chunk against every
other, so that none is dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.hashing import SubstringHasher, mixed, signed, text_names
from driftwood.operators.graph import bipartite_components
from driftwood.storage import new_work_dir

#: 24 bands of 4 values miss a pair of similarity 0.8 with a probability of 3 in a million.
BANDS, BAND_ROWS = 24, 4
VALUES = BANDS * BAND_ROWS
#: MinHash values compared before the next look at the posterior.
STEP = 16
TOLERANCE = 1e-6
#: Most members of a band or cluster that one task compares with each other or with as many others.
CHUNK = 2_000


class Signatures:
    """n-gram sets of texts and their MinHash signatures."""

    def __init__(self, words: int):
        self.words, self.hasher = words, SubstringHasher()
        self.factors = np.random.default_rng(11).integers(0, 1 << 63, (VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def grams(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, a text without words has none."""
        data = np.frombuffer(" ".join((text or "").lower().split()).encode(), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint64)
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
        more = min(self.words, len(starts)) - 1
        sums = self.hasher.prefixes(data)
        return np.unique(self.hasher.between(sums, starts[: len(starts) - more], ends[more:]))

    def minima(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 4096):
            np.minimum(least, (grams[None, at : at + 4096] * self.factors).min(axis=1), out=least)
        return mixed(least)


def fewest_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the fewest matches that leave a pair in the race.

    With a uniform prior, the probability that a pair with m matches of n has
    at least ``similarity`` is that of at most m successes in n + 1 trials.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        chances = np.cumsum([comb(n + 1, i) * similarity**i * (1 - similarity) ** (n + 1 - i) for i in range(n + 1)])
        least[n] = int(np.searchsorted(chances, tolerance))
    return least


def _by_group(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Sorted rows in blocks that never part a group; groups are bounded."""
    left: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if left is None else pd.concat([left, batch], ignore_index=True)
        if len(batch):
            start = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
            left = batch.iloc[start:]
            if start:
                yield batch.iloc[:start]
    if left is not None and len(left):
        yield left


def _neighbours(group: np.ndarray, chunk: np.ndarray, across: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in the same group, one distance at a time; between chunks only where ``across``."""
    for distance in range(1, len(group)):
        first = np.flatnonzero(group[distance:] == group[:-distance])
        if not len(first):
            break
        second = first + distance
        wanted = ~across[first] | (chunk[first] != chunk[second])
        yield first[wanted], second[wanted]


def _clusters(size: int, first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """The smallest row each row is linked to, over any number of links."""
    label, a, b = np.arange(size), np.concatenate(first), np.concatenate(second)
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        np.minimum.at(label, label[a], least)
        label = label[label]
    return label


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """Members of groups of two or more, copied so that any two of a group meet in one ``task``.

    Adds ``task``, ``chunk`` and ``across`` (only pairs of different chunks are due there).
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK)
    placed = members.join(sizes, group).withColumn("chunks", chunks).withColumn("chunk", F.expr("pmod(xxhash64(class), chunks)"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    task = F.xxhash64(group, F.least("chunk", "other"), F.greatest("chunk", "other"))
    return met.select("*", task.alias("task"), (F.col("chunk") != F.col("other")).alias("across")).drop("other", "chunks", "size")


def _compare(dealt: DataFrame, least: dict[int, int]) -> DataFrame:
    """Ties between classes whose MinHash values pass: rows of ``class`` and ``cluster``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_group(batches, "task"):
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), VALUES)
            task, names = rows["task"].to_numpy(), rows["class"].to_numpy()
            first, second = [], []
            for a, b in _neighbours(task, rows["chunk"].to_numpy(), rows["across"].to_numpy()):
                matches = np.zeros(len(a), np.int64)
                for seen, fewest in least.items():
                    matches += (sketch[a, seen - STEP : seen] == sketch[b, seen - STEP : seen]).sum(axis=1)
                    left = matches >= fewest
                    a, b, matches = a[left], b[left], matches[left]
                first.append(a)
                second.append(b)
            if first:
                label = _clusters(len(rows), first, second)
                tied = np.unique(np.concatenate([*first, *second]))
                yield pd.DataFrame({"class": names[tied], "cluster": names[label[tied]]})

    columns = dealt.select("task", "class", "chunk", "across", "sketch")
    return columns.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "class long, cluster long")


def _verify(dealt: DataFrame, similarity: float) -> DataFrame:
    """Exact links between classes: ``class``, ``links`` (documents linked to it here) and ``cluster``."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _by_group(batches, "task"):
            for _, rows in block.drop_duplicates(["task", "class"]).groupby("task", sort=False):
                sets = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
                sizes, names = np.array([len(s) for s in sets]), rows["class"].to_numpy()
                grams, number, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                shared = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[number]
                bits = np.zeros((len(sets), ((seen > 1).sum() + 63) // 64 * 64), bool)
                owner = np.repeat(np.arange(len(sets)), sizes)
                bits[owner[shared >= 0], shared[shared >= 0]] = True
                words = np.packbits(bits, axis=1).view(np.uint64)
                links, docs = np.zeros(len(sets), np.int64), rows["docs"].to_numpy()
                first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                same = np.zeros(len(sets), np.int64)
                for a, b in _neighbours(same, rows["chunk"].to_numpy(), rows["across"].to_numpy()):
                    common = np.bitwise_count(words[a] & words[b]).sum(axis=1, dtype=np.int64)
                    near = common >= similarity * (sizes[a] + sizes[b] - common) - 1e-9
                    a, b = a[near], b[near]
                    links[a] += docs[b]
                    links[b] += docs[a]
                    first.append(a)
                    second.append(b)
                found = links > 0
                label = _clusters(len(sets), first, second)
                yield pd.DataFrame({"class": names[found], "links": links[found], "cluster": names[label[found]]})

    columns = dealt.select("task", "class", "chunk", "across", "docs", "grams")
    return columns.repartition("task").sortWithinPartitions("task").mapInPandas(verify, "class long, links long, cluster long")


def near_duplicates(docs: DataFrame, key: str, similarity: float = 0.8, words: int = 5, text: str = "text") -> DataFrame:
    """Group and number of near duplicates of every row.

    Returns ``key`` plus ``class_id`` (smallest key among all texts linked to
    it over any number of links), ``copy_id`` (smallest key among texts with
    the same word n-grams) and ``n_links`` (other rows of at least
    ``similarity``, copies included).  Words are split at white space and
    compared in lower case.  Null texts, empty ones and those of white space
    are copies of each other.  Repeated rows count as copies.  A null key is a
    key like others, but names a class only if the class has no other.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures = Signatures(words)
        for batch in batches:
            rows = []
            for value in batch.pop("text"):
                grams = signatures.grams(value)
                minima = signatures.minima(grams)
                bands = [signed(xxhash.xxh3_64_intdigest(minima[i : i + BAND_ROWS].tobytes(), i)) for i in range(0, VALUES, BAND_ROWS)]
                whole = xxhash.xxh3_128_intdigest(grams.tobytes())
                rows.append((signed(whole >> 64), signed(whole & (1 << 64) - 1), bands, minima.astype(np.uint8).tobytes()))
            yield pd.concat([batch, pd.DataFrame(rows, columns=["set_a", "set_b", "bands", "sketch"])], axis=1)

    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), *text_names(whole), whole.alias("text"))
    fields = [f"key {docs.schema[key].dataType.simpleString()}", "text_a long", "text_b long"]
    fields += ["set_a long", "set_b long", "bands array<long>", "sketch binary"]
    signed_rows = kept(texts.mapInPandas(sign, ", ".join(fields)), "signatures")

    one = [F.first(c).alias(c) for c in ("text_a", "text_b", "bands", "sketch")]
    classes = signed_rows.groupBy("set_a", "set_b").agg(F.min("key").alias("copy_id"), F.count("*").alias("docs"), *one)
    classes = kept(classes.withColumn("class", F.monotonically_increasing_id()), "classes")

    banded = _dealt(classes.select("class", F.explode("bands").alias("band")), "band")
    ties = _compare(banded.join(classes.select("class", "sketch"), "class"), fewest_matches(similarity))
    clusters = bipartite_components(kept(ties, "ties"), "class", "cluster")
    tied = classes.select("class", "docs", "text_a", "text_b").join(clusters, "class")
    linked = _links(texts, tied, similarity, words)
    linked = kept(linked, "links")
    counts = linked.groupBy("class").agg(F.sum("links").alias("links"))
    groups = bipartite_components(linked, "class", "cluster").join(classes.select("class", "copy_id"), "class")
    names = groups.groupBy("component_id").agg(F.min("copy_id").alias("class_id"))
    groups = groups.drop("copy_id").join(names, "component_id").join(counts, "class")
    named = classes.select("class", "set_a", "set_b", "copy_id", "docs").join(groups, "class", "left")
    return signed_rows.select("key", "set_a", "set_b").join(named, ["set_a", "set_b"]).select(
        F.col("key").alias(key),
        F.coalesce("class_id", "copy_id").alias("class_id"),
        "copy_id",
        (F.coalesce("links", F.lit(0)) + F.col("docs") - 1).alias("n_links"),
    )


def _links(texts: DataFrame, tied: DataFrame, similarity: float, words: int) -> DataFrame:
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures, before = Signatures(words), None
        for batch in batches:
            last = batch["class"].shift(1)
            last.iloc[:1] = before
            before = batch["class"].iloc[-1] if len(batch) else before
            batch = batch[batch["class"] != last]  # copies of one text follow each other
            grams = [signatures.grams(t).tobytes() for t in batch.pop("text")]
            yield batch.assign(grams=grams)

    members = _dealt(tied.select("class", "component_id"), "component_id")
    found = texts.join(tied, ["text_a", "text_b"]).select("class", "docs", "text")
    sets = found.mapInPandas(gather, "class long, docs long, grams binary")
    return _verify(members.join(sets, "class"), similarity)

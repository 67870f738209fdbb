"""Removing long strings that occur more than once in a corpus, exactly, byte by byte.

Positions are ranked by the string that starts there, at growing lengths, and
leave the race once their string is unique or as long as asked for.  One rank
per byte would be many times the corpus, so neighbouring positions are ranked
together:

* A window of ``length`` bytes is filed under its *anchor*, the short string
  in it with the smallest hash.  Equal windows have equal anchors at equal
  places, and the windows of one anchor form a run.
* A run or block of windows has two ranks: that of its *core*, the bytes all
  its windows share, and that of its *whole*, the bytes they cover together.
  If another whole has the same rank, all its windows are repeated.  If no
  other core has the same rank, none of them is.  Otherwise the windows are
  ranked again in smaller blocks, whose cores are longer, down to single
  windows, where core and whole are the same.

Equal wholes send one of them on, so large groups of copies cost no more than
one copy.  Ranks are 64-bit digests; a match needs two of them to agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.blocks import slices
from driftwood.llm.hashing import SubstringHasher, signed, text_names
from driftwood.storage import new_work_dir

#: Windows ranked together after whole runs, then singly.
BLOCKS = (16, 1)
PLACE = "text_a long, text_b long, start int, last int, anchor int"
RANKED = PLACE + ", core long, whole long"
POSITION_BITS = np.uint64(31)


def _digest(data: bytes) -> int:
    return signed(xxhash.xxh3_64_intdigest(data))


class Anchors:
    """Finds the anchor of every window of ``length`` bytes; anchors are ``length // 7`` bytes long."""

    def __init__(self, length: int):
        self.length, self.gram = length, length // 7 + 1
        self.windows = length - self.gram + 1
        self.hasher = SubstringHasher()

    def runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, last window and anchor position of every run."""
        data, count = np.frombuffer(text, np.uint8), len(text) - self.length + 1
        sums = self.hasher.prefixes(data)
        best = self.hasher.between(sums, slice(None, -self.gram), slice(self.gram, None))
        best = best >> POSITION_BITS << POSITION_BITS | np.arange(len(best), dtype=np.uint64)
        width = 1
        while width < self.windows:  # smallest value within twice the width, up to all windows
            step = min(width, self.windows - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        anchors = (best[:count] & np.uint64((1 << 31) - 1)).astype(np.int64)
        ends = np.append(np.flatnonzero(np.diff(anchors)), count - 1)
        return np.append(0, ends[:-1] + 1), ends, anchors[ends]


def _rank_runs(texts: DataFrame, length: int, data_of: Callable[[str], bytes]) -> DataFrame:
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Anchors(length)
        for batch in slices(batches):
            rows = []
            for a, b, text in zip(batch["text_a"].tolist(), batch["text_b"].tolist(), batch["text"]):
                data = data_of(text)
                if len(data) < length:
                    continue
                for start, last, anchor in zip(*(x.tolist() for x in finder.runs(data))):
                    core, whole = data[anchor : anchor + finder.gram], data[start : last + length]
                    rows.append((a, b, start, last, anchor, _digest(core), _digest(whole)))
            yield pd.DataFrame(rows, columns=["text_a", "text_b", "start", "last", "anchor", "core", "whole"])

    return texts.mapInPandas(rank, RANKED)


def _cut_out(texts: DataFrame, runs: DataFrame, length: int, data_of: Callable[[str], bytes]) -> DataFrame:
    """The bytes of each of ``runs``, one row per run."""
    places = runs.groupBy("text_a", "text_b").agg(*(F.collect_list(c).alias(c) for c in ("start", "last", "anchor")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in slices(batches):
            rows = []
            for a, b, text, *places in batch.itertuples(index=False):
                if (a, b) == before:
                    continue  # a copy of the text before it
                before, data = (a, b), data_of(text)
                rows += [(a, b, s, e, m, data[s : e + length]) for s, e, m in zip(*(x.tolist() for x in places))]
            yield pd.DataFrame(rows, columns=["text_a", "text_b", "start", "last", "anchor", "data"])

    joined = join_split(texts, places, ["text_a", "text_b"])
    return joined.select("text_a", "text_b", "text", "start", "last", "anchor").mapInPandas(cut, PLACE + ", data binary")


def _rank_blocks(runs: DataFrame, length: int, size: int) -> DataFrame:
    """Ranks of blocks of up to ``size`` windows, aligned to the anchor so that equal windows share a block."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for a, b, first, last, anchor, run, data in batch.itertuples(index=False):
                for block in range((anchor - last) // size, (anchor - first) // size + 1):
                    near, far = block * size, block * size + size - 1  # distances from window start to anchor
                    start, end = max(first, anchor - far), min(last, anchor - near)
                    core = data[anchor - near - run : anchor - far - run + length]
                    rows.append((a, b, start, end, anchor, run, _digest(core), _digest(data[start - run : end - run + length])))
            yield pd.DataFrame(rows, columns=["text_a", "text_b", "start", "last", "anchor", "run", "core", "whole"])

    columns = runs.select("text_a", "text_b", "start", "last", "anchor", "run", "data")
    return columns.mapInPandas(rank, PLACE + ", run int, core long, whole long")


def join_split(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on all ``keys`` as one value.

    The right side was grouped by the same keys.  A key of its own makes Spark
    shuffle it again, and only then may Spark split a hot key of the left side.
    """
    one = F.struct(*keys)
    return left.withColumn("_key", one).join(right.withColumn("_key", one).drop(*keys), "_key", how).drop("_key")


def _sift(ranked: DataFrame, row: Column, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that are repeated as a whole, and one row of each whole whose core others have too.

    ``row`` tells apart rows of different places.
    """
    wholes = ranked.withColumn("row", row).groupBy("core", "whole").agg(
        F.min("row").alias("low"), F.max("row").alias("high"), *(F.first(c).alias(c) for c in keep)
    )
    repeated = join_split(ranked, wholes.where("low != high").select("core", "whole"), ["core", "whole"], "left_semi")
    shared = wholes.groupBy("core").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high")
    return repeated, wholes.join(shared.select("core"), "core", "left_semi").select(*keep)


def repeated_spans(texts: DataFrame, length: int, data_of: Callable[[str], bytes] = str.encode) -> DataFrame:
    """Spans of bytes covered by repeated strings of ``length`` bytes, per text.

    ``texts`` has ``text_a`` and ``text_b`` (two digests that name a text) and
    ``text``.  Returns these names with lists ``starts`` and ``ends``, whose
    spans may overlap.  ``data_of`` gives the bytes to search in a text; it is
    called where the text is searched, so a task needs one Python worker.
    """
    spark = texts.sparkSession
    work = new_work_dir(spark, "repeated-text")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    place = ["text_a", "text_b", "start", "last", "anchor"]
    ranked = kept(_rank_runs(texts, length, data_of), "runs")
    found, unsettled = _sift(ranked, F.monotonically_increasing_id(), place)
    spans = [found]
    runs = kept(_cut_out(texts, unsettled, length, data_of), "bytes")
    blocks = runs.withColumn("run", F.col("start"))
    for size in BLOCKS:
        ranked = kept(_rank_blocks(blocks, length, size), f"blocks-{size}")
        found, unsettled = _sift(ranked, F.xxhash64("text_a", "text_b", "start"), [*place, "run"])
        spans.append(found)
        blocks = unsettled.join(runs.select("text_a", "text_b", F.col("start").alias("run"), "data"), ["text_a", "text_b", "run"])
    every = spans[0].select("text_a", "text_b", "start", "last")
    for more in spans[1:]:
        every = every.unionByName(more.select("text_a", "text_b", "start", "last"))
    once = every.groupBy("text_a", "text_b", "start").agg((F.max("last") + length).alias("end"))
    return once.groupBy("text_a", "text_b").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def left_over(data: bytes, first: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bytes outside all spans, and the spans joined where they touch or overlap."""
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    gap = np.flatnonzero(first[1:] > last[:-1])
    first, last = first[np.append(0, gap + 1)], last[np.append(gap, len(last) - 1)]
    parts = zip([0, *last.tolist()], [*first.tolist(), len(data)])
    return b"".join(data[a:b] for a, b in parts), first, last


def remove_repeated(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Add what is left of every text without strings of ``length`` bytes that also start elsewhere.

    Texts are UTF-8 bytes; strings never cross documents, but may overlap and
    may repeat within one.  All occurrences go, judged on the input.  Adds
    ``kept`` (binary: a cut may split a character), ``removed_starts`` and
    ``removed_ends`` (maximal spans), replacing columns of these names.  A
    null text counts as empty, a text under ``length`` bytes stays whole, and
    of repeated rows all are kept as rows.
    """
    docs = docs.drop("kept", "removed_starts", "removed_ends")
    whole = F.coalesce(F.col(text), F.lit(""))
    names = text_names(whole)
    spans = repeated_spans(docs.select(*names, whole.alias("text")), length)

    @F.pandas_udf("kept binary, starts array<int>, ends array<int>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for value, first, last in zip(texts, starts, ends):
            data = (value or "").encode()
            if first is None:
                rows.append((data, [], []))
                continue
            rows.append(left_over(data, first, last))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    rest = join_split(docs.select(F.struct("*").alias("row"), *names), spans, ["text_a", "text_b"], "left")
    done = rest.select("row", cut(F.col("row")[text], "starts", "ends").alias("cut"))
    return done.select(
        "row.*",
        F.col("cut.kept").alias("kept"),
        F.col("cut.starts").alias("removed_starts"),
        F.col("cut.ends").alias("removed_ends"),
    )

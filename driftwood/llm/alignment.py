"""Aligning two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both encode a space and the whole text.  Two tokens are linked where their
byte ranges overlap; places where tokens of both end together cut a text into
groups.  The corpus-wide counts behind the links come from an inverted index:

1. Documents are gathered in containers.  For each pair of ids, a container
   holds bitmaps of its documents: plane ``k`` marks those whose number of
   links has bit ``k`` set.  Their union, popcounted, gives the pair's number
   of documents; the planes' popcounts, doubled from plane to plane, its links.
2. The containers' counts are added up per pair.
3. Each container's bitmaps return the pairs' scores to its documents.

A pair that stands in every document costs one row per container, and no row
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from driftwood.llm import bpe, piece_bpe
from driftwood.llm.blocks import BLOCK_ROWS, blocks
from driftwood.storage import new_work_dir

#: A container holds at most so many documents, and is closed at so many characters.
CONTAINER_DOCS = 1 << 16
CONTAINER_CHARS = 50_000_000
#: A pair's number: id of the first tokenizer, then this many bits for that of the second.
ID_BITS = 20

DOCUMENT = "container long, place int, n_a long, n_b long, n_groups long, n_links long, groups string"
POSTING = "pair long, n_docs long, pair_links long, planes array<binary>"


def pack_bitmap(places: np.ndarray) -> bytes:
    """Ascending document places as a list of 16-bit numbers, or as plain bits where that is shorter."""
    if len(places) and 16 * len(places) > places[-1]:
        bits = np.zeros(places[-1] + 1, np.uint8)
        bits[places] = 1
        return b"\1" + np.packbits(bits).tobytes()
    return b"\0" + places.astype("<u2").tobytes()


def unpack_bitmap(packed: bytes) -> np.ndarray:
    """Places that :func:`pack_bitmap` packed."""
    if packed[0]:
        return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))
    return np.frombuffer(packed, "<u2", offset=1)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of two series of tokens over the same bytes, by the tokens' ends.

    Between two neighbouring ends lies one stretch, covered by one token of
    each side, and each overlapping pair has one such stretch.  Returns both
    tokens' positions per link, and whether both end with it.
    """
    size = int(ends_a[-1]) + 1 if len(ends_a) else 0
    in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
    in_a[ends_a], in_b[ends_b] = True, True
    cuts = np.flatnonzero(in_a | in_b)
    in_a, in_b = in_a[cuts], in_b[cuts]
    return np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, in_a & in_b


class Aligner:
    """Aligns blocks of texts and gathers their pairs in a container."""

    def __init__(self, coder_a: bpe.LibraryCoder, coder_b: piece_bpe.PieceCoder):
        self.a, self.b = coder_a, coder_b
        self.sizes_b = np.array(list(map(len, coder_b.labels)))
        self.names_a = [f"{i}{end}" for i in range(len(coder_a.labels)) for end in ",|"]
        self.names_b = [f"{i}{end}" for i in range(coder_b.size) for end in ",;"]
        self.clear()

    def clear(self) -> None:
        self.docs = self.chars = 0
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def full(self) -> bool:
        return self.docs > CONTAINER_DOCS - BLOCK_ROWS or self.chars >= CONTAINER_CHARS

    def add(self, texts: list[str]) -> pd.DataFrame:
        """Figures and groups of each text; its pairs are kept for :meth:`postings`."""
        ids_a = [self.a.encode(" " + t, special=False) if t else np.zeros(0, np.uint32) for t in texts]
        ids_b = self.b.encode(texts)
        for i, text in enumerate(texts):
            spelled = b"".join(map(self.a.labels.__getitem__, ids_a[i].tolist())), self.b.spell(ids_b[i])
            if text and spelled != 2 * ((" " + text).encode(),):
                ids_a[i], ids_b[i] = ids_a[i][:0], ids_b[i][:0]
        n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
        flat_a, flat_b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
        at_a, at_b, closes = overlaps(np.cumsum(self.a.sizes[flat_a]), np.cumsum(self.sizes_b[flat_b]))
        doc = np.repeat(np.arange(len(texts)), n_a)[at_a]
        entries, counts = np.unique((flat_a[at_a] << ID_BITS | flat_b[at_b]) << 16 | doc, return_counts=True)
        self.found.append((entries >> 16, (entries & 0xFFFF) + self.docs, counts))
        out = pd.DataFrame({"place": np.arange(self.docs, self.docs + len(texts)), "n_a": n_a, "n_b": n_b})
        out["n_groups"] = np.bincount(doc[closes], minlength=len(texts))
        out["n_links"] = np.bincount(doc, minlength=len(texts))
        out["groups"] = self._groups(flat_a, flat_b, at_a[closes], at_b[closes], n_a + n_b)
        self.docs += len(texts)
        self.chars += sum(map(len, texts))
        return out

    def _groups(self, flat_a, flat_b, last_a, last_b, sizes) -> list[str]:
        """Groups as text: ids of a side joined by commas, sides by ``|``, groups by ``;``."""
        ends_a, ends_b = np.zeros(len(flat_a), int), np.zeros(len(flat_b), int)
        ends_a[last_a], ends_b[last_b] = 1, 1
        # A token stands behind the other side's tokens of all earlier groups (b: of its own group too).
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        place_a = np.arange(len(flat_a)) + np.append(0, last_b + 1)[group_a]
        place_b = np.arange(len(flat_b)) + (last_a + 1)[group_b]
        names = np.empty(len(flat_a) + len(flat_b), object)
        names[place_a] = list(map(self.names_a.__getitem__, (2 * flat_a + ends_a).tolist()))
        names[place_b] = list(map(self.names_b.__getitem__, (2 * flat_b + ends_b).tolist()))
        names, stops = names.tolist(), np.cumsum(sizes).tolist()
        return ["".join(names[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]

    def postings(self) -> pd.DataFrame:
        """Bitmaps and popcounts of every pair in the container, which then starts afresh."""
        pair, place, count = map(np.concatenate, zip(*self.found)) if self.found else 3 * [np.zeros(0, np.int64)]
        self.clear()
        order = np.lexsort((place, pair))
        pair, place, count = pair[order], place[order], count[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        planes: list[list[bytes]] = [[] for _ in starts]
        links = np.zeros(len(starts), np.int64)
        row = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pair)))
        for plane in range(int(count.max(initial=0)).bit_length()):
            marked = np.flatnonzero(count >> plane & 1)
            size = np.bincount(row[marked], minlength=len(starts))
            links += size << plane
            ends = np.cumsum(size)
            # Planes without a document are left out behind a pair's last one.
            for i in np.flatnonzero(size).tolist():
                planes[i] += (plane - len(planes[i])) * [b"\0"]
                planes[i].append(pack_bitmap(place[marked[ends[i] - size[i] : ends[i]]]))
        size = np.bincount(row, minlength=len(starts))
        return pd.DataFrame({"pair": pair[starts], "n_docs": size, "pair_links": links, "planes": pd.Series(planes, dtype=object)})


def index_documents(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    keys: list[str],
    text: str = "text",
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> tuple[DataFrame, DataFrame]:
    """Align every whole text and index its pairs of ids; both tables are written to the shared folder.

    The first table has one row per document: ``keys``, ``container`` and
    ``place``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` and ``groups`` (``a1,a2|b1;a3|b2,b3``), or what ``keep`` makes
    of it.  The second has one row per pair and container.  A null or empty
    text, or one that either tokenizer does not spell exactly, has no tokens.
    Special tokens' strings are plain text; other columns are not read.
    """
    spark = docs.sparkSession
    load_a = bpe.load_tokenizer(spark, byte_tokenizer, bpe.library_coder)
    with open(piece_model, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    names = [f"key_{i}" for i in range(len(keys))]
    # Pandas would round long integers beside a null, so they travel as text.
    kinds = [docs.schema[k].dataType for k in keys]
    sent = [F.col(k).cast("string" if kind == LongType() else kind) for k, kind in zip(keys, kinds)]
    rows = docs.select(*(c.alias(n) for c, n in zip(sent, names)), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType(rows.drop("text").schema.fields)
    for field in spark.createDataFrame([], f"{DOCUMENT}, {POSTING}").schema:
        schema.add(field)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(load_a(), piece_bpe.coder(model.value))
        container = TaskContext.get().partitionId() << 32

        def complete(part: pd.DataFrame) -> pd.DataFrame:
            missing = dict.fromkeys([c for c in schema.names if c not in part and c != "container"])
            return part.assign(container=container, **missing)[schema.names]

        for batch in batches:
            done = 0
            for block in blocks(batch["text"]):
                own = batch[names].iloc[done : done + len(block)].reset_index(drop=True)
                yield complete(pd.concat([own, aligner.add(block)], axis=1))
                done += len(block)
                if aligner.full():
                    yield complete(aligner.postings())
                    container += 1
        yield complete(aligner.postings())

    folder = new_work_dir(spark, "alignment")
    made = rows.mapInPandas(align, schema).withColumn("groups", keep(F.col("groups")))
    made = made.withColumn("kind", F.when(F.col("pair").isNull(), "document").otherwise("pair"))
    made.write.partitionBy("kind").parquet(folder)
    index = spark.read.schema(made.schema).parquet(folder)
    figures = [F.col(c) for c in ("container", "place", "n_a", "n_b", "n_groups", "n_links", "groups")]
    return (
        index.where("kind = 'document'").select(*(F.col(n).cast(kind).alias(k) for n, k, kind in zip(names, keys, kinds)), *figures),
        index.where("kind = 'pair'").select("container", "pair", "n_docs", "pair_links", "planes"),
    )


def pair_counts(postings: DataFrame) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``n_docs``, ``n_links``, and ``best``: no pair of this ``b_id`` has more links."""
    pairs = postings.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("pair_links").alias("n_links"))
    pairs = pairs.withColumn("a_id", F.shiftright("pair", ID_BITS)).withColumn("b_id", F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    most = pairs.groupBy("b_id").agg(F.max("n_links").alias("most"))
    return pairs.join(most, "b_id").withColumn("best", F.col("n_links") == F.col("most")).drop("most")


def link_scores(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``n_best`` (links of a best pair) and ``count_sum`` (the pairs' corpus-wide links, summed over links)."""

    def returned(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        best, total = np.zeros(CONTAINER_DOCS, np.int64), np.zeros(CONTAINER_DOCS, np.int64)
        for planes, count, is_best in zip(group["planes"], group["n_links"].tolist(), group["best"].tolist()):
            for plane, packed in enumerate(planes):
                places = unpack_bitmap(packed)
                total[places] += count << plane
                if is_best:
                    best[places] += 1 << plane
        places = np.flatnonzero(total)
        return pd.DataFrame({"container": key[0], "place": places, "n_best": best[places], "count_sum": total[places]})

    scored = postings.select("container", "pair", "planes").join(pair_counts(postings).select("pair", "n_links", "best"), "pair")
    scores = scored.groupBy("container").applyInPandas(returned, "container long, place int, n_best long, count_sum long")
    joined = documents.join(scores, ["container", "place"], "left")
    return joined.fillna(0, ["n_best", "count_sum"]).drop("container", "place")

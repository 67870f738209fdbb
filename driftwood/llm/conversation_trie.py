"""Prefix tree of conversations: which openings they share, and what storing each once would save.

A node stands for a sequence of first turns.  Conversations are sorted by
their turns' digests and cut into ranges.  Each range becomes a ternary search
tree: turns are numbered by a dictionary of the range, and the sorted
sequences go in median first, which keeps the search trees balanced.  One pass
from the last node back adds up members, leaves and savings.

Only nodes on a range's first and last sequence can have members elsewhere.
These are merged by name and finished together: at most two paths per range,
however many conversations there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.storage import new_work_dir

#: Characters of one turn's digest.
DIGEST = 32
#: Turns that one tree takes; longer conversations make a tree of their own.
TREE_TURNS = 400_000
NODE = (
    "name string, parent string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, edge boolean"
)
NODE_COLUMNS = [field.split()[0] for field in NODE.split(", ")][:-1]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def count_words(text: Column) -> Column:
    """Runs of characters other than white space (ASCII)."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def chained(name: str, digest: str) -> str:
    """Name of the node that a turn leads to; the root's name is empty."""
    return hashlib.md5((name + digest).encode()).hexdigest()


class TernaryTree:
    """Ternary search tree over sequences of numbers; node 0 is the root, and children come behind their parents."""

    def __init__(self):
        self.code, self.parent, self.words, self.depth = [-1], [-1], [0], [0]
        self.less, self.more, self.down = [-1], [-1], [-1]

    def insert(self, codes: list[int], words: list[int]) -> int:
        """The node that ``codes`` lead to; missing nodes are made."""
        node = 0
        for code, size in zip(codes, words):
            links, at = self.down, node
            while links[at] >= 0:
                at = links[at]
                if self.code[at] == code:
                    break
                links = self.less if code < self.code[at] else self.more
            else:
                new = links[at] = len(self.code)
                self.code.append(code)
                self.parent.append(node)
                self.words.append(size)
                self.depth.append(self.depth[node] + 1)
                for branch in (self.less, self.more, self.down):
                    branch.append(-1)
                at = new
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """``node`` and all nodes above it."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found


def median_first(size: int) -> Iterator[int]:
    """Positions of a sorted list: its middle, then those of both halves, and so on."""
    spans = [(0, size)]
    for start, end in spans:
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def tree_nodes(sequences: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one range of distinct sequences, sorted by ``path``.

    On an edge (``edge``), ``n_children``, ``n_leaves`` and ``saved_tokens``
    hold only what comes from children inside the range.
    """
    joined = np.frombuffer("".join(sequences["path"]).encode(), f"S{DIGEST}")
    digests, codes = np.unique(joined, return_inverse=True)
    codes, digests = codes.tolist(), [d.decode() for d in digests.tolist()]
    stops = np.cumsum(sequences["path"].str.len() // DIGEST).tolist()
    starts = [0, *stops]
    tree, ends = TernaryTree(), [0] * len(stops)
    words = sequences["words"].tolist()
    for i in median_first(len(stops)):
        ends[i] = tree.insert(codes[starts[i] : stops[i]], words[i])

    size = len(tree.code)
    members, first = [0] * size, [np.iinfo(np.int64).max] * size
    for node, n, conv in zip(ends, sequences["n_convs"].tolist(), sequences["conv_id"].tolist()):
        members[node], first[node] = n, conv
    edge = [False] * size
    for node in {*tree.path(ends[0]), *tree.path(ends[-1])}:
        edge[node] = True
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        above = tree.parent[node]
        members[above] += members[node]
        first[above] = min(first[above], first[node])
        if not edge[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    names = [""]
    for node in range(1, size):
        names.append(chained(names[tree.parent[node]], digests[tree.code[node]]))
    return pd.DataFrame(
        {
            "name": names,
            "parent": [None, *(names[p] for p in tree.parent[1:])],
            "conv_id": first,
            "depth": tree.depth,
            "parent_conv_id": pd.array([None, *(None if edge[p] else first[p] for p in tree.parent[1:])], "Int64"),
            "n_convs": members,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "words": tree.words,
            "edge": edge,
        }
    )


def finish_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Whole figures of the nodes that ranges share, deepest first."""
    edges = edges.sort_values("depth", ascending=False, ignore_index=True)
    at = {name: i for i, name in enumerate(edges["name"])}
    above = [at.get(p, -1) for p in edges["parent"]]
    children, leaves, saved, members, words = (edges[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens", "n_convs", "words"))
    for i, p in enumerate(above):
        leaves[i] = leaves[i] or 1
        saved[i] += (members[i] - 1) * words[i]
        if p >= 0:
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    first = edges["conv_id"].tolist()
    parents = pd.array([first[p] if p >= 0 else None for p in above], "Int64")
    return edges.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=parents)[NODE_COLUMNS]


def ends_digests(members: DataFrame) -> DataFrame:
    """SHA-256 per ``name`` of its ``conv_id`` values, ascending and joined by commas.

    Sorted ranges join ids to chunks of text, so the task that hashes a name
    reads few rows, even if a third of all conversations bear it.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby("name", sort=False)["conv_id"]
            yield groups.agg(start="first", ids=lambda ids: ",".join(map(str, ids.tolist()))).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["name"], batch["ids"]):
                if own != name:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(("," + ids).encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if state:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    ranged = members.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    texts = ranged.mapInPandas(chunks, "name string, start long, ids string")
    return texts.repartition("name").sortWithinPartitions("name", "start").mapInPandas(hashed, "name string, ends_sha256 string")


def prefix_trie(turns: DataFrame, order: list[str], turnless: DataFrame | None = None, weight: Column | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``role``, ``text``).

    ``order`` names the columns that order a conversation's turns, nulls
    first.  ``turnless`` may list ``conv_id`` of conversations without turns;
    they are members of the root alone.  ``weight`` is what storing a turn
    costs, its words by default.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (weight of all turns in the subtree that need not be
    stored again) and ``ends_sha256`` over the ids of members that end here.
    Null roles and texts count as empty, repeated rows as turns of their own,
    and rows without a ``conv_id`` belong to no conversation.  An empty table
    has no nodes.  A conversation is held as one list of digests.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)),
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        (count_words(text) if weight is None else weight).cast("long").alias("words"),
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if turnless is not None:
        rest = turnless.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
        rows = rows.unionAll(rest)
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    name = F.aggregate("turns.digest", F.lit(""), lambda name, digest: F.md5(F.concat(name, digest)))
    convs = convs.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"), name.alias("name"))
    convs.write.parquet(f"{folder}/conversations")
    convs = spark.read.schema(convs.schema).parquet(f"{folder}/conversations")

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            sizes = np.cumsum(batch["words"].map(len)) // TREE_TURNS
            for _, part in batch.groupby(sizes):
                held.append(part)
                size += int(part["words"].map(len).sum())
                if size >= TREE_TURNS:
                    yield tree_nodes(pd.concat(held, ignore_index=True))
                    held, size = [], 0
        if sum(map(len, held)):
            yield tree_nodes(pd.concat(held, ignore_index=True))

    distinct = convs.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
    nodes = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(trees, NODE)
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("edge").groupBy("name", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums)
    edges = shared.groupBy().applyInPandas(finish_edges, NODE.removesuffix(", edge boolean"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.schema(edges.schema).parquet(f"{folder}/edges")

    above = edges.select(F.col("name").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    inner = nodes.where("not edge").join(above, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_conv_id"))
    every = inner.select("name", *RESULT).unionByName(edges.select("name", *RESULT))
    joined = every.join(ends_digests(convs.select("name", "conv_id")), "name", "left")
    return joined.select(*RESULT, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

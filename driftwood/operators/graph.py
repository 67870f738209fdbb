"""Iterative graph computations as repeated joins and aggregations.

Each round is a few DataFrame joins plus an aggregation; the loop runs on the
driver but only reads one number per round (how many labels changed, or the
largest rank change).  State is checkpointed every round (or every block of
rounds) into the session's checkpoint folder, which cuts the lineage and lets
a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.storage import checkpoint_root


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Connected components of ``node`` values linked through shared ``via`` values.

    ``edges`` holds distinct (node, via) rows.  Each node starts with its own
    id as label; a round gives every group of ``via`` the smallest label of
    its nodes, gives every node the smallest label of its groups, then lets
    each node adopt the label of its label (pointer jumping, which shortens
    long chains).  Labels only decrease and stay inside the component, so the
    fixed point labels each component by its smallest node.  No pair of nodes
    sharing a group is ever materialised.

    Returns ``(node, component_id)`` for every node in ``edges``.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("g")).distinct().checkpoint(eager=True)
    labels = e.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    changed = 1
    while changed:
        group_min = e.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        node_min = e.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("nl"))
        step = labels.join(node_min, "n").select("n", F.least("label", "nl").alias("label"))
        jumped = (
            step.join(step.select(F.col("n").alias("label"), F.col("label").alias("ll")), "label", "left")
            .select("n", F.least("label", F.coalesce("ll", "label")).alias("label"))
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
    return labels.select(F.col("n").alias(node), F.col("label").alias("component_id"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
) -> DataFrame:
    """Stationary PageRank of a weighted graph: ``(node, rank)``, ranks summing to 1.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``weight``
    (give both directions for an undirected graph).  A node passes its rank to
    its neighbours in proportion to edge weight; a node without edges spreads
    it evenly over all nodes; teleport is uniform.

    Teleport and the spread of edgeless nodes are both uniform, so the
    stationary vector is proportional to ``x = sum_i M^i b`` with
    ``M = damping * P^T`` over the real edges and ``b = 1/N``.  The series is
    summed by doubling: ``x_2k = x_k + M^k x_k`` and ``M^2k = M^k M^k``, so k
    power-iteration rounds cost log2(k) matrix products.  It stops once a
    doubling adds no more than ``tol`` to any value, then normalises to sum 1.
    The matrix has at most (nodes)^2 entries, which suits graphs of categories
    or stations rather than graphs of documents.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    v = nodes.select("node").distinct().checkpoint(eager=True)
    n = v.count()
    edges = edges.select("src", "dst", "weight").checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    power = (
        edges.join(out_w, "src")
        .groupBy("src", "dst")
        .agg(F.sum(F.lit(damping) * F.col("weight") / F.col("out")).alias("m"))
        .checkpoint(eager=True)
    )
    x = v.select("node", F.lit(1.0 / n).alias("x")).checkpoint(eager=True)
    while True:
        inc = power.join(x.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("m") * F.col("x")).alias("inc")
        )
        x = (
            x.join(inc.withColumnRenamed("dst", "node"), "node", "left")
            .select("node", (F.col("x") + F.coalesce("inc", F.lit(0.0))).alias("x"), F.coalesce("inc", F.lit(0.0)).alias("inc"))
            .checkpoint(eager=True)
        )
        moved = x.agg(F.max("inc")).first()[0]
        x = x.select("node", "x")
        if moved is None or moved <= tol:
            total = x.agg(F.sum("x"))
            return x.select("node", (F.col("x") / total.scalar()).alias("rank"))
        left = power.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m").alias("m1"))
        right = power.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("m").alias("m2"))
        power = (
            left.join(right, "b")
            .groupBy(F.col("a").alias("src"), F.col("c").alias("dst"))
            .agg(F.sum(F.col("m1") * F.col("m2")).alias("m"))
            .checkpoint(eager=True)
        )

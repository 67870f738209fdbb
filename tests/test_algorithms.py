"""Iterative and approximate operators against brute-force answers on built inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.operators.common import global_row_number, top_n_per_group, with_previous
from driftwood.operators.graph import bipartite_components, pagerank
from driftwood.operators.similarity import similar_sets
from driftwood.operators.sketches import heavy_hitters


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(40)) for _ in range(70)] + [(i, 100 + i) for i in range(60, 70)]
    # a long chain to exercise many rounds
    edges += [(200 + i, 1000 + i) for i in range(30)] + [(201 + i, 1000 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "n long, g long")
    got = {r.n: r.component_id for r in bipartite_components(df, "n", "g").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for n, g in edges:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = {}
    for n, _ in edges:
        comps.setdefault(find(n), set()).add(n)
    want = {n: min(c) for c in comps.values() for n in c}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    n = 12
    w = {}
    for _ in range(25):
        a, b = rng.randrange(n - 2), rng.randrange(n - 2)
        if a != b:
            w[(a, b)] = w.get((a, b), 0) + rng.randint(1, 5)
            w[(b, a)] = w[(a, b)]
    nodes = spark.createDataFrame([(str(i),) for i in range(n)], "node string")
    edges = spark.createDataFrame([(str(a), str(b), float(x)) for (a, b), x in w.items()], "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[a, b] = x
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        nr = np.full(n, 0.15 / n)
        for a in range(n):
            nr += 0.85 * r[a] * (m[a] / out[a] if out[a] > 0 else np.full(n, 1 / n))
        r = nr
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for i in range(n):
        assert got[str(i)] == pytest.approx(r[i], abs=1e-12)


def test_heavy_hitters_guarantee(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 150 + [f"k{rng.randrange(4000)}" for _ in range(7000)] + [None] * 50
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "mmsi string").repartition(5)
    got = {r.mmsi: r.est_reports for r in heavy_hitters(df, "mmsi", 0.01, capacity=50).collect()}
    n = sum(k is not None for k in keys)
    exact = {k: keys.count(k) for k in set(keys) if k is not None}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n


def test_similar_sets_exact(spark):
    rng = random.Random(2)
    base = [set(rng.sample(range(300), rng.randint(5, 60))) for _ in range(40)]
    docs = {f"d{i}": s for i, s in enumerate(base)}
    for i in range(10):
        s = set(base[i])
        if i % 2:
            s.discard(max(s))
        docs[f"c{i}"] = s
    docs["tiny"] = {1, 2, 3}
    docs["tiny2"] = {1, 2, 3}
    rows = [(d, str(t)) for d, s in docs.items() for t in s] + [("d0", str(next(iter(base[0]))))]
    got = {(r.doc_a, r.doc_b): r.similarity for r in similar_sets(spark.createDataFrame(rows, "doc_id string, term_id string")).collect()}
    for a, b in itertools.combinations(sorted(docs), 2):
        A, B = docs[a], docs[b]
        if len(A) < 5 or len(B) < 5:
            assert (a, b) not in got
            continue
        j = len(A & B) / len(A | B)
        if j >= 0.95:
            assert got[(a, b)] == pytest.approx(j, abs=1e-15)
        elif j < 0.8:
            assert (a, b) not in got


def test_top_n_and_global_numbering(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 5, spread=["id"]).collect()
    for g in {r[0] for r in rows}:
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        have = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [r.id for r in have] == [r[1] for r in want]
    numbered = global_row_number(df.repartition(6), [F.col("v").desc(), F.col("id")]).collect()
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert sorted((r["rank"], r.id) for r in numbered) == [(i + 1, r[1]) for i, r in enumerate(order)]


def test_previous_row_across_buckets(spark):
    rng = random.Random(9)
    rows = []
    for v in range(4):
        t = 0
        for _ in range(200):
            t += rng.choice([1, 30, 600, 4000, 90000])
            rows.append((v, t))
    df = spark.createDataFrame(rows, "k long, s long").withColumn("t", F.timestamp_seconds("s"))
    got = {(r.k, r.s): r.prev_t for r in with_previous(df, "k", "t", []).collect()}
    for v in range(4):
        times = sorted(s for k, s in rows if k == v)
        assert got[(v, times[0])] is None
        for a, b in zip(times, times[1:]):
            assert got[(v, b)].timestamp() == a

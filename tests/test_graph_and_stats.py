"""Graph and order-statistic operators against brute-force versions on built inputs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from paylens.operators import graph, stats


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain, a few stars and random pairs, plus isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(30)]
    edges += [(nodes[40], nodes[i]) for i in range(41, 55)]
    edges += [(rng.choice(nodes[60:100]), rng.choice(nodes[60:100])) for _ in range(40)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in graph.connected_components(ndf, edf).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    # Documents join sources to targets; "d" repeats an edge, "z" has no out-edges.
    doc_sources = [("1", "a"), ("1", "b"), ("2", "b"), ("3", "c"), ("4", "a"), ("5", "q")]
    doc_targets = [("1", "c"), ("2", "c"), ("2", "z"), ("3", "a"), ("4", "b"), ("4", "b")]
    weights = Counter()
    for d, s in doc_sources:
        for d2, t in doc_targets:
            if d == d2:
                weights[(s, t)] += 1
    nodes = sorted({n for e in weights for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (s, t), w in weights.items():
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - 0.85) / n + 0.85 * (m @ share + dangling / n)
    src = spark.createDataFrame(doc_sources, "doc string, node string")
    dst = spark.createDataFrame(doc_targets, "doc string, node string")
    got = {row["node"]: row["score"] for row in graph.pagerank(src, dst).collect()}
    assert set(got) == set(nodes)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_lower_median_with_one_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (5, 1, 3, 2)]
    rows += [("one", 9.0), ("nulls", None), ("nulls", 4.0), ("nulls", 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["median"], r["n"]) for r in stats.lower_median(df, ["g"], "v", partitions=16).collect()}
    for g in ("hot", "cold", "one", "nulls"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == (vals[(len(vals) + 1) // 2 - 1], len(vals))


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    values = ["hot"] * 400 + ["warm"] * 40 + [f"v{rng.randint(0, 3000)}" for _ in range(9000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "address string").repartition(6)
    phi, eps = 0.004, 0.001
    got = {r["value"]: r["estimate"] for r in stats.heavy_hitters(df, "address", phi, eps).collect()}
    exact = Counter(values)
    total = len(values)
    for v, c in exact.items():
        if c >= phi * total:
            assert v in got
        if c < (phi - eps) * total:
            assert v not in got
    for v, est in got.items():
        assert exact[v] - eps * total <= est <= exact[v]

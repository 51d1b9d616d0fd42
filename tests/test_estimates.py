"""Approximate and iterative jobs on the sample tables, against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from paylens import jobs


def _sql(folder, query):
    con = duckdb.connect()
    for t in ("chain_txns", "ledger_entries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(query).fetchall()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_accounts_estimate_within_five_percent(spark, folder):
    exact = {(m, mo): (a, n) for m, mo, a, n in _sql(folder, """
        SELECT merchantid, CAST(date_trunc('month', CAST(createdat AS DATE)) AS DATE), count(DISTINCT accountid), count(*)
        FROM ledger_entries WHERE merchantid IS NOT NULL AND createdat IS NOT NULL GROUP BY 1, 2""")}
    got = {(r["merchantid"], r["month"]): (r["accounts"], r["entries"])
           for r in jobs.approx_accounts_per_merchant_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (a, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - a) <= max(1, 0.05 * a)


def test_quantiles_within_rank_error(spark, folder):
    moves = jobs.payment_gbp_amounts(spark, folder)
    merchants = jobs.movements_table(spark, folder).select("id", "createdat", "merchantid")
    values = defaultdict(list)
    for r in moves.join(merchants, ["id", "createdat"]).filter("volume_gbp IS NOT NULL").collect():
        values[r["merchantid"]].append(r["volume_gbp"])
    got = {r["merchantid"]: r for r in jobs.approx_payment_volume_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[m]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[m][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (m, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_frequent_destinations_bounds(spark, folder):
    counts = Counter(dict(_sql(folder, """
        SELECT d, count(*) FROM (SELECT unnest(details_destinations) AS d
            FROM (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE state = 'confirmed'))
        WHERE d IS NOT NULL GROUP BY 1""")))
    total = sum(counts.values())
    got = {r["address"]: r["transfers"] for r in jobs.frequent_destination_addresses(spark, folder).collect()}
    for a, c in counts.items():
        if c >= 0.001 * total:
            assert a in got
        if c < 0.0005 * total:
            assert a not in got
    for a, est in got.items():
        assert counts[a] - 0.0005 * total <= est <= counts[a]


def test_wallet_clusters_match_union_find(spark, folder):
    docs = _sql(folder, "SELECT DISTINCT ON (_id) details_sources FROM chain_txns")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (srcs,) in docs:
        srcs = [s for s in (srcs or []) if s is not None]
        for s in srcs:
            find(s)
        for s in srcs[1:]:
            a, b = find(srcs[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for a in list(parent):
        members[find(a)].append(a)
    want = {a: (min(members[find(a)]), len(members[find(a)])) for a in parent}
    got = {r["address"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.wallet_clusters(spark, folder).collect()}
    assert got == want


def test_flow_rank_matches_power_iteration(spark, folder):
    docs = _sql(folder, """SELECT DISTINCT ON (_id) details_sources, details_destinations FROM chain_txns
                           WHERE state = 'confirmed'""")
    weights = Counter()
    for srcs, dsts in docs:
        for s in (x for x in (srcs or []) if x is not None):
            for t in (y for y in (dsts or []) if y is not None):
                weights[(s, t)] += 1
    nodes = sorted({n for e in weights for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    rows = np.array([idx[t] for (_, t) in weights])
    cols = np.array([idx[s] for (s, _) in weights])
    w = np.array(list(weights.values()), dtype=float)
    out = np.bincount(cols, weights=w, minlength=n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nxt = (1 - 0.85) / n + 0.85 * (np.bincount(rows, weights=w * share[cols], minlength=n)
                                        + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {x["address"]: x["score"] for x in jobs.address_flow_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[idx[a]]) for a in nodes) < 1e-9
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)


def test_confirmation_latency_counts_and_ranks(spark, folder):
    rows = _sql(folder, """
        SELECT currency, CAST(date_trunc('month', CAST(createdAt AS DATE)) AS DATE),
               (epoch_us(minedTimestamp) - epoch_us(createdAt)) / 1e6
        FROM (SELECT DISTINCT * FROM chain_txns)
        WHERE state = 'confirmed' AND minedTimestamp IS NOT NULL AND createdAt IS NOT NULL""")
    groups = defaultdict(list)
    for cur, month, lat in rows:
        groups[(cur, month)].append(lat)
    got = {(r["currency"], r["month"]): r for r in jobs.chain_confirmation_latency(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["transfers"] == n and got[k]["max_seconds"] == pytest.approx(vals[-1])
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, got[k][col], abs_tol=1e-6)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

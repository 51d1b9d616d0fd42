"""Orphan matching, conversion paths and traced funds against brute force. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from paylens import jobs
from paylens.operators import matching, rate_paths, tracing
from paylens.sources.tables import SCHEMAS

T = dt.datetime(2021, 3, 1)


def _greedy(entries, payments, window):
    """The definition, one pair at a time."""
    fits = sorted((abs((e[4] - p[4]).total_seconds()), e[0], p[0]) for e in entries for p in payments
                  if None not in e and None not in p and e[1:3] == p[1:3] and e[3] <= p[3] and abs((e[4] - p[4]).total_seconds()) <= window)
    used, out = set(), set()
    for apart, entry, payment in fits:
        if ("e", entry) not in used and ("p", payment) not in used:
            used |= {("e", entry), ("p", payment)}
            out.add((entry, payment, apart))
    return out


def test_orphans_match_as_if_taken_one_by_one(spark):
    rng = random.Random(1)

    def rows(name, n):
        # Few minutes, so that many pairs tie, and one merchant with most rows.
        out = [(f"{name}{i:03}", rng.choice(["m", "m", "m", "k", None]), rng.choice(["EUR", "EUR", "BTC"]), rng.choice([1.0, 2.0, 5.0, None]),
                rng.choice([T + dt.timedelta(minutes=rng.randrange(600)), T + dt.timedelta(microseconds=rng.randrange(9)), None])) for i in range(n)]
        return rng.sample(out, n)
    entries, payments = rows("e", 120), rows("p", 90)
    kind = "id string, merchantid string, {} string, {} double, createdat timestamp_ntz"
    left = spark.createDataFrame(entries, kind.format("currency", "amount"))
    right = spark.createDataFrame(payments, kind.format("sourcecurrency", "sourceamount"))
    for window in (0, 60, 3600):
        found = matching.match_orphans(left, right, window).collect()
        assert {tuple(r) for r in found} == _greedy(entries, payments, window) and len({r["entry_id"] for r in found}) == len(found)


def test_match_orphan_entries_on_the_tables(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = {tuple(r) for r in jobs.match_orphan_entries(spark, folder, 24 * 30).collect()}
    orphans = jobs.ledger_orphan_entries(spark, folder).select("id", "merchantid", "currency", "amount", "createdat").collect()
    payments = jobs.current_payments(spark, folder).select("id", "merchantid", "sourcecurrency", "sourceamount", "createdat").collect()
    assert found == _greedy([tuple(r) for r in orphans], [tuple(r) for r in payments], 24 * 30 * 3600)


def test_shortest_path_of_rates_wins(spark):
    day, other = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    rates = [(day, "GBP", "USD", 0.5, 2.0), (day, "USD", "EUR", 1.5, 0.6), (day, "USD", "BTC", 100.0, 0.01),
             (day, "GBP", "BTC", 7.0, 0.2),      # a direct rate wins over the way through USD
             (day, "USD", "ETH", 10.0, 0.1), (day, "GBP", "AUD", 2.0, 0.5), (day, "AUD", "ETH", 30.0, 0.1),  # two ways: the least text
             (day, "EUR", "XRP", 4.0, 0.25), (day, "EUR", "XRP", 4.0, 0.25),  # a copy, three steps
             (day, "GBP", "DOT", 1.0, 1.0), (day, "GBP", "DOT", 2.0, 0.5), (day, "USD", "DOT", 3.0, 0.3),  # unclear, so through USD
             (day, "GBP", "SOL", 9.0, None), (day, "LTC", "GBP", 0.2, 4.0), (day, "GBP", "eur", 5.0, 0.2), (day, "ADA", "SOL", 1.0, 1.0),
             (other, "USD", "EUR", 9.0, 0.1)]
    entries = [(c, 10.0, dt.datetime(2021, 3, 1, 23)) for c in ("GBP", "USD", "EUR", "BTC", "ETH", "XRP", "DOT", "SOL", "LTC", "ADA", "???")]
    entries += [("EUR", 10.0, dt.datetime(2021, 3, 2)), ("GBP", 10.0, dt.datetime(2021, 3, 2)), ("GBP", 10.0, None), ("USD", None, dt.datetime(2021, 3, 1))]
    table = spark.createDataFrame(entries, "currency string, amount double, at timestamp_ntz")
    found = rate_paths.convert_by_paths(table, spark.createDataFrame(rates, SCHEMAS["fx_rates"]), "amount", "currency", "at").collect()
    got = {(r["currency"], r["at"] and r["at"].day, r["amount"]): (r["path"], r["amount_gbp"] and round(r["amount_gbp"], 6)) for r in found}
    one = lambda currency: got[currency, 1, 10.0]
    assert one("GBP") == ("GBP", 10.0) and one("USD") == ("USD>GBP", 5.0) and one("EUR") == ("EUR>USD>GBP", 7.5)
    assert one("BTC") == ("BTC>GBP", 70.0) and one("ETH") == ("ETH>AUD>GBP", 600.0) and one("XRP") == ("XRP>EUR>USD>GBP", 30.0)
    assert one("DOT") == ("DOT>USD>GBP", 15.0) and one("LTC") == ("LTC>GBP", 40.0)  # the inverse of LTC's own base
    assert one("SOL") == one("ADA") == one("???") == got["EUR", 2, 10.0] == got["GBP", None, 10.0] == (None, None)
    assert got["GBP", 2, 10.0] == ("GBP", 10.0) and got["USD", 1, None] == ("USD>GBP", None) and len(found) == len(entries)


def _follow(transfers, start):
    """Arrival times, improved until nothing changes."""
    since, changed = {start: dt.datetime.min}, True
    while changed:
        changed = False
        for _, at, sources, targets in transfers:
            if at and any(a in since and (a == start or since[a] < at) for a in sources or []):
                for a in targets or []:
                    if a is not None and a != start and (a not in since or at < since[a]):
                        since[a], changed = at, True
    used = [t for t in transfers if t[1] and any(a in since and (a == start or since[a] < t[1]) for a in t[2] or [])]
    return {(a, at, min(d for d, when, _, targets in used if when == at and a in (targets or []))) for a, at in since.items() if a != start}


def test_funds_never_flow_backwards(spark):
    rng = random.Random(2)
    some = lambda: rng.choice([None, [], [f"a{rng.randrange(25)}" for _ in range(rng.randint(1, 3))], [f"a{rng.randrange(25)}", None]])
    transfers = [(f"d{i:02}", rng.choice([None] + [T + dt.timedelta(minutes=rng.randrange(40))] * 9), some(), some()) for i in range(90)]
    table = spark.createDataFrame(transfers, "doc_id string, minedtimestamp timestamp_ntz, sources array<string>, destinations array<string>")
    for start in ("a0", "a1", "nobody"):
        assert {tuple(r) for r in tracing.trace_funds(table, start).collect()} == _follow(transfers, start)
    chain = [("late", T, ["b"], ["c"]), ("first", T + dt.timedelta(1), ["a"], ["b"]), ("same", T + dt.timedelta(1), ["b"], ["d"])]
    assert [r["address"] for r in tracing.trace_funds(spark.createDataFrame(chain, table.schema), "a").collect()] == ["b"]


def test_busiest_source_is_the_default(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = jobs.ingest_chain_exports(spark, folder).filter("state = 'confirmed' AND minedtimestamp IS NOT NULL")
    transfers = [tuple(r) for r in docs.select("doc_id", "minedtimestamp", "sources", "destinations").collect()]
    counts = {}
    for _, _, sources, _ in transfers:
        for a in set(sources or []) - {None}:
            counts[a] = counts.get(a, 0) + 1
    start = min(counts, key=lambda a: (-counts[a], a))
    assert tracing.busiest_source(docs) == start
    assert {tuple(r) for r in jobs.trace_funds(spark, folder).collect()} == _follow(transfers, start)

"""A hand-worked case for both marts, with values computed on paper from the rules.

All names, amounts and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paylens import jobs

D1 = dt.datetime(2021, 3, 1, 10, 0)
D2 = dt.datetime(2021, 3, 2, 10, 0)
DAY1 = dt.date(2021, 3, 1)


def _payment(pid, subtype, status, src, tgt, merchant="PM-00CR1", created=D1, paid=None,
             overpaid=None):
    return dict(id=pid, createdat=created, updatedat=created, type="Deposit", subtype=subtype,
                status=status, sourceamount=src, paidamount=paid, overpaidamount=overpaid,
                underpaidamount=None, sourcecurrency="EUR", targetamount=tgt,
                targetcurrency="USDT", merchantid=merchant, accountid="acc1", synced_at=created)


def _tx(doc, pid, txhash, state, dest):
    return dict(_id=doc, id=doc, merchantId="PM-00CR1", amount="100", decimals=2, txHash=txhash,
                addressId="addr1", state=state, details_sources=["s1"], details_destinations=[dest],
                paymentId=pid, createdAt=D1, updatedAt=D1, __v=0, currency="EUR")


def _entry(eid, tid, ttype, amount, side, merchant="PM-00CR1", method="CRYPTO", remarks=None):
    return dict(id=eid, transactionid=tid, transactiontype=ttype, amount=amount, currency="EUR",
                debitcredit=side, createdat=D1, merchantid=merchant, accountid="acc1",
                paymentmethod=method, remarks=remarks, synced_at=D1)


GOLDEN = {
    "fx_rates": [
        dict(dateday=DAY1, basecurrency="GBP", targetcurrency="EUR", rate=0.80, rawinverseamount=1.25),
        dict(dateday=DAY1, basecurrency="GBP", targetcurrency="USDT", rate=0.50, rawinverseamount=2.00),
    ],
    "merchants": [
        dict(id="PM-00CR1", merchantname="acme", issuerentityid=1, status="active", createdat=D1),
        dict(id="PM-00CR2", merchantname="Demo Shop", issuerentityid=1, status="active", createdat=D1),
    ],
    "merchant_routes": [dict(_sdc_source_key_id="PM-00CR1", _sdc_level_0_id=0, vendor="v1")],
    "legal_entities": [dict(entityid=1, entityname="Entity One", country="GB")],
    "client_names": [dict(sourcename="prd-merchants", manual_name="acme",
                          registered_company_name="Acme Ltd")],
    "payments": [
        _payment("pay1", "invoice", "paid", 100.0, 160.0, paid=100.0),
        _payment("pay2", "invoice", "overpaid", 100.0, 160.0, overpaid=120.0),
        _payment("pay3", "direct", "expired", 50.0, 80.0, created=D2),
        _payment("pay4", "invoice", "paid", 100.0, 160.0, merchant="PM-00CR2", paid=100.0),
    ],
    "settlements": [dict(id="s-1", transactionid="set1", createdat=D1, type="settlement",
                         internalstatus="COMPLETED", amount=40.0, currency="EUR",
                         merchantid="PM-00CR1", accountid="acc1")],
    "addresses": [dict(id="addr1", externalid="EXT-1", type="deposit", createdat=D1)],
    "chain_txns": [_tx("d1", "pay1", "h1", "confirmed", "w1"),
                   _tx("d2", "pay1", "h2", "confirmed", "w2"),
                   _tx("d3", "pay1", "h3", "pending", "w3")],
    "ledger_entries": [
        _entry("e1", "pay1", "FEE", 10.0, "CREDIT"),
        _entry("e2", "pay1", "NETWORK_FEE", 5.0, "CREDIT"),
        _entry("e3", "pay1", "FX", 5.0, "CREDIT"),
        _entry("e4", "pay1", "NETWORK_INTERNAL", 2.5, "DEBIT"),
        _entry("e5", "pay1", "FEE_REFUND", 1.25, "DEBIT"),
        _entry("e6", "adj1", "FEE_REFUND", 5.0, "DEBIT", method=None,
               remarks="note#PM-00CR1#refund#x#pay1"),
        _entry("e7", "pay4", "FEE", 10.0, "CREDIT", merchant="PM-00CR2"),
    ],
}


@pytest.fixture
def golden(sources_dir):
    return sources_dir(GOLDEN)


def test_payments_mart_golden(spark, golden):
    rows = {r["paymentid"]: r for r in jobs.payments_mart(spark, golden).collect()}
    assert set(rows) == {"pay1", "pay2", "pay3", "set1"}
    p1 = rows["pay1"]
    assert (p1["volume"], p1["volume_gbp"], p1["deposit_amount_gbp"], p1["exit_amount_gbp"]) == \
        (100.0, 80.0, 80.0, 200.0)
    assert p1["transaction_type"] == "deposit" and p1["client"] == "Acme Ltd"
    assert (p1["txhash_count"], p1["txhash"], p1["wallet_address"]) == (2, "h1, h2", "w1, w2")
    assert p1["legal_entity"] == "Entity One" and p1["vendor"] == "v1"
    p2 = rows["pay2"]
    assert (p2["volume"], p2["volume_gbp"], p2["deposit_amount_gbp"], p2["exit_amount_gbp"]) == \
        (120.0, 96.0, 80.0, 200.0)
    assert p2["txhash_count"] is None
    p3 = rows["pay3"]
    assert p3["volume"] == 50.0 and p3["volume_gbp"] is None and p3["exit_amount_gbp"] is None
    s1 = rows["set1"]
    assert (s1["volume"], s1["volume_gbp"], s1["deposit_amount_gbp"], s1["exit_amount_gbp"]) == \
        (40.0, 32.0, 32.0, 50.0)
    assert (s1["transaction_type"], s1["sub_type"], s1["status"]) == ("settlement", "", "completed")


def test_exit_amount_with_target_rate(spark, golden):
    from paylens.rules import Rules
    rows = {r["paymentid"]: r for r in jobs.payments_mart(spark, golden, Rules(exit_fx="target")).collect()}
    assert rows["pay1"]["exit_amount_gbp"] == 80.0


def test_mart_columns(spark, golden):
    from paylens.plans.marts import PAYMENTS_MART_COLUMNS, REVENUE_MART_COLUMNS
    assert jobs.payments_mart(spark, golden).columns == PAYMENTS_MART_COLUMNS
    assert jobs.revenue_mart(spark, golden).columns == REVENUE_MART_COLUMNS
    assert len(PAYMENTS_MART_COLUMNS) == 22 and len(REVENUE_MART_COLUMNS) == 35


def test_revenue_mart_golden(spark, golden):
    df = jobs.revenue_mart(spark, golden)
    assert len(df.columns) == 35
    rows = {r["transactionid"]: r for r in df.collect()}
    assert set(rows) == {"pay1", "adj1", "pay4", "pay2", "pay3", "set1"}
    p1 = rows["pay1"]
    assert p1["gross_revenue_in_gbp"] == pytest.approx(11.0)
    assert p1["cost_in_gbp"] == pytest.approx(2.0)
    assert p1["net_revenue_in_gbp"] == pytest.approx(9.0)
    assert p1["gross_revenue_local"] == pytest.approx(18.75)
    assert p1["fx_amount_gbp"] == pytest.approx(4.0)
    assert p1["cost_local"] == pytest.approx(2.5)
    assert (p1["credit_entries"], p1["debit_entries"]) == (3, 2)
    a = rows["adj1"]
    assert a["gross_revenue_in_gbp"] == pytest.approx(-4.0) and a["cost_in_gbp"] == 0.0
    assert a["net_revenue_in_gbp"] == pytest.approx(-4.0)
    assert a["gross_revenue_local"] == pytest.approx(-5.0)
    assert (a["transaction_type"], a["sub_type"], a["client"]) == ("adjustment", "refund", "acme")
    p4 = rows["pay4"]
    assert p4["gross_revenue_in_gbp"] == pytest.approx(8.0) and p4["client"] is None
    for pid in ("pay2", "pay3", "set1"):
        r = rows[pid]
        assert r["gross_revenue_in_gbp"] is None and r["net_revenue_in_gbp"] is None
        assert r["gross_revenue_local"] is None


def test_net_is_gross_minus_cost(spark, golden):
    for r in jobs.revenue_mart(spark, golden).collect():
        if r["gross_revenue_in_gbp"] is not None:
            assert r["net_revenue_in_gbp"] == pytest.approx(r["gross_revenue_in_gbp"] - r["cost_in_gbp"])


def test_per_payment_grain_counts_each_entry_once(spark, data_dir):
    from pyspark.sql import functions as F
    folder = str(data_dir / "sf0.01")
    mart = jobs.payments_mart_per_payment(spark, folder)
    moves = jobs.movements_table(spark, folder)
    assert mart.count() == mart.select("paymentid").distinct().count() <= moves.count()
    drift = {r["bucket"]: r["drift"] for r in jobs.revenue_bucket_drift(
        spark, folder, jobs.PER_PAYMENT).collect()}
    assert all(abs(v or 0.0) < 1e-6 for v in drift.values()), drift
    # The default grain repeats payments, and so counts some of their revenue again.
    assert jobs.revenue_bucket_drift(spark, folder).filter(F.abs("drift") > 1e-6).count() > 0


def test_stored_marts_match_the_single_plan(spark, golden, tmp_path):
    import compare
    for _ in range(2):  # a second run replaces the tables
        report = jobs.build_marts(spark, golden, str(tmp_path / "marts")).collect()
    stored = spark.read.parquet(str(tmp_path / "marts" / "revenue_mart"))
    direct = jobs.revenue_mart(spark, golden)
    assert sum(r.row_count for r in report if r.mart == "revenue_mart") == direct.count()
    assert compare.diff(compare.spark_rows(stored.select(*direct.columns)),
                        compare.spark_rows(direct)) is None
    months = sorted(p.name for p in (tmp_path / "marts" / "payments_mart").iterdir() if p.is_dir())
    assert months == ["month=2021-03-01"]

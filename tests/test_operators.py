"""Operator behaviour on small literal rows, including the models' surprising cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylens.functions import base_units_to_decimal, latest_per_key, remarks_field
from paylens.operators import chain, fx, ledger, movements
from paylens.rules import Rules
from paylens.sources.tables import SCHEMAS

T0 = dt.datetime(2021, 3, 1, 12, 0)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_base_units_to_decimal_is_exact(spark):
    cases = [("123456", 2, Decimal("1234.56")), ("5", 3, Decimal("0.005")), ("000100", 2, Decimal("1.00")),
             ("7", 0, Decimal("7")), ("12", -2, Decimal("1200")), ("1x", 2, None), (None, 2, None),
             ("10", None, None), ("1" + "0" * 19, 0, Decimal("1" + "0" * 19)), ("1" + "0" * 20, 0, None),
             ("1" + "0" * 20, 20, Decimal("1")), ("12345678901234567891", 20, None), ("", 2, None)]
    df = spark.createDataFrame([(a, d) for a, d, _ in cases], "amount string, decimals int")
    got = [r[0] for r in df.select(base_units_to_decimal(F.col("amount"), F.col("decimals"))).collect()]
    assert got == [c[2] for c in cases]


def test_remarks_fields(spark):
    df = spark.createDataFrame([("a#b#c",), ("plain",), (None,)], "remarks string")
    got = df.select(remarks_field(F.col("remarks"), 2), remarks_field(F.col("remarks"), 5)).collect()
    assert [tuple(r) for r in got] == [("b", ""), ("", ""), (None, None)]


def test_latest_version_breaks_ties_by_sync_time(spark):
    rows = [dict(id="p", updatedat=T0, synced_at=T0, status="pending"),
            dict(id="p", updatedat=T0 + dt.timedelta(hours=1), synced_at=T0, status="paid"),
            dict(id="p", updatedat=T0 + dt.timedelta(hours=1), synced_at=T0 + dt.timedelta(days=1),
                 status="credit"),
            dict(id="q", updatedat=T0, synced_at=T0, status="expired"),
            dict(id="q", updatedat=T0, synced_at=T0, status="expired")]
    out = {r["id"]: r["status"] for r in movements.current_payments(frame(spark, "payments", rows)).collect()}
    assert out == {"p": "credit", "q": "expired"}


def test_payment_method_and_paid_amount_rules(spark):
    base = dict(createdat=T0, updatedat=T0, synced_at=T0, merchantid="PM-00CR1", sourceamount=10.0,
                paidamount=4.0, overpaidamount=12.0, underpaidamount=3.0)
    rows = [dict(base, id="1", subtype="invoice", status="paid"),
            dict(base, id="2", subtype="invoice", status="Paid"),
            dict(base, id="3", subtype="direct", status="expired"),
            dict(base, id="4", subtype=None, status="paid", createdat=dt.datetime(1999, 12, 31)),
            dict(base, id="5", subtype=None, status="paid", createdat=dt.datetime(2000, 1, 2)),
            dict(base, id="6", subtype="recurring", status="overpaid"),
            dict(base, id="7", subtype="invoice", status="underpaid"),
            dict(base, id="8", subtype="invoice", status="underpaid", underpaidamount=None, paidamount=None),
            dict(base, id="9", subtype="invoice", status="paid", merchantid="PM-00FI1")]
    out = {r["id"]: (r["payment_method"], r["paid_amount"])
           for r in movements.normalize_payments(frame(spark, "payments", rows)).collect()}
    assert out == {"1": ("invoice", 10.0), "2": ("invoice", 0.0), "3": ("direct", 10.0),
                   "4": ("direct", 10.0), "5": (None, 0.0), "6": (None, 12.0),
                   "7": ("invoice", 4.0), "8": ("invoice", None)}


def test_settlement_shape(spark):
    rows = [dict(id="s", transactionid="t", createdat=T0, internalstatus="completed ", amount=None,
                 currency="EUR", merchantid="PM-00CR1", accountid="a")] * 2
    out = movements.normalize_settlements(frame(spark, "settlements", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["id"], r["type"], r["payment_method"], r["status"], r["paid_amount"]) == \
        ("t", "settlement", "", "completed ", None)


def test_topup_mark_ignores_hyphenated(spark):
    rows = [dict(id="a", externalid="TOPUP-1"), dict(id="b", type="TopUp"), dict(id="c", type="top-up"),
            dict(id="d"), dict(id="e", externalid="x", type="deposit")]
    out = {r["id"]: r["topup_mark"] for r in chain.mark_topups(frame(spark, "addresses", rows)).collect()}
    assert out == {"a": "Topup", "b": "Topup", "c": None, "d": None, "e": None}


def _doc(doc, pid, txhash, addr, dests, v=0, state="confirmed"):
    return dict(_id=doc, paymentId=pid, txHash=txhash, addressId=addr, details_destinations=dests,
                __v=v, state=state)


def test_rollup_splits_mixed_topups_and_merges_on_request(spark):
    addrs = frame(spark, "addresses", [dict(id="top", type="topup"), dict(id="plain", type="deposit")])
    docs = frame(spark, "chain_txns", [
        _doc("1", "p", "hb", "top", ["w1"]), _doc("2", "p", "ha", "plain", ["w2"]),
        _doc("3", "p", None, "plain", ["w3", "w4"], v=1), _doc("4", "p", "hc", "plain", ["w5"], v=3),
        _doc("4", "p", "hc", "plain", ["w5"], v=3), _doc("5", None, "hz", "plain", ["w9"])])
    split = {r["topup_mark"]: r for r in chain.chain_summary(docs, addrs).collect()}
    assert split["Topup"]["txhash"] == "hb" and split["Topup"]["txhash_count"] == 1
    plain = split[None]
    assert (plain["txhash_count"], plain["txhash"], plain["wallet_address"]) == (2, "ha, hc", "w2, w4")
    merged = chain.chain_summary(docs, addrs, merge_topups=True).collect()
    assert len(merged) == 1
    assert (merged[0]["topup_mark"], merged[0]["txhash_count"], merged[0]["txhash"]) == ("Topup", 3, "ha, hb, hc")


def test_scope_filter_three_valued(spark):
    base = dict(transactionid="t", merchantid="PM-00CR1", paymentmethod="CRYPTO", currency="EUR",
                accountid="a", synced_at=T0, createdat=T0)
    rows = [dict(base, id="keep", transactiontype="FEE"),
            dict(base, id="test-merchant", transactiontype="FEE", merchantid="xx-TEST1"),
            dict(base, id="null-merchant", transactiontype="FEE", merchantid=None),
            dict(base, id="card", transactiontype="FEE", paymentmethod="CARD"),
            dict(base, id="manual", transactiontype="FEE", paymentmethod=None, remarks="n#m#s#r#p"),
            dict(base, id="no-remarks", transactiontype="FEE", paymentmethod=None),
            dict(base, id="null-id", transactiontype="FEE", transactionid=None),
            dict(base, id="old-network", transactiontype="network_fee", createdat=dt.datetime(2019, 12, 31)),
            dict(base, id="null-time-network", transactiontype="NETWORK_INTERNAL", createdat=None),
            dict(base, id="null-time-fee", transactiontype="FEE", createdat=None),
            dict(base, id="excluded", transactiontype="FEE", transactionid="bad")]
    df = frame(spark, "ledger_entries", rows)
    kept = {r["id"] for r in ledger.keep_ledger_scope(df, Rules(excluded_ids=("bad",))).collect()}
    assert kept == {"keep", "manual", "null-time-fee"}


def test_sides_are_case_sensitive_for_currency(spark):
    rows = [dict(id="1", debitcredit="credit", currency="EUR"), dict(id="2", debitcredit="DEBIT", currency="EUR"),
            dict(id="3", debitcredit=None, currency="EUR")]
    out = {r["id"]: tuple(r[1:]) for r in ledger.split_entry_sides(frame(spark, "ledger_entries", rows))
           .select("id", "credit_currency", "debit_currency", "credit_entries", "debit_entries").collect()}
    assert out == {"1": (None, None, 1, 0), "2": (None, "EUR", 0, 1), "3": (None, None, 0, 0)}


def test_duplicate_rate_fails_only_when_hit(spark):
    day = dt.date(2021, 3, 1)
    rates = spark.createDataFrame(
        [(day, "GBP", "EUR", 0.8, 1.25), (day, "GBP", "EUR", 0.9, 1.1), (day, "GBP", "USD", 0.7, None),
         (day, "GBP", "USD", 0.75, 1.3)], SCHEMAS["fx_rates"])
    usd = spark.createDataFrame([("USD", T0, 10.0)], "currency string, createdat timestamp_ntz, amount double")
    out = fx.convert_daily(usd, rates, {"amount_gbp": "amount"}, "currency", "createdat").collect()
    assert out[0]["amount_gbp"] == pytest.approx(7.5)
    eur = spark.createDataFrame([("EUR", T0, 10.0)], "currency string, createdat timestamp_ntz, amount double")
    with pytest.raises(Exception, match="two usable rates"):
        fx.convert_daily(eur, rates, {"amount_gbp": "amount"}, "currency", "createdat").collect()


def test_asof_rate_respects_age_limit(spark):
    rates = spark.createDataFrame(
        [(dt.date(2021, 3, 1), "GBP", "EUR", 0.8, 1.25), (dt.date(2021, 3, 10), "GBP", "EUR", 0.9, 1.1)],
        SCHEMAS["fx_rates"])
    e = spark.createDataFrame(
        [("a", "EUR", dt.datetime(2021, 3, 8, 23), 10.0), ("b", "EUR", dt.datetime(2021, 3, 9), 10.0),
         ("c", "EUR", dt.datetime(2021, 3, 12), 10.0), ("d", "EUR", None, 10.0),
         ("e", "EUR", dt.datetime(2021, 2, 27), 10.0)],
        "id string, currency string, createdat timestamp_ntz, amount double")
    out = {r["id"]: (r["rate_day"], r["amount_gbp"]) for r in
           fx.convert_asof(e, rates, "amount", "currency", "createdat").collect()}
    assert out["a"] == (dt.date(2021, 3, 1), pytest.approx(8.0))
    assert out["b"] == (None, None)
    assert out["c"] == (dt.date(2021, 3, 10), pytest.approx(9.0))
    assert out["d"] == (None, None) and out["e"] == (None, None)


def test_validation_reasons_in_order(spark):
    base = dict(currency="EUR", accountid="a", synced_at=T0)
    rows = [dict(base, id="ok", amount=1.0, createdat=T0, debitcredit="credit", transactiontype="FEE", transactionid="t"),
            dict(base, id="bad", amount=None, createdat=None, debitcredit="X", transactiontype="  ", transactionid=None),
            dict(base, id="manual", amount=1.0, createdat=T0, debitcredit="DEBIT", transactiontype="FEE",
                 transactionid=None, remarks="n#m")]
    out = {r["id"]: (r["is_valid"], r["reasons"]) for r in
           ledger.validate_entries(frame(spark, "ledger_entries", rows)).collect()}
    assert out == {"ok": (True, None), "manual": (True, None),
                   "bad": (False, "amount_null,created_null,side_invalid,type_null,unreferenced")}


def test_latest_per_key_keeps_all_columns(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b")], "k string, v int, s string")
    assert [tuple(r) for r in latest_per_key(df, "k", ["v"]).collect()] == [("k", 2, "b")]


def test_time_differences_ignore_session_zone(spark):
    from paylens.functions import seconds_between
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Wall-clock times around a daylight-saving change in that zone.
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(seconds_between(F.col("b"), F.col("a"))).first()[0] == 7200.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_conversion_keeps_exact_decimals(spark):
    rates = spark.createDataFrame(
        [(dt.date(2021, 3, 1), "GBP", "EUR", Decimal("0.800001"), Decimal("1.249998"))],
        "dateday date, basecurrency string, targetcurrency string, rate decimal(12,6), "
        "rawinverseamount decimal(12,6)")
    facts = spark.createDataFrame([("EUR", T0, Decimal("100.10"))],
                                  "currency string, createdat timestamp_ntz, amount decimal(18,2)")
    out = fx.convert_daily(facts, rates, {"amount_gbp": "amount"}, "currency", "createdat")
    assert out.schema["amount_gbp"].dataType.typeName() == "decimal"
    assert out.first()["amount_gbp"] == Decimal("100.10") * Decimal("0.800001")


def test_long_exclusion_list_uses_anti_join(spark):
    base = dict(merchantid="PM-00CR1", paymentmethod="CRYPTO", currency="EUR", accountid="a",
                synced_at=T0, createdat=T0, transactiontype="FEE")
    df = frame(spark, "ledger_entries", [dict(base, id=str(i), transactionid=f"t{i}") for i in range(6)])
    excluded = spark.createDataFrame([(f"t{i}",) for i in range(0, 6, 2)], "transactionid string")
    kept = ledger.keep_ledger_scope(df, excluded=excluded)
    assert sorted(r["id"] for r in kept.collect()) == ["1", "3", "5"]
    assert "Anti" in kept._jdf.queryExecution().optimizedPlan().toString()


def test_rules_reject_unknown_exit_conversion():
    with pytest.raises(ValueError):
        Rules(exit_fx="spot")

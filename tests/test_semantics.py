"""Behaviour of the models as written, the opt-in corrections, and plan properties.

All ids, names and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

import compare
from paylens import jobs
from paylens.rules import Rules

T = dt.datetime(2021, 3, 1, 10)
DAY = dt.date(2021, 3, 1)


def _base(routes):
    return {
        "fx_rates": [dict(dateday=DAY, basecurrency="GBP", targetcurrency=c, rate=0.5, rawinverseamount=2.0)
                     for c in ("EUR", "USD")],
        "merchants": [dict(id="PM-00CR1", merchantname="shop", status="a", createdat=T)],
        "merchant_routes": [dict(_sdc_source_key_id="PM-00CR1", _sdc_level_0_id=i, vendor=v)
                            for i, v in enumerate(routes)],
        "payments": [dict(id="p1", createdat=T, updatedat=T, synced_at=T, type="Payment", subtype="direct",
                          status="paid", sourceamount=10.0, sourcecurrency="EUR", targetamount=10.0,
                          targetcurrency="EUR", merchantid="PM-00CR1", accountid="a")],
        "ledger_entries": [dict(id="e1", transactionid="p1", transactiontype="FEE", amount=4.0, currency="EUR",
                                debitcredit="CREDIT", createdat=T, merchantid="PM-00CR1", accountid="a",
                                paymentmethod="CRYPTO", synced_at=T)],
    }


def test_routes_repeat_payments_and_entries(spark, sources_dir):
    folder = sources_dir(_base(["a", "b"]))
    assert sorted(r["vendor"] for r in jobs.payments_mart(spark, folder).collect()) == ["a", "b"]
    rev = jobs.revenue_mart(spark, folder).collect()
    assert sorted(r["gross_revenue_in_gbp"] for r in rev) == [2.0, 2.0]
    collapsed = jobs.payments_mart(spark, folder, Rules(collapse_vendors=True)).collect()
    assert [r["vendor"] for r in collapsed] == ["a, b"]


def test_equal_vendors_double_the_sums(spark, sources_dir):
    folder = sources_dir(_base(["a", "a"]))
    rev = jobs.revenue_mart(spark, folder).collect()
    assert len(rev) == 1 and rev[0]["gross_revenue_in_gbp"] == 4.0 and rev[0]["credit_entries"] == 2


def test_null_merchant_adjustment_needs_recovery(spark, sources_dir):
    tables = _base(["a"])
    tables["ledger_entries"].append(dict(
        id="e2", transactionid="adj", transactiontype="FEE_REFUND", amount=2.0, currency="EUR",
        debitcredit="DEBIT", createdat=T, merchantid=None, accountid="a", paymentmethod=None,
        remarks="note#PM-00CR1#refund#r#p1", synced_at=T))
    folder = sources_dir(tables)
    ids = {r["transactionid"] for r in jobs.revenue_mart(spark, folder).collect()}
    assert "adj" not in ids
    recovered = {r["transactionid"]: r for r in
                 jobs.revenue_mart(spark, folder, Rules(recover_merchant=True)).collect()}
    assert recovered["adj"]["transaction_type"] == "adjustment"
    assert recovered["adj"]["client"] == "shop"


def test_null_and_plain_remarks_split_a_transaction(spark, sources_dir):
    tables = _base(["a"])
    tables["ledger_entries"].append(dict(tables["ledger_entries"][0], id="e2", remarks="plain note"))
    folder = sources_dir(tables)
    rows = jobs.revenue_mart(spark, folder).filter("transactionid = 'p1'").collect()
    assert sorted(r["gross_revenue_in_gbp"] for r in rows) == [2.0, 2.0]


def test_mixed_currencies_take_greatest_code(spark, sources_dir):
    tables = _base(["a"])
    tables["ledger_entries"].append(dict(tables["ledger_entries"][0], id="e2", currency="USD"))
    folder = sources_dir(tables)
    row = jobs.revenue_mart(spark, folder).collect()[0]
    assert row["currency"] == "USD" and row["gross_revenue_local"] == 8.0


@pytest.mark.parametrize("name", ["payments_mart", "revenue_mart"])
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "StringStartsWith(merchantid,PM-00CR)" in plan


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(compare.spark_rows(jobs.revenue_by_transaction(spark, folder)))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert compare.diff(results[0], results[1]) is None

"""Small cases worked out by hand for the adjustment and month-close reports. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from paylens import jobs

DAY = dt.datetime(2021, 1, 10)
RATES = [dict(dateday=DAY.date(), basecurrency="GBP", targetcurrency=c, rate=r, rawinverseamount=1 / r) for c, r in (("EUR", 0.5), ("GBP", 1.0))]


def _entry(i, kind, amount, **more):
    return dict(id=i, transactionid="p1", transactiontype=kind, amount=amount, currency="EUR", debitcredit="CREDIT", createdat=DAY,
                merchantid="PM-00CR1", accountid="a", paymentmethod="CRYPTO", synced_at=DAY) | more


def test_adjustments_find_their_merchant_and_payment(spark, sources_dir):
    note = "note#PM-00CR2#sub#ref#p2"
    manual = dict(paymentmethod=None, remarks=note)
    root = sources_dir({
        "fx_rates": RATES, "merchants": [dict(id="PM-00CR1"), dict(id="PM-00CR2")],
        "payments": [dict(id="p1", updatedat=DAY), dict(id="p1", updatedat=DAY + dt.timedelta(1))], "settlements": [dict(id="s", transactionid="p2")],
        "ledger_entries": [
            _entry("own ids come first", "Fee", 10.0, **manual),
            _entry("ids from remarks", "FEE_REFUND", 10.0, **manual | dict(merchantid=None, transactionid=None)),
            _entry("unknown ids", "DEPOSIT", 10.0, **manual | dict(merchantid="PM-00CR9", transactionid="gone", remarks="a#b#c")),
            _entry("a cost without rate", "NETWORK_INTERNAL", 10.0, **manual | dict(currency="XYZ")),
            _entry("own payment unknown", "NETWORK_INTERNAL", 4.0, **manual | dict(transactionid="gone")),
            _entry("no adjustment", "FEE", 10.0, remarks="plain note"), _entry("no remarks", "FEE", 10.0)]})
    found = {r["id"]: tuple(r)[1:] for r in jobs.attribute_adjustments(spark, root).collect()}
    assert found == {
        "own ids come first": ("PM-00CR1", "p1", True, 5.0, 5.0),
        "ids from remarks": ("PM-00CR2", "p2", False, 5.0, -5.0),
        "unknown ids": (None, None, True, 5.0, 0.0),
        "a cost without rate": ("PM-00CR1", "p1", True, None, None),
        "own payment unknown": ("PM-00CR1", "p2", True, 2.0, -2.0)}


def test_entries_from_the_close_on_restate_the_month(spark, sources_dir):
    close = dt.datetime(2021, 2, 6)  # five days after the month's end
    root = sources_dir({
        "fx_rates": RATES, "merchants": [dict(id="PM-00CR1", issuerentityid=7), dict(id="PM-00CR2")], "legal_entities": [dict(entityid=7, entityname="Acme")],
        "ledger_entries": [
            _entry("in time", "FEE", 20.0), _entry("cost in time", "NETWORK_INTERNAL", 6.0, synced_at=close - dt.timedelta(microseconds=1)),
            _entry("at the close", "FEE", 8.0, synced_at=close), _entry("late refund", "FEE_REFUND", 2.0, synced_at=close + dt.timedelta(30)),
            _entry("late refund", "FEE_REFUND", 2.0, synced_at=close + dt.timedelta(30)), _entry("no entity", "FEE", 2.0, merchantid="PM-00CR2"),
            _entry("no time", "FEE", 99.0, createdat=None)]})
    found = {r["legal_entity"]: tuple(r)[1:] for r in jobs.legal_entity_month_close(spark, root).collect()}
    january = dt.date(2021, 1, 1)
    assert found == {"Acme": (january, 10.0, 3.0, 7.0, 3.0, 10.0, 2), None: (january, 1.0, 0.0, 1.0, 0.0, 1.0, 0)}

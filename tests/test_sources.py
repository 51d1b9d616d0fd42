"""Reading nested transfer documents, child tables, and stored relations."""

from __future__ import annotations

import json

from paylens.sources import materialize

# A made-up transfer document in the document store's export format.
DOCUMENT = {
    "_id": {"$oid": "64a000000000000000000001"}, "id": "ab" * 32, "merchantId": "PM-00CR00001",
    "amount": "1500000", "decimals": 6, "txHash": "0xfeed", "vendorExternalId": "v-1",
    "addressId": "addr-1", "walletId": "wal-1", "accountId": "acc-1", "currency": "USDT",
    "mainCurrency": "ETH", "isTestnet": False, "isSandbox": False, "direction": "in",
    "provider": "p", "product": "q", "state": "confirmed", "confidence": "high",
    "details": {"sources": [{"address": "S1"}, {"address": "s2"}],
                "destinations": [{"address": "D1"}]},
    "minedTimestamp": {"$date": "2021-03-01T10:00:00.123Z"}, "payment": {"$oid": "64a0000000000000000000ff"},
    "paymentId": "pay-1", "createdAt": {"$date": "2021-03-01T09:59:00Z"},
    "updatedAt": {"$date": "2021-03-01T10:01:00.000Z"}, "__v": 0,
}


def test_materialize_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "2021-01"), ("b", 2, "2021-02")], "k string, v int, month string")
    back = materialize(df, str(tmp_path / "mart"), partition_by=["month"])
    assert sorted(tuple(r) for r in back.select("k", "v", "month").collect()) == \
        [("a", 1, "2021-01"), ("b", 2, "2021-02")]


def test_read_source_formats(spark, tmp_path):
    import datetime as dt

    from paylens.sources import read_source
    from paylens.sources.tables import SCHEMAS

    rows = [("PM-00CR1", "Acme ", 7, "active", dt.datetime(2021, 3, 1, 10)),
            ("PM-00CR2", None, None, "closed", dt.datetime(2021, 3, 2, 11))]
    df = spark.createDataFrame(rows, SCHEMAS["merchants"])
    df.write.option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / "m.csv"))
    df.write.json(str(tmp_path / "m.json"))
    csv = read_source(spark, "merchants", str(tmp_path / "m.csv"), "csv", {"header": "true"})
    js = read_source(spark, "merchants", str(tmp_path / "m.json"), "json")
    for got in (csv, js):
        assert got.schema == SCHEMAS["merchants"]
        assert sorted(got.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_sources_with_reader_options(spark, tmp_path):
    from paylens.sources import Sources
    from paylens.sources.tables import SCHEMAS

    df = spark.createDataFrame([(1, "Entity One", "GB")], SCHEMAS["legal_entities"])
    df.write.option("header", "true").csv(str(tmp_path / "legal_entities.csv"))
    src = Sources(spark, str(tmp_path), "csv", {"header": "true"})
    assert [tuple(r) for r in src.legal_entities.collect()] == [(1, "Entity One", "GB")]

"""Declared schemas of the replicated sources and their readers.

Sources are never read with schema inference: each has a declared ``StructType`` so
that a malformed export fails loudly instead of silently changing types, and so that
Parquet scans prune columns and push filters from the first job on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payments": _schema(
        ("id", S), ("createdat", TS), ("updatedat", TS), ("type", S), ("subtype", S),
        ("status", S), ("sourceamount", D), ("paidamount", D), ("overpaidamount", D),
        ("underpaidamount", D), ("sourcecurrency", S), ("targetamount", D),
        ("targetcurrency", S), ("merchantid", S), ("accountid", S), ("synced_at", TS)),
    "settlements": _schema(
        ("id", S), ("transactionid", S), ("createdat", TS), ("type", S), ("subtype", S),
        ("internalstatus", S), ("amount", D), ("currency", S), ("merchantid", S),
        ("accountid", S)),
    "addresses": _schema(
        ("id", S), ("paymentid", S), ("externalid", S), ("type", S), ("currency", S),
        ("createdat", TS)),
    "chain_txns": _schema(
        ("_id", S), ("id", S), ("merchantId", S), ("amount", S), ("decimals", I),
        ("txHash", S), ("vendorExternalId", S), ("addressId", S), ("walletId", S),
        ("accountId", S), ("currency", S), ("mainCurrency", S), ("isTestnet", B),
        ("isSandbox", B), ("direction", S), ("provider", S), ("product", S),
        ("state", S), ("confidence", S), ("details_sources", T.ArrayType(S, True)),
        ("details_destinations", T.ArrayType(S, True)), ("minedTimestamp", TS),
        ("payment", S), ("paymentId", S), ("createdAt", TS), ("updatedAt", TS),
        ("__v", I)),
    "ledger_entries": _schema(
        ("id", S), ("transactionid", S), ("transactiontype", S), ("amount", D),
        ("currency", S), ("debitcredit", S), ("createdat", TS), ("merchantid", S),
        ("accountid", S), ("paymentmethod", S), ("remarks", S), ("synced_at", TS)),
    "payment_deletions": _schema(("id", S), ("deletedat", TS), ("synced_at", TS)),
    "chain_exports": _schema(("lineid", L), ("exportfile", S), ("landed_at", TS), ("body", S)),
    "fx_rates": _schema(
        ("dateday", T.DateType()), ("basecurrency", S), ("targetcurrency", S),
        ("rate", D), ("rawinverseamount", D)),
    "merchants": _schema(
        ("id", S), ("merchantname", S), ("issuerentityid", L), ("status", S),
        ("createdat", TS)),
    "merchant_routes": _schema(
        ("_sdc_source_key_id", S), ("_sdc_level_0_id", I), ("vendor", S)),
    "legal_entities": _schema(("entityid", L), ("entityname", S), ("country", S)),
    "client_names": _schema(
        ("sourcename", S), ("manual_name", S), ("registered_company_name", S)),
}

# Key columns of the replicated tables: rows that share a key are versions or copies.
KEYS = {
    "payments": "id",
    "settlements": "id",
    "chain_txns": "_id",
    "ledger_entries": "id",
    "addresses": "id",
    "merchants": "id",
    "legal_entities": "entityid",
}


def read_source(spark: SparkSession, name: str, location: str,
                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan one source export at ``location`` with its declared schema.

    ``fmt`` is any Spark batch format (parquet, orc, json, csv); a name registered in
    the catalog can be read with ``fmt="table"``. A malformed value in a text export (CSV
    or JSON) fails the read; ``options={"mode": "PERMISSIVE"}`` reads it as NULL instead.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown source {name!r}")
    if fmt == "table":
        df = spark.table(location)
        return df.select([df[f.name].cast(f.dataType).alias(f.name)
                          for f in SCHEMAS[name].fields])
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(location)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    return read_source(spark, name, f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy access to the sources of one landing folder: ``Sources(spark, root).payments``.

    ``fmt`` and ``options`` select the export format, for example
    ``Sources(spark, root, "csv", {"header": "true"})`` for ``<root>/<source>.csv``.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self._frames: dict[str, DataFrame] = {}

    def replacing(self, **frames: DataFrame) -> Sources:
        """The same sources with other frames for some of them."""
        other = Sources(self.spark, self.root, self.fmt, self.options)
        other._frames = {**self._frames, **frames}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            ext = "parquet" if self.fmt == "parquet" else self.fmt
            self._frames[name] = read_source(
                self.spark, name, f"{self.root}/{name}.{ext}", self.fmt, self.options)
        return self._frames[name]

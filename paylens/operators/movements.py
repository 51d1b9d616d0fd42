"""Payments and settlements as one shape of money movement.

A movement row has 12 columns: id, createdat, type, payment_method, status,
paid_amount, source_amount, sourcecurrency, target_amount, targetcurrency, merchantid
and accountid. Settlements carry one amount and currency on every side; payments take
their paid amount from the status rules below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import day_of, distinct_by_key, latest_per_key
from paylens.rules import DEFAULT_RULES, FULL_PAID_STATUSES, Rules

MOVEMENT_COLUMNS = [
    "id", "createdat", "type", "payment_method", "status", "paid_amount",
    "source_amount", "sourcecurrency", "target_amount", "targetcurrency",
    "merchantid", "accountid",
]


def current_payments(payments: DataFrame) -> DataFrame:
    """Latest replicated version of each payment: greatest updatedat, then synced_at."""
    return latest_per_key(payments, "id", ["updatedat", "synced_at"])


def status_transitions(payments: DataFrame, following: str | None = None) -> DataFrame:
    """Each payment's first version and every later change of its status, in order.

    ``id``, ``changed_at``, ``from_status`` (NULL for the first) and ``to_status``; a column
    named ``following`` may give the time of the payment's next change.
    """
    order = Window.partitionBy("id").orderBy("updatedat", "synced_at")
    versions = distinct_by_key(payments, ["id", "updatedat"], ["synced_at", "status"]).withColumns({
        "_before": F.lag("status").over(order), "_first": F.row_number().over(order) == 1})
    changes = versions.filter(F.col("_first") | ~F.col("status").eqNullSafe(F.col("_before"))).select(
        "id", F.col("updatedat").alias("changed_at"), F.when(~F.col("_first"), F.col("_before")).alias("from_status"),
        F.col("status").alias("to_status"))
    if following is None:
        return changes
    return changes.withColumn(following, F.lead("changed_at").over(Window.partitionBy("id").orderBy("changed_at")))


def keep_merchant_prefix(df: DataFrame, prefix: str = DEFAULT_RULES.merchant_prefix,
                         column: str = "merchantid") -> DataFrame:
    """Keep rows whose merchant id starts with ``prefix`` (case-sensitive; NULL drops).

    ``startswith`` reaches the Parquet scan as a pushed string-prefix filter.
    """
    return df.filter(F.col(column).startswith(prefix))


def classify_payment_method(df: DataFrame, legacy_until=DEFAULT_RULES.legacy_until) -> DataFrame:
    """Add ``payment_method``: invoice, direct, or direct for legacy rows without subtype."""
    sub = F.col("subtype")
    method = (F.when(sub == "invoice", F.lit("invoice"))
              .when(sub == "direct", F.lit("direct"))
              .when(sub.isNull() & (day_of(F.col("createdat")) <= F.lit(legacy_until)),
                    F.lit("direct")))
    return df.withColumn("payment_method", method)


def resolve_paid_amount(df: DataFrame) -> DataFrame:
    """Add ``paid_amount`` from payment method and status; the first matching rule wins.

    Direct payments count their source amount whatever the status; invoices count it
    when paid or credited; over- and underpaid invoices take the greater of the two
    recorded amounts; anything else counts 0. All tests are case-sensitive.
    """
    method, status = F.col("payment_method"), F.col("status")
    paid = (F.when(method == "direct", F.col("sourceamount"))
            .when((method == "invoice") & status.isin(*FULL_PAID_STATUSES), F.col("sourceamount"))
            .when(status == "overpaid", F.greatest("overpaidamount", "paidamount"))
            .when(status == "underpaid", F.greatest("underpaidamount", "paidamount"))
            .otherwise(F.lit(0.0)))
    return df.withColumn("paid_amount", paid.cast("double"))


def normalize_payments(payments: DataFrame, rules: Rules = DEFAULT_RULES,
                       current: bool = False) -> DataFrame:
    """Current payments of in-scope merchants in the movement shape.

    ``current=True`` means ``payments`` already holds one latest version per id.
    """
    latest = payments if current else current_payments(payments)
    kept = keep_merchant_prefix(latest, rules.merchant_prefix)
    shaped = resolve_paid_amount(classify_payment_method(kept, rules.legacy_until))
    return shaped.select(
        "id", "createdat", "type", "payment_method", "status", "paid_amount",
        F.col("sourceamount").alias("source_amount"), "sourcecurrency",
        F.col("targetamount").alias("target_amount"), "targetcurrency",
        "merchantid", "accountid")


def normalize_settlements(settlements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Settlements of in-scope merchants in the movement shape.

    The id is the settlement's ``transactionid`` (the id ledger entries use), the type
    is 'settlement', the method is '' and the status is the lower-cased internal
    status. Rows with equal ``id`` are copies and count once (exact repeats are
    removed); the prefix filter runs first so that it reaches the scan.
    """
    kept = distinct_by_key(keep_merchant_prefix(settlements, rules.merchant_prefix), "id", [
        "transactionid", "createdat", "internalstatus", "amount", "currency", "merchantid", "accountid"])
    amount = F.col("amount").cast("double")
    return kept.select(
        F.col("transactionid").alias("id"), "createdat",
        F.lit(rules.settlement_type).alias("type"), F.lit("").alias("payment_method"),
        F.lower("internalstatus").alias("status"), amount.alias("paid_amount"),
        amount.alias("source_amount"), F.col("currency").alias("sourcecurrency"),
        amount.alias("target_amount"), F.col("currency").alias("targetcurrency"),
        "merchantid", "accountid")


def union_movements(settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """All movements: settlement rows then payment rows, duplicates kept (UNION ALL)."""
    return settlements.select(*MOVEMENT_COLUMNS).unionByName(payments.select(*MOVEMENT_COLUMNS))


def movements(payments: DataFrame, settlements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalised settlements stacked on normalised current payments."""
    return union_movements(normalize_settlements(settlements, rules),
                           normalize_payments(payments, rules))

"""Revenue aggregation: bucket sums, gross, cost and net, and the ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.rules import COST_TYPES, ENTRY_TYPES, GROSS_MINUS_GBP, GROSS_PLUS_GBP, bucket_column

BUCKETS = [bucket_column(t) for t in ENTRY_TYPES]


def bucket_sums() -> list[Column]:
    """Sum of each GBP bucket, skipping NULLs (NULL when all are NULL)."""
    return [F.sum(b).alias(b) for b in BUCKETS]


def gross_gbp(zero_nulls: bool = False) -> Column:
    """Gross revenue from bucket columns; any NULL part gives NULL unless ``zero_nulls``."""
    def part(t: str) -> Column:
        c = F.col(bucket_column(t))
        return F.coalesce(c, F.lit(0.0)) if zero_nulls else c

    total = part(GROSS_PLUS_GBP[0])
    for t in GROSS_PLUS_GBP[1:]:
        total = total + part(t)
    for t in GROSS_MINUS_GBP:
        total = total - part(t)
    return total


def cost_gbp(zero_nulls: bool = False) -> Column:
    """Cost from the cost bucket columns."""
    parts = [F.col(bucket_column(t)) for t in COST_TYPES]
    if zero_nulls:
        parts = [F.coalesce(p, F.lit(0.0)) for p in parts]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def with_measures(df: DataFrame, zero_nulls: bool = False) -> DataFrame:
    """Add gross_revenue_in_gbp, cost_in_gbp and net_revenue_in_gbp from bucket sums."""
    return (df.withColumn("gross_revenue_in_gbp", gross_gbp(zero_nulls))
            .withColumn("cost_in_gbp", cost_gbp(zero_nulls))
            .withColumn("net_revenue_in_gbp", F.col("gross_revenue_in_gbp") - F.col("cost_in_gbp")))


def side_counts() -> list[Column]:
    """Credit and debit entry counts (any case of the side)."""
    side = F.upper(F.col("debitcredit"))
    return [F.count(F.when(side == "CREDIT", 1)).alias("credit_entries"),
            F.count(F.when(side == "DEBIT", 1)).alias("debit_entries")]


BY_TRANSACTION = [
    "transactionid", "ledger_createdat", "fee_amount_gbp", "network_fee_amount_gbp",
    "network_fee_coverage_amount_gbp", "topup_external_amount_gbp",
    "transfer_external_amount_gbp", "network_internal_amount_gbp", "fee_refund_amount_gbp",
    "network_fee_refund_amount_gbp", "fx_amount_gbp", "gross_revenue_in_gbp", "cost_in_gbp",
    "net_revenue_in_gbp", "credit_entries", "debit_entries"]


def transaction_sums(buckets: DataFrame) -> DataFrame:
    """Per ledger transaction id: ``BY_TRANSACTION`` and the number of ``entries``."""
    grouped = buckets.groupBy("transactionid").agg(
        F.min("createdat").alias("ledger_createdat"), *bucket_sums(), *side_counts(), F.count(F.lit(1)).alias("entries"))
    return with_measures(grouped).select(*BY_TRANSACTION, "entries")


def total_transactions(parts: DataFrame) -> DataFrame:
    """``transaction_sums`` of several sets of entries as those of all entries together."""
    counts = [F.sum(c).alias(c) for c in ("credit_entries", "debit_entries", "entries")]
    grouped = parts.groupBy("transactionid").agg(F.min("ledger_createdat").alias("ledger_createdat"), *bucket_sums(), *counts)
    return with_measures(grouped).select(*BY_TRANSACTION, "entries")


def revenue_by_transaction(buckets: DataFrame) -> DataFrame:
    """Per ledger transaction id: bucket sums, gross, cost, net, side counts, first time."""
    return transaction_sums(buckets).drop("entries")


# Grouping keys of the reconciliation taken from the payments mart, in mart order.
MART_KEYS = [
    "paymentid", "createdat", "accountid", "transaction_type", "sub_type", "status",
    "deposit_amount_gbp", "deposit_amount", "deposit_currency", "exit_amount_gbp",
    "exit_amount", "exit_currency", "txhash_count", "txhash", "wallet_address",
    "merchantid", "client", "vendor", "legal_entity",
]
# Grouping keys taken from the classified entries.
ENTRY_KEYS = ["transactionid", "paymentid", "subtype", "merchantname"]

# Per-entry measures summed by the reconciliation.
ENTRY_SUMS = BUCKETS + ["gross_revenue_local", "cost_local", "credit_entries", "debit_entries"]


def _greatest(column: str) -> Column:
    # The greatest value via a small distinct set: a hash-based aggregate, where a
    # string max would need a sort-based one. Side currencies have few values.
    return F.array_max(F.collect_set(column))


def preaggregate_entries(entries: DataFrame) -> DataFrame:
    """Entries summed per ledger grouping key before the reconciliation join.

    The join then meets one row per (transaction, remarks fields, name) instead of one
    per entry, which removes hot transaction ids from the join and shrinks its
    shuffle.
    """
    return entries.groupBy(*ENTRY_KEYS).agg(
        F.min("createdat").alias("ledger_createdat"),
        *[F.sum(c).alias(c) for c in ENTRY_SUMS],
        _greatest("credit_currency").alias("credit_currency"),
        _greatest("debit_currency").alias("debit_currency"),
        _greatest("pl_type").alias("pl_type"))


def group_mart_rows(mart: DataFrame) -> DataFrame:
    """Distinct mart rows over the reconciliation keys, with their number of copies.

    Rows are hash-partitioned by payment id first: the grouping is satisfied by that
    partitioning, and the reconciliation join on payment id reuses it instead of
    shuffling the mart a second time. A payment has few mart rows, so no partition
    is hot.
    """
    return (mart.repartition(F.col("paymentid")).groupBy(*MART_KEYS)
            .agg(F.count(F.lit(1)).alias("_copies")))


def reconcile_ledger(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer join of mart rows and entry rows on payment id = transaction id.

    Unmatched payments and unmatched entries both stay. Mart columns are prefixed
    ``pm_`` and the entry grouping keys ``pl_``; other columns keep their names.
    """
    pm = mart.select([F.col(c).alias(f"pm_{c}") if c in MART_KEYS else F.col(c) for c in mart.columns])
    pl = entries.select([F.col(c).alias(f"pl_{c}") if c in ENTRY_KEYS else F.col(c)
                         for c in entries.columns])
    return pm.join(pl, F.col("pm_paymentid") == F.col("pl_transactionid"), "full_outer")


def rollup_ledger(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer reconciliation of the mart with classified entries, grouped by 23 keys.

    Keys are the 19 mart columns in ``MART_KEYS`` (prefixed ``pm_``) and the entry's
    transaction id, remarks payment id, remarks subtype and merchant name (prefixed
    ``pl_``). Measures are the bucket sums, local sums, side counts, earliest entry
    time, the greatest currency per side and the greatest entry label.

    Both sides are grouped before the join: entries per ledger key, mart rows per mart
    key with their number of copies. Each (mart key, ledger key) pair then occurs once
    after the join, so no aggregation follows it; a mart row held n times counts its
    entries n times, as grouping the joined rows would.
    """
    joined = reconcile_ledger(group_mart_rows(mart), preaggregate_entries(entries))
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    keys = [f"pm_{c}" for c in MART_KEYS] + [f"pl_{c}" for c in ENTRY_KEYS]
    scaled = [(F.col(c) * copies).alias(c) for c in ENTRY_SUMS]
    return joined.select(*keys, "ledger_createdat", *scaled, "credit_currency", "debit_currency",
                         "pl_type")


def resolve_labels(rollup: DataFrame) -> DataFrame:
    """Id, type, sub-type and client of reconciled rows, with their fallbacks.

    The id is the entry's transaction id, else the mart's payment id, else the remarks
    payment id; the type is the entry label ('adjustment') else the mart's type;
    sub-type and client prefer the mart's values over the entry's.
    """
    return rollup.withColumns({
        "transactionid": F.coalesce("pl_transactionid", "pm_paymentid", "pl_paymentid"),
        "transaction_type": F.coalesce("pl_type", "pm_transaction_type"),
        "sub_type": F.coalesce("pm_sub_type", "pl_subtype"),
        "client": F.coalesce("pm_client", "pl_merchantname"),
        "datetime": F.coalesce("pm_createdat", "ledger_createdat"),
    })

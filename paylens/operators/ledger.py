"""Profit-and-loss ledger entries: scope, sides, adjustments, GBP buckets, checks.

An entry is a credit or a debit of one amount in one currency, typed by
``transactiontype``. Manual adjustments carry '#'-delimited remarks of the form
``note#merchantid#subtype#ref#paymentid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import distinct_by_key, micros_between, remarks_field
from paylens.operators import fx
from paylens.rules import (
    COST_TYPES,
    CUTOVER_TYPES,
    DEFAULT_RULES,
    ENTRY_TYPES,
    GROSS_MINUS_LOCAL,
    GROSS_PLUS_LOCAL,
    Rules,
    bucket_column,
)

LEDGER_COLUMNS = [
    "id", "transactionid", "transactiontype", "amount", "currency", "debitcredit",
    "createdat", "merchantid", "accountid", "paymentmethod", "remarks", "synced_at",
]


def entry_type() -> Column:
    """The entry type compared case-insensitively."""
    return F.upper(F.col("transactiontype"))


def distinct_entries(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per entry, with the ``columns`` needed: rows with equal ``id`` are copies."""
    return distinct_by_key(ledger, "id", columns)


def real_merchant_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Merchant id present and not a test merchant (case-sensitive prefix)."""
    merchant = F.col("merchantid")
    if rules.recover_merchant:
        merchant = F.coalesce(merchant, remarks_field(F.col("remarks"), 2, rules.remarks_delimiter))
    return merchant.isNotNull() & ~merchant.startswith(rules.test_merchant_prefix)


def crypto_or_manual_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """A crypto payment method, or no method with remarks (a manual entry)."""
    method = F.col("paymentmethod")
    return method.isin(*rules.ledger_methods) | (method.isNull() & F.col("remarks").isNotNull())


def known_transaction_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Transaction id present and not in the excluded list."""
    known = F.col("transactionid").isNotNull()
    if rules.excluded_ids:
        known = known & ~F.col("transactionid").isin(*rules.excluded_ids)
    return known


def cutover_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Network fees and internal network costs count only from the cutover on.

    Unknown (NULL) creation times make the test unknown, and such rows drop.
    """
    before = entry_type().isin(*CUTOVER_TYPES) & (F.col("createdat") < F.lit(rules.cutover.isoformat(" ")).cast("timestamp_ntz"))
    return ~before


def exclude_test_merchants(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop test merchants and entries without merchant id."""
    return ledger.filter(real_merchant_condition(rules))


def keep_crypto_entries(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep crypto entries and manual entries."""
    return ledger.filter(crypto_or_manual_condition(rules))


def exclude_transactions(ledger: DataFrame, rules: Rules = DEFAULT_RULES,
                         excluded: DataFrame | None = None) -> DataFrame:
    """Drop entries without transaction id or with an excluded one.

    ``excluded`` optionally holds a long list of ids (column ``transactionid``), dropped
    by an anti-join instead of an IN list.
    """
    kept = ledger.filter(known_transaction_condition(rules))
    if excluded is not None:
        kept = kept.join(excluded.select("transactionid").distinct(), "transactionid", "left_anti")
    return kept


def apply_revenue_cutover(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop network fee and internal entries created before the cutover."""
    return ledger.filter(cutover_condition(rules))


def scope_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """The revenue scope test; rows where it is unknown (NULL) are dropped by ``filter``."""
    return (real_merchant_condition(rules) & crypto_or_manual_condition(rules)
            & known_transaction_condition(rules) & cutover_condition(rules))


def keep_ledger_scope(ledger: DataFrame, rules: Rules = DEFAULT_RULES,
                      excluded: DataFrame | None = None, columns: Sequence[str] = LEDGER_COLUMNS) -> DataFrame:
    """Entries that count for revenue, one row per id, with their ``columns`` unchanged.

    ``excluded`` optionally holds a long list of transaction ids (column
    ``transactionid``) to drop with an anti-join instead of an IN list.
    """
    kept = exclude_transactions(ledger.filter(scope_condition(rules)), rules, excluded)
    return distinct_entries(kept, columns)


def split_entry_sides(ledger: DataFrame) -> DataFrame:
    """Add side currencies (exact 'CREDIT'/'DEBIT') and 0/1 side counts (any case)."""
    dc = F.col("debitcredit")
    return ledger.withColumns({
        "credit_currency": F.when(dc == "CREDIT", F.col("currency")),
        "debit_currency": F.when(dc == "DEBIT", F.col("currency")),
        "credit_entries": F.when(F.upper(dc) == "CREDIT", F.lit(1)).otherwise(F.lit(0)),
        "debit_entries": F.when(F.upper(dc) == "DEBIT", F.lit(1)).otherwise(F.lit(0)),
    })


def parse_adjustments(ledger: DataFrame, merchants: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read manual adjustments from remarks and look up their merchant's name.

    Adds ``pl_type`` ('adjustment' when remarks hold the delimiter), replaces
    ``merchantid`` by itself or remarks field 2, and adds ``subtype`` (field 3),
    ``paymentid`` (field 5) and, for adjustments only, the ``merchantname`` of the
    merchant whose id equals field 2.
    """
    d = rules.remarks_delimiter
    remarks = F.col("remarks")
    parsed = ledger.withColumns({
        "pl_type": F.when(remarks.contains(d), F.lit(rules.adjustment_type)),
        "_remarks_merchant": remarks_field(remarks, 2, d),
        "subtype": remarks_field(remarks, 3, d),
        "paymentid": remarks_field(remarks, 5, d),
    })
    parsed = parsed.withColumn("merchantid", F.coalesce(F.col("merchantid"), F.col("_remarks_merchant")))
    return lookup_adjustment_merchant(parsed, merchants).drop("_remarks_merchant")


def lookup_adjustment_merchant(parsed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchantname`` of the remarks merchant (``_remarks_merchant``), adjustments only.

    Other rows join on a NULL key and match nothing.
    """
    names = merchants.select(F.col("id").alias("_mid"), F.col("merchantname").alias("merchantname"))
    key = F.when(F.col("pl_type").isNotNull(), F.col("_remarks_merchant"))
    return parsed.join(names, key == F.col("_mid"), "left").drop("_mid")


def attach_amount_gbp(ledger: DataFrame, fx_rates: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``amount_gbp``: the amount at the usable rate of the entry's creation day."""
    return fx.convert_daily(ledger, fx_rates, {"amount_gbp": "amount"}, "currency", "createdat",
                            rules.base_currency)


def bucket_amounts(ledger: DataFrame) -> DataFrame:
    """One GBP column per entry type; FX is signed by side (any case), other types are 0."""
    t = entry_type()
    cols = {}
    for name in ENTRY_TYPES:
        if name == "FX":
            continue
        cols[bucket_column(name)] = F.when(t == name, F.col("amount_gbp")).otherwise(F.lit(0.0))
    cols["fx_amount_gbp"] = signed_fx_amount()
    return ledger.withColumns(cols)


def signed_fx_amount() -> Column:
    """FX entries' GBP amount, plus on credit and minus on debit (any case), else 0."""
    side = F.upper(F.col("debitcredit"))
    signed = (F.when(side == "CREDIT", F.col("amount_gbp"))
              .when(side == "DEBIT", -F.col("amount_gbp")).otherwise(F.lit(0.0)))
    return F.when(entry_type() == "FX", signed).otherwise(F.lit(0.0))


def local_revenue_and_cost(ledger: DataFrame) -> DataFrame:
    """Signed gross revenue and cost in the entry's own currency.

    FX counts only for the exact upper-case sides; TOPUP_EXTERNAL is not counted.
    """
    t, amount, dc = entry_type(), F.col("amount"), F.col("debitcredit")
    gross = (F.when(t.isin(*GROSS_PLUS_LOCAL), amount)
             .when(t.isin(*GROSS_MINUS_LOCAL), -amount)
             .when((t == "FX") & (dc == "CREDIT"), amount)
             .when((t == "FX") & (dc == "DEBIT"), -amount)
             .otherwise(F.lit(0.0)))
    cost = F.when(t.isin(*COST_TYPES), amount).otherwise(F.lit(0.0))
    return ledger.withColumns({"gross_revenue_local": gross, "cost_local": cost})


def classify_entries(ledger: DataFrame, fx_rates: DataFrame, merchants: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scope, adjustments, GBP conversion, buckets, local revenue and sides, per entry."""
    scoped = keep_ledger_scope(ledger, rules, columns=[c for c in LEDGER_COLUMNS if c != "synced_at"])
    parsed = parse_adjustments(scoped, merchants, rules)
    converted = attach_amount_gbp(parsed, fx_rates, rules)
    return split_entry_sides(local_revenue_and_cost(bucket_amounts(converted)))


# Reason codes of the entry checks, in the order they are tested.
REASON_CODES = ("amount_null", "created_null", "side_invalid", "type_null", "unreferenced")


def validate_entries(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct entries with ``is_valid`` and ``reasons`` (codes joined by ',', or NULL)."""
    side = F.upper(F.col("debitcredit"))
    remarks = F.col("remarks")
    checks = [
        F.col("amount").isNull(),
        F.col("createdat").isNull(),
        F.col("debitcredit").isNull() | ~side.isin("CREDIT", "DEBIT"),
        F.col("transactiontype").isNull() | (F.trim(F.col("transactiontype")) == ""),
        F.col("transactionid").isNull() & (remarks.isNull() | ~remarks.contains(rules.remarks_delimiter)),
    ]
    parts = [F.when(c, F.lit(code)) for c, code in zip(checks, REASON_CODES)]
    joined = F.concat_ws(",", *parts)
    reasons = F.when(joined != "", joined)
    return (distinct_entries(ledger).withColumn("reasons", reasons)
            .withColumn("is_valid", F.col("reasons").isNull()))


def orphan_entries(ledger: DataFrame, payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Entries whose transaction id matches no payment id and no settlement transaction id."""
    known = (payments.select(F.col("id").alias("_tid"))
             .unionByName(settlements.select(F.col("transactionid").alias("_tid")))
             .filter(F.col("_tid").isNotNull()).distinct())
    entries = distinct_entries(ledger.filter(F.col("transactionid").isNotNull()))
    return (entries.join(known, F.col("transactionid") == F.col("_tid"), "left_anti")
            .select("id", "transactionid", "merchantid", "transactiontype", "createdat",
                    "amount", "currency"))


def late_arrivals(ledger: DataFrame, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Entries synced more than ``max_lag_seconds`` after creation, with the lag."""
    lag_us = micros_between(F.col("synced_at"), F.col("createdat"))
    entries = distinct_entries(
        ledger.filter(F.col("createdat").isNotNull()
                      & (lag_us > F.lit(max_lag_seconds * 1_000_000))))
    return entries.select("id", "createdat", "synced_at",
                          F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))

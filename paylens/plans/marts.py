"""The payments mart and the revenue mart, composed from the operators.

Stages of the payments mart: normalise and stack movements; roll confirmed chain
transfers up per payment; attach the summary; enrich with the merchant dimension
(client, legal entity, vendor); drop demo clients; convert to GBP at the day's rate.
The revenue mart scopes and classifies ledger entries, reconciles them with the
payments mart by a full outer join, and derives gross, cost and net revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import contains_ci
from paylens.operators import chain, fx, ledger, merchants, movements, revenue
from paylens.rules import DEFAULT_RULES, Rules
from paylens.sources import Sources

PAYMENTS_MART_COLUMNS = [
    "paymentid", "createdat", "transaction_type", "sub_type", "status", "volume",
    "volume_currency", "volume_gbp", "deposit_amount_gbp", "deposit_amount",
    "deposit_currency", "exit_amount_gbp", "exit_amount", "exit_currency", "merchantid",
    "client", "legal_entity", "vendor", "txhash", "txhash_count", "wallet_address",
    "accountid",
]

REVENUE_MART_COLUMNS = [
    "transactionid", "datetime", "ledger_createdat", "gross_revenue_in_gbp", "cost_in_gbp",
    "net_revenue_in_gbp", "fee_amount_gbp", "network_fee_amount_gbp",
    "network_fee_coverage_amount_gbp", "network_internal_amount_gbp", "fee_refund_amount_gbp",
    "network_fee_refund_amount_gbp", "fx_amount_gbp", "gross_revenue_local", "cost_local",
    "currency", "debit_currency", "credit_entries", "debit_entries", "accountid",
    "transaction_type", "sub_type", "status", "deposit_amount_gbp", "deposit_amount",
    "deposit_currency", "exit_amount_gbp", "exit_amount", "exit_currency", "txhash_count",
    "txhash", "wallet_address", "client", "vendor", "legal_entity",
]


def movement_gbp_amounts(moves: DataFrame, fx_rates: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Movements with volume, deposit and exit amounts in GBP at the creation day's rate.

    Volume and deposit use the source currency's rate. The exit amount, in the target
    currency, uses the source currency's inverse amount by default, as the model is
    written; ``exit_fx="target"`` uses the target currency's own rate instead.
    """
    out = fx.attach_daily_rate(moves, fx_rates, "sourcecurrency", "createdat",
                               rules.base_currency, prefix="_src_")
    out = out.withColumns({
        "volume_gbp": F.col("paid_amount") * F.col("_src_rate"),
        "deposit_amount_gbp": F.col("source_amount") * F.col("_src_rate"),
    })
    return convert_exit_amount(out, fx_rates, rules).drop("_src_rate", "_src_inverse")


def convert_exit_amount(df: DataFrame, fx_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``exit_amount_gbp``: the target amount at the source currency's inverse rate.

    ``df`` carries ``_src_inverse`` from the source-currency rate join, so the default
    needs no second join; ``exit_fx="target"`` joins the target currency's own rate.
    """
    if rules.exit_fx == "target":
        out = fx.attach_daily_rate(df, fx_rates, "targetcurrency", "createdat",
                                   rules.base_currency, prefix="_tgt_")
        return out.withColumn("exit_amount_gbp", F.col("target_amount") * F.col("_tgt_rate")) \
            .drop("_tgt_rate", "_tgt_inverse")
    return df.withColumn("exit_amount_gbp", F.col("target_amount") * F.col("_src_inverse"))


def attach_chain_summary(moves: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join of movements with the chain summary on id = paymentid.

    A movement without confirmed transfers keeps a NULL hash count, not 0.
    """
    return (moves.join(summary.withColumnRenamed("paymentid", "_tx_pid"),
                       F.col("id") == F.col("_tx_pid"), "left").drop("_tx_pid"))


def attach_merchant(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join with the merchant dimension (client, legal entity, vendor) on merchant id."""
    dim = dimension.withColumnRenamed("merchantid", "_dim_merchant")
    return df.join(dim, F.col("merchantid") == F.col("_dim_merchant"), "left").drop("_dim_merchant")


def resolve_transaction_type(df: DataFrame) -> DataFrame:
    """``transaction_type``: the top-up mark over the movement type, lower-cased."""
    return df.withColumn("transaction_type", F.lower(F.coalesce(F.col("topup_mark"), F.col("type"))))


def exclude_demo_clients(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose client contains the demo needle in any case; NULL clients stay."""
    return df.filter(~contains_ci(F.col("client"), rules.demo_needle) | F.col("client").isNull())


def payments_mart(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 22-column payments mart.

    Grain follows the model: a payment whose confirmed transfers use both top-up and
    ordinary addresses has one row per mark unless ``merge_topups``; a merchant with n
    routes repeats each payment n times unless ``collapse_vendors``.
    """
    moves = movements.movements(src.payments, src.settlements, rules)
    summary = chain.chain_summary(src.chain_txns, src.addresses, rules)
    dim = merchants.merchant_dimension(src.merchants, src.merchant_routes, src.legal_entities,
                                       src.client_names, rules)
    enriched = exclude_demo_clients(attach_merchant(attach_chain_summary(moves, summary), dim), rules)
    kept = resolve_transaction_type(movement_gbp_amounts(enriched, src.fx_rates, rules))
    return kept.select(
        F.col("id").alias("paymentid"), "createdat", "transaction_type",
        F.col("payment_method").alias("sub_type"), "status",
        F.col("paid_amount").alias("volume"), F.col("sourcecurrency").alias("volume_currency"),
        "volume_gbp", "deposit_amount_gbp", F.col("source_amount").alias("deposit_amount"),
        F.col("sourcecurrency").alias("deposit_currency"), "exit_amount_gbp",
        F.col("target_amount").alias("exit_amount"), F.col("targetcurrency").alias("exit_currency"),
        "merchantid", "client", "legal_entity", "vendor", "txhash", "txhash_count",
        "wallet_address", "accountid")


def ledger_revenue_entries(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scoped ledger entries, converted to GBP and classified, one row per entry."""
    classified = ledger.classify_entries(src.ledger_entries, src.fx_rates, src.merchants, rules)
    return classified.select(
        "id", "transactionid", "transactiontype", "amount", "currency", "debitcredit",
        "createdat", "merchantid", "accountid", "paymentmethod", "pl_type", "merchantname",
        "subtype", "paymentid", "amount_gbp", *revenue.BUCKETS, "gross_revenue_local",
        "cost_local", "credit_currency", "debit_currency", "credit_entries", "debit_entries")


def ledger_rollup(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """The reconciliation grouped by its 23 keys (see ``revenue.rollup_ledger``)."""
    return revenue.rollup_ledger(mart, entries)


def reconciled(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconciled rows with resolved labels and gross, cost and net revenue."""
    return revenue.with_measures(revenue.resolve_labels(revenue.rollup_ledger(mart, entries)))


def revenue_mart(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """The 35-column revenue mart from the payments mart and classified entries.

    A payment without entries keeps NULL measures; an entry without payment keeps
    NULL payment attributes. Nothing is zero-filled.
    """
    r = reconciled(mart, entries)
    return r.select(
        "transactionid", "datetime", "ledger_createdat", "gross_revenue_in_gbp", "cost_in_gbp",
        "net_revenue_in_gbp", "fee_amount_gbp", "network_fee_amount_gbp",
        "network_fee_coverage_amount_gbp", "network_internal_amount_gbp", "fee_refund_amount_gbp",
        "network_fee_refund_amount_gbp", "fx_amount_gbp", "gross_revenue_local", "cost_local",
        F.col("credit_currency").alias("currency"), "debit_currency",
        F.col("credit_entries").cast("bigint").alias("credit_entries"),
        F.col("debit_entries").cast("bigint").alias("debit_entries"),
        F.col("pm_accountid").alias("accountid"), "transaction_type", "sub_type",
        F.col("pm_status").alias("status"),
        *[F.col(f"pm_{c}").alias(c) for c in (
            "deposit_amount_gbp", "deposit_amount", "deposit_currency", "exit_amount_gbp",
            "exit_amount", "exit_currency", "txhash_count", "txhash", "wallet_address")],
        "client", F.col("pm_vendor").alias("vendor"), F.col("pm_legal_entity").alias("legal_entity"))

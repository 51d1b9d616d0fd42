"""Chain transfer documents: top-up marks, confirmed transfers and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import base_units_to_decimal, contains_ci, distinct_by_key
from paylens.operators.movements import current_payments
from paylens.rules import DEFAULT_RULES, SETTLED_STATUSES, Rules

# Separator of the hash and wallet lists.
LIST_SEPARATOR = ", "


def distinct_documents(chain_txns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per document, with the ``columns`` needed: rows with equal ``_id`` are copies."""
    return distinct_by_key(chain_txns, "_id", columns)


def mark_topups(addresses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``(id, topup_mark)``: 'Topup' when external id or type contains the needle, any case."""
    hit = (contains_ci(F.col("externalid"), rules.topup_needle)
           | contains_ci(F.col("type"), rules.topup_needle))
    return addresses.select("id", F.when(hit, F.lit(rules.topup_label)).alias("topup_mark"))


def keep_confirmed(chain_txns: DataFrame, rules: Rules = DEFAULT_RULES, require_payment: bool = True,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct documents in the confirmed state (exact text), optionally with a payment id."""
    cond = F.col("state") == rules.confirmed_state
    if require_payment:
        cond = cond & F.col("paymentId").isNotNull()
    return distinct_documents(chain_txns.filter(cond), columns)


def attach_addresses(transactions: DataFrame, addresses: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Left join of each transfer to its address's top-up mark (NULL when unmatched)."""
    marks = mark_topups(addresses, rules).select(F.col("id").alias("_addr_id"), "topup_mark")
    return (transactions.join(marks, F.col("addressId") == F.col("_addr_id"), "left")
            .drop("_addr_id"))


def destination_at_version(transactions: DataFrame) -> DataFrame:
    """Add ``destination``: the destination address at 0-based position ``__v``.

    Absent positions give NULL. The lookup reads the document's own array, which
    replaces a join with the destinations child table.
    """
    return transactions.withColumn("destination", F.get(F.col("details_destinations"), F.col("__v")))


def attach_destination(transactions: DataFrame, destinations: DataFrame) -> DataFrame:
    """Left join with a destinations child table on parent id and position ``__v``."""
    d = destinations.select(F.col("_sdc_source_key__id").alias("_dest_key"),
                            F.col("_sdc_level_0_id").alias("_dest_pos"),
                            F.col("address").alias("destination"))
    return (transactions.join(d, (F.col("_id") == F.col("_dest_key"))
                              & (F.col("__v") == F.col("_dest_pos")), "left")
            .drop("_dest_key", "_dest_pos"))


def _ordered_list(column: str) -> F.Column:
    return F.expr(
        f"listagg({column}, '{LIST_SEPARATOR}') WITHIN GROUP "
        "(ORDER BY txHash ASC NULLS LAST, destination ASC NULLS LAST)")


def rollup_chain_transactions(transfers: DataFrame, merge_topups: bool = False) -> DataFrame:
    """Hash count, hash list and wallet list per (payment, top-up mark), or per payment.

    ``transfers`` holds confirmed documents with ``topup_mark`` and ``destination``.
    Lists take the documents in (hash, destination) order, NULLs last, keep repeats
    and case, and are NULL when nothing is joined. With ``merge_topups`` a payment has
    one row whose mark is 'Topup' if any of its documents is a top-up.
    """
    # Partitioning by payment first lets the grouping and a later join on the payment
    # id share one shuffle; the ordered lists gain nothing from map-side combining.
    transfers = transfers.repartition(F.col("paymentId"))
    keys = [F.col("paymentId").alias("paymentid")]
    aggs = [F.count("txHash").alias("txhash_count"),
            _ordered_list("txHash").alias("txhash"),
            _ordered_list("destination").alias("wallet_address")]
    if merge_topups:
        grouped = transfers.groupBy(*keys).agg(F.max("topup_mark").alias("topup_mark"), *aggs)
    else:
        grouped = transfers.groupBy(*keys, "topup_mark").agg(*aggs)
    return grouped.select("paymentid", "topup_mark", "txhash_count", "txhash", "wallet_address")


def chain_summary(chain_txns: DataFrame, addresses: DataFrame, rules: Rules = DEFAULT_RULES,
                  merge_topups: bool | None = None) -> DataFrame:
    """Confirmed transfers with marks and destinations, rolled up per payment."""
    merge = rules.merge_topups if merge_topups is None else merge_topups
    confirmed = keep_confirmed(chain_txns, rules, columns=["paymentId", "addressId", "txHash", "details_destinations", "__v"])
    marked = destination_at_version(attach_addresses(confirmed, addresses, rules))
    return rollup_chain_transactions(marked, merge)


def chain_amounts(chain_txns: DataFrame) -> DataFrame:
    """Exact decimal value of each distinct document's base-unit amount."""
    docs = distinct_documents(chain_txns)
    return docs.select(F.col("_id").alias("doc_id"), "currency", "amount", "decimals",
                       base_units_to_decimal(F.col("amount"), F.col("decimals")).alias("value"))


def txhash_collisions(chain_txns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hashes held by two or more distinct documents, with payments and confirmed counts."""
    docs = distinct_documents(chain_txns.filter(F.col("txHash").isNotNull()))
    return (docs.groupBy(F.col("txHash").alias("txhash"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.countDistinct("paymentId").alias("payments"),
                 F.count(F.when(F.col("state") == rules.confirmed_state, 1)).alias("confirmed"))
            .filter(F.col("documents") >= 2))


def payments_without_chain(payments: DataFrame, chain_txns: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Settled current payments that no confirmed document points at."""
    paid = current_payments(payments).filter(F.col("status").isin(*SETTLED_STATUSES))
    confirmed_ids = (chain_txns.filter((F.col("state") == rules.confirmed_state)
                                       & F.col("paymentId").isNotNull())
                     .select(F.col("paymentId").alias("_pid")).distinct())
    return (paid.join(confirmed_ids, F.col("id") == F.col("_pid"), "left_anti")
            .select("id", "merchantid", "status", "createdat", "sourcecurrency", "sourceamount"))


def payment_chain_amounts(payments: DataFrame, chain_txns: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each current payment's source amount against its confirmed transfers' total.

    Transfers are summed per (payment, currency) before the join, so a payment with
    many transfers reaches the join as a few rows.
    """
    docs = keep_confirmed(chain_txns, rules, columns=["paymentId", "currency", "amount", "decimals"])
    per_currency = (docs.groupBy(F.col("paymentId").alias("_pid"), F.col("currency").alias("_cur"))
                    .agg(F.sum(base_units_to_decimal(F.col("amount"), F.col("decimals")))
                         .alias("_value"), F.count(F.lit(1)).alias("_docs")))
    current = current_payments(payments).select("id", "sourcecurrency", "sourceamount")
    joined = current.join(per_currency, F.col("id") == F.col("_pid"), "inner")
    same = F.col("_cur") == F.col("sourcecurrency")
    out = (joined.groupBy("id", "sourcecurrency", "sourceamount")
           .agg(F.sum(F.when(same, F.col("_value"))).cast("decimal(38,18)").alias("chain_amount"),
                F.sum(F.when(same, F.lit(0)).otherwise(F.col("_docs"))).cast("bigint")
                .alias("other_currency_docs")))
    return out.withColumn("difference",
                          F.col("chain_amount").cast("double") - F.col("sourceamount"))

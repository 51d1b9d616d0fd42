"""Runnable jobs: each reads the sources under a landing folder and returns one result.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is a
folder holding one Parquet export per source (``<root>/<source>.parquet``). Jobs are
lazy: nothing runs until the caller writes or collects the result, except jobs whose
purpose is to store a table (their docstring says so), iterative graph jobs, and the
few jobs that read one or two scalars back first (the day range of the rate gaps, the
total of the frequent-address summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import distinct_by_key, latest_per_key
from paylens.operators import (accounts, audit, chain, discovery, fx, graph, ledger, matching, merchants, movements, rate_paths,
                               revenue, similar_names, stats, tracing)
from paylens.plans import marts, refresh, reports
from paylens.rules import DEFAULT_RULES, Rules
from paylens.session import apply_job_conf, run_folder, shared_dir
from paylens.sources import (EXPORTED, Sources, flatten_chain_documents, materialize, parse_export_texts, unnest_child,
                             write_table)
from paylens.sources.tables import KEYS, SCHEMAS


def _src(spark: SparkSession, root: str) -> Sources:
    apply_job_conf(spark)
    return Sources(spark, root)


# Marts -------------------------------------------------------------------------------

def payments_mart(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 22-column payments mart."""
    return marts.payments_mart(_src(spark, root), rules)


def ledger_revenue_entries(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scoped ledger entries converted to GBP and classified, one row per entry."""
    return marts.ledger_revenue_entries(_src(spark, root), rules)


def _mart_and_entries(spark: SparkSession, root: str, rules: Rules):
    src = _src(spark, root)
    return marts.payments_mart(src, rules), marts.ledger_revenue_entries(src, rules)


def revenue_mart(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 35-column revenue mart."""
    return marts.revenue_mart(*_mart_and_entries(spark, root, rules))


def ledger_rollup(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The mart-to-ledger reconciliation grouped by its 23 keys, before labels."""
    return marts.ledger_rollup(*_mart_and_entries(spark, root, rules))


def reconciled_labels(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resolved id, type, sub-type and client of reconciled rows with gross, cost and net."""
    r = marts.reconciled(*_mart_and_entries(spark, root, rules))
    return r.select("transactionid", "datetime", "transaction_type", "sub_type", "client",
                    "gross_revenue_in_gbp", "cost_in_gbp", "net_revenue_in_gbp")


def build_marts(spark: SparkSession, root: str, out: str | None = None,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the payments mart, the classified ledger and the revenue mart; report their months.

    The three tables are written under ``out`` (a fresh folder under the shared directory
    by default) as ``payments_mart``, ``ledger_revenue_entries`` and ``revenue_mart``,
    partitioned by calendar month so that reads of a period prune folders; a second run
    replaces them. The revenue mart reads the other two back as stored relations, which
    also cuts the plan's lineage. Returns rows, ids and GBP total per table and month.
    """
    stored = refresh.store_marts(_src(spark, root), out or run_folder(spark, "marts"), rules)
    totals = {"payments_mart": "deposit_amount_gbp", "ledger_revenue_entries": "amount_gbp", "revenue_mart": "net_revenue_in_gbp"}
    return audit.union_all([reports.stored_months(name, df, refresh.MARTS[name][0], totals[name]) for name, df in stored.items()])


def refresh_marts(spark: SparkSession, root: str, since: str = "2021-01-01 00:00:00", stored: str | None = None,
                  out: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bring the stored marts up to date with the rows that arrived from ``since`` on.

    ``stored`` is a folder of ``build_marts`` or of an earlier refresh that covers all rows
    before ``since``; without it, that state is built first. The marts as of now are written
    under ``out``, and only transactions that new rows touch are built anew. Returns how the
    revenue of each of these changed.
    """
    src, out = _src(spark, root), out or run_folder(spark, "marts-refreshed")
    if stored is None:
        stored = run_folder(spark, "marts")
        refresh.store_marts(refresh.sources_before(src, since), stored, rules)
    return refresh.refresh_marts(src, stored, out, since, rules)


# One row per payment: the models' intended grain, with top-up marks merged and the
# vendors of a merchant collapsed into one value.
PER_PAYMENT = Rules(merge_topups=True, collapse_vendors=True)


def payments_mart_per_payment(spark: SparkSession, root: str) -> DataFrame:
    """The payments mart with exactly one row per movement id and source."""
    return marts.payments_mart(_src(spark, root), PER_PAYMENT)


def revenue_mart_per_payment(spark: SparkSession, root: str) -> DataFrame:
    """The revenue mart over the one-row-per-payment mart: no entry is counted twice."""
    return marts.revenue_mart(*_mart_and_entries(spark, root, PER_PAYMENT))


def revenue_bucket_drift(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bucket totals of the revenue mart against the classified entries they come from."""
    mart, entries = _mart_and_entries(spark, root, rules)
    return reports.revenue_bucket_drift(marts.ledger_rollup(mart, entries), entries)


def unconverted_revenue(spark: SparkSession, root: str) -> DataFrame:
    """In-scope entries without a usable rate, per currency and month."""
    return reports.unconverted_revenue(_src(spark, root))


def mart_row_multiplication(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payments that the payments mart repeats, with the reason (top-up marks, routes)."""
    return reports.mart_row_multiplication(marts.payments_mart(_src(spark, root), rules))


def merchant_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly movements, GBP volume, settlements and revenue per merchant."""
    return reports.merchant_monthly_statement(_src(spark, root))


def chain_confirmation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Creation-to-mining latency of confirmed transfers per currency and month."""
    return reports.chain_confirmation_latency(_src(spark, root))


# Chain documents ---------------------------------------------------------------------

def load_chain_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten chain documents (declared schema), store the flat table, and read it back.

    The table is written to ``out``, by default a fresh folder under the session's shared
    checkpoint directory.
    """
    return materialize(flatten_chain_documents(_src(spark, root).chain_txns),
                       out or run_folder(spark, "chain-documents"))


def ingest_chain_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw export lines of nested transfer documents; return the newest version of each.

    Writes under ``out`` (a fresh folder under the shared directory by default) all parsed
    ``lines``, the ``documents``, their address lists as ``sources`` and ``destinations``, and
    ``quarantine`` with every line that is not one complete document.
    """
    out = out or run_folder(spark, "chain-exports")
    lines = materialize(parse_export_texts(_src(spark, root).chain_exports.select("lineid", "body")), f"{out}/lines")
    write_table(lines.filter("NOT is_valid").select("lineid", "body"), f"{out}/quarantine")
    docs = materialize(_newest_documents(lines), f"{out}/documents")
    for side in ("sources", "destinations"):
        write_table(unnest_child(docs, side, "doc_id", "doc_id", "position"), f"{out}/{side}")
    return docs


def _newest_documents(lines: DataFrame) -> DataFrame:
    columns = ["doc_id", "lineid", *EXPORTED[1:]]
    return latest_per_key(lines.filter("is_valid").select(*columns), "doc_id", ["updatedat", "lineid"])


def trace_funds(spark: SparkSession, root: str, start: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every address that money from ``start`` can have reached, when at the earliest, and by which transfer.

    ``start`` defaults to the address that sends in the most confirmed transfers.
    """
    docs = _newest_documents(parse_export_texts(_src(spark, root).chain_exports.select("lineid", "body")))
    transfers = materialize(docs.filter((F.col("state") == rules.confirmed_state) & F.col("minedtimestamp").isNotNull())
                            .select("doc_id", "minedtimestamp", "sources", "destinations"), run_folder(spark, "transfers"))
    return tracing.trace_funds(transfers, start or tracing.busiest_source(transfers) or "")


def chain_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Destination child table of the distinct chain documents."""
    docs = chain.distinct_documents(_src(spark, root).chain_txns)
    return unnest_child(docs, "details_destinations", "_id")


def chain_sources(spark: SparkSession, root: str) -> DataFrame:
    """Source child table of the distinct chain documents."""
    docs = chain.distinct_documents(_src(spark, root).chain_txns)
    return unnest_child(docs, "details_sources", "_id")


def mark_topup_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Top-up mark of every address."""
    return chain.mark_topups(_src(spark, root).addresses)


def chain_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed transfer summary per (payment, top-up mark)."""
    src = _src(spark, root)
    return chain.chain_summary(src.chain_txns, src.addresses, merge_topups=False)


def chain_rollup_per_payment(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed transfer summary with one row per payment."""
    src = _src(spark, root)
    return chain.chain_summary(src.chain_txns, src.addresses, merge_topups=True)


def chain_tx_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal value of each document's base-unit amount."""
    return chain.chain_amounts(_src(spark, root).chain_txns)


def txhash_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Hashes that appear on two or more distinct documents."""
    return chain.txhash_collisions(_src(spark, root).chain_txns)


def payments_without_chain_tx(spark: SparkSession, root: str) -> DataFrame:
    """Settled payments without a confirmed chain transfer."""
    src = _src(spark, root)
    return chain.payments_without_chain(src.payments, src.chain_txns)


def payment_chain_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Payment source amounts against confirmed transfer totals in the same currency."""
    src = _src(spark, root)
    return chain.payment_chain_amounts(src.payments, src.chain_txns).select(
        "id", "sourcecurrency", "sourceamount", "chain_amount", "other_currency_docs", "difference")


def _confirmed_incidence(src: Sources, column: str) -> DataFrame:
    docs = chain.distinct_documents(src.chain_txns.filter(F.col("state") == "confirmed"))
    return (docs.select(F.col("_id").alias("doc"), F.explode(column).alias("node"))
            .filter(F.col("node").isNotNull()))


def wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Source addresses grouped into clusters of addresses spent together."""
    src = _src(spark, root)
    docs = chain.distinct_documents(src.chain_txns).select(
        F.filter("details_sources", lambda a: a.isNotNull()).alias("_srcs"))
    # Each document's sources link to the document's least source: a star, not all pairs.
    inc = docs.select(F.explode("_srcs").alias("node"), F.array_min("_srcs").alias("_least"))
    edges = inc.select(F.col("node").alias("a"), F.col("_least").alias("b"))
    comp = graph.connected_components(inc.select("node"), edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(size, "component").select(
        F.col("node").alias("address"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"))


def address_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of addresses over the confirmed transfer graph."""
    src = _src(spark, root)
    ranks = graph.pagerank(_confirmed_incidence(src, "details_sources"),
                           _confirmed_incidence(src, "details_destinations"))
    return ranks.select(F.col("node").alias("address"), "score")


def frequent_destination_addresses(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    """Destination addresses receiving at least ``phi`` of confirmed transfers, in one pass."""
    dest = _confirmed_incidence(_src(spark, root), "details_destinations")
    hits = stats.heavy_hitters(dest, "node", phi=phi, max_error=min(0.0005, phi / 2))
    return hits.select(F.col("value").alias("address"),
                       F.col("estimate").cast("bigint").alias("transfers"))


# Payments and movements ---------------------------------------------------------------

def current_payments(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every payment."""
    return movements.current_payments(_src(spark, root).payments)


def normalize_settlements(spark: SparkSession, root: str) -> DataFrame:
    """In-scope settlements in the movement shape."""
    return movements.normalize_settlements(_src(spark, root).settlements)


def normalize_payments(spark: SparkSession, root: str) -> DataFrame:
    """In-scope current payments in the movement shape."""
    return movements.normalize_payments(_src(spark, root).payments)


def movements_table(spark: SparkSession, root: str) -> DataFrame:
    """All in-scope movements: settlements then payments."""
    src = _src(spark, root)
    return movements.movements(src.payments, src.settlements)


def payment_gbp_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each movement's volume, deposit and exit amounts in GBP."""
    m = reports.movement_amounts(_src(spark, root))
    return m.select("id", "createdat", "sourcecurrency", "targetcurrency", "volume_gbp",
                    "deposit_amount_gbp", "exit_amount_gbp")


def merchant_clients(spark: SparkSession, root: str) -> DataFrame:
    """One enriched row per merchant."""
    src = _src(spark, root)
    return merchants.merchant_clients(src.merchants, src.merchant_routes, src.legal_entities,
                                      src.client_names)


def client_name_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Merchant names that miss the standardisation sheet only by case or edge spaces."""
    src = _src(spark, root)
    return merchants.client_name_near_misses(src.merchants, src.client_names)


def similar_client_names(spark: SparkSession, root: str, min_similarity: float = 0.55, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merchants missing from the name sheet, with sheet names that share most of their words."""
    src = _src(spark, root)
    shared_dir(spark)
    return similar_names.similar_client_names(src.merchants, src.client_names, rules.client_source, min_similarity)


def payment_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Final statuses per merchant and creation month."""
    return reports.payment_status_funnel(_src(spark, root))


def payment_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes in each payment's version history."""
    return reports.payment_status_transitions(_src(spark, root))


def payment_time_to_final(spark: SparkSession, root: str) -> DataFrame:
    """Time from creation to the final status of each finished payment."""
    return reports.payment_time_to_final(_src(spark, root))


def payment_volume_by_merchant_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily movement counts and GBP volume per merchant."""
    return reports.payment_volume_by_merchant_day(_src(spark, root)).select(
        "merchantid", "day", "movements", "volume_gbp", "unconverted", "settlements")


def vendor_payment_volume(spark: SparkSession, root: str) -> DataFrame:
    """GBP payment volume per vendor."""
    return reports.vendor_payment_volume(_src(spark, root))


def approx_payment_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of GBP volume per merchant."""
    m = reports.movement_amounts(_src(spark, root)).filter(F.col("volume_gbp").isNotNull())
    q = F.percentile_approx("volume_gbp", [0.5, 0.9, 0.99], 10000)
    return (m.groupBy("merchantid").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("merchantid", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Rates -------------------------------------------------------------------------------

def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Currency days without exactly one usable GBP rate."""
    return fx.rate_gaps(_src(spark, root).fx_rates)


def fx_rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rate keys held by more than one row."""
    return fx.rate_conflicts(_src(spark, root).fx_rates)


def asof_gbp_conversion(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Ledger amounts in GBP at the latest usable rate on or before the entry's day."""
    return reports.asof_gbp_conversion(_src(spark, root), max_age_days)


# Ledger ------------------------------------------------------------------------------

def ledger_scope_filter(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger entries that count for revenue."""
    return ledger.keep_ledger_scope(_src(spark, root).ledger_entries, rules)


def split_entry_sides(spark: SparkSession, root: str) -> DataFrame:
    """Side currencies and side counts of every entry."""
    e = ledger.distinct_entries(_src(spark, root).ledger_entries)
    s = ledger.split_entry_sides(e)
    return s.select("id", "credit_currency", "debit_currency", "credit_entries", "debit_entries")


def parse_adjustment_remarks(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment fields read from remarks, with the remarks merchant's name."""
    src = _src(spark, root)
    e = ledger.distinct_entries(src.ledger_entries)
    p = ledger.parse_adjustments(e, src.merchants)
    return p.select("id", "pl_type", "merchantid", "subtype", "paymentid", "merchantname")


def ledger_amount_gbp(spark: SparkSession, root: str) -> DataFrame:
    """Every entry's amount in GBP at its creation day's rate."""
    src = _src(spark, root)
    e = ledger.attach_amount_gbp(ledger.distinct_entries(src.ledger_entries), src.fx_rates)
    return e.select("id", "currency", "createdat", "amount", "amount_gbp")


def ledger_gbp_buckets(spark: SparkSession, root: str) -> DataFrame:
    """GBP amount of each in-scope entry split into one column per entry type."""
    b = reports.ledger_buckets(_src(spark, root))
    return b.select("id", "fee_amount_gbp", "network_fee_amount_gbp",
                    "network_fee_coverage_amount_gbp", "network_internal_amount_gbp",
                    "fee_refund_amount_gbp", "network_fee_refund_amount_gbp",
                    "transfer_external_amount_gbp", "topup_external_amount_gbp", "fx_amount_gbp")


def local_revenue_and_cost(spark: SparkSession, root: str) -> DataFrame:
    """Signed gross revenue and cost of each in-scope entry in its own currency."""
    e = ledger.local_revenue_and_cost(ledger.keep_ledger_scope(_src(spark, root).ledger_entries))
    return e.select("id", "currency", "gross_revenue_local", "cost_local")


def revenue_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Gross, cost and net GBP revenue per ledger transaction id."""
    return revenue.revenue_by_transaction(reports.ledger_buckets(_src(spark, root)))


def revenue_by_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GBP revenue per merchant."""
    return reports.revenue_by_merchant_month(_src(spark, root))


def revenue_by_client_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GBP revenue per standardised client."""
    return reports.revenue_by_client_month(_src(spark, root))


def daily_local_revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily local-currency revenue and cost per currency."""
    return reports.daily_local_revenue_by_currency(_src(spark, root))


def top_merchants_by_net_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by net GBP revenue per month."""
    return reports.top_merchants_by_net_revenue(_src(spark, root), k)


def merchant_running_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily net GBP revenue per merchant with running total."""
    return reports.merchant_running_net_revenue(_src(spark, root))


def take_rate_by_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue as a share of payment volume per merchant and month."""
    return reports.take_rate_by_merchant_month(_src(spark, root))


def currency_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Net ledger flow per currency and day."""
    return reports.currency_exposure_daily(_src(spark, root))


def payment_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Movement ids against in-scope ledger transaction ids."""
    return reports.payment_ledger_reconciliation(_src(spark, root))


def ledger_orphan_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose transaction id matches no payment and no settlement."""
    src = _src(spark, root)
    return ledger.orphan_entries(src.ledger_entries, src.payments, src.settlements)


def late_ledger_arrivals(spark: SparkSession, root: str, max_lag_hours: int = 24) -> DataFrame:
    """Entries synced more than ``max_lag_hours`` after creation."""
    return ledger.late_arrivals(_src(spark, root).ledger_entries, max_lag_hours * 3600)


def ledger_validation_labels(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reasons of every distinct entry (no tables written)."""
    v = ledger.validate_entries(_src(spark, root).ledger_entries)
    return v.select("id", "is_valid", "reasons")


def ledger_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check entries; store valid ones in one table and the others, with their reasons, in another.

    The tables are ``valid`` and ``quarantine`` under ``out`` (a fresh folder under the shared
    checkpoint directory by default). The result reads both back as ``(id, is_valid, reasons)``.
    """
    out = out or run_folder(spark, "ledger-validation")
    checked = ledger.validate_entries(_src(spark, root).ledger_entries).select(*ledger.LEDGER_COLUMNS, "reasons", "is_valid")
    valid = materialize(checked.filter("is_valid").drop("reasons", "is_valid"), f"{out}/valid")
    quarantine = materialize(checked.filter("NOT is_valid").drop("is_valid"), f"{out}/quarantine")
    return (valid.select("id", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reasons"))
            .unionByName(quarantine.select("id", F.lit(False).alias("is_valid"), "reasons")))


def attribute_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Merchant, payment and net revenue effect of every manual adjustment.

    Summing ``net_effect_gbp`` where ``in_revenue`` is false sizes what revenue reports
    leave out.
    """
    return reports.attribute_adjustments(_src(spark, root))


def legal_entity_month_close(spark: SparkSession, root: str, close_days: int = 5) -> DataFrame:
    """Monthly revenue of each legal entity as booked at close, and its later restatement."""
    return reports.legal_entity_month_close(_src(spark, root), close_days)


def revenue_refresh(spark: SparkSession, root: str, since: str = "2021-01-01 00:00:00",
                    stored: str | None = None, out: str | None = None) -> DataFrame:
    """Bring stored revenue per transaction up to date with entries that arrived from ``since`` on.

    ``stored`` is the ``out`` of an earlier refresh that covers all entries before ``since``;
    without it, that state is built first. The refresh reads only the new entries and adds them to
    what is stored, so it can be repeated: ``stored`` stays as it is, and the table as of now is
    written to ``out`` (read it with ``stored_revenue``). Returns each touched transaction's entry
    counts and net revenue before and after.
    """
    buckets, out = reports.ledger_buckets(_src(spark, root)), out or run_folder(spark, "revenue")
    early = refresh.arrived_before(since, "synced_at")
    if stored is None:
        stored = f"{out}-before"
        write_table(revenue.transaction_sums(buckets.filter(early)), stored)
    before, new = spark.read.parquet(stored), buckets.filter(~early)
    after = materialize(refresh.add_entries(before, new), out)
    counts = new.groupBy("transactionid").agg(F.count(F.lit(1)).alias("entries_new"))
    was = before.select("transactionid", F.col("entries").alias("entries_before"), F.col("net_revenue_in_gbp").alias("net_before"))
    return (counts.join(was, "transactionid", "left").join(after, "transactionid")
            .select("transactionid", F.coalesce("entries_before", F.lit(0)).cast("long").alias("entries_before"), "entries_new",
                    "net_before", F.col("net_revenue_in_gbp").alias("net_after")))


def stored_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``revenue_refresh`` wrote to ``path``: revenue per transaction."""
    return spark.read.parquet(path).select(*revenue.BY_TRANSACTION)


def match_orphan_entries(spark: SparkSession, root: str, window_hours: float = 24) -> DataFrame:
    """Entries that refer to nothing, each with the payment it most likely belongs to."""
    src = _src(spark, root)
    orphans = ledger.orphan_entries(src.ledger_entries, src.payments, src.settlements)
    return matching.match_orphans(orphans, movements.current_payments(src.payments), window_hours * 3600)


def cross_rate_conversion(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every entry's amount in GBP through the day's shortest path of rates, and that path."""
    src = _src(spark, root)
    entries = ledger.distinct_entries(src.ledger_entries, ["currency", "amount", "createdat"])
    return (rate_paths.convert_by_paths(entries, src.fx_rates, "amount", "currency", "createdat", rules.base_currency)
            .select("id", "currency", "path", "amount_gbp"))


def ledger_amount_anomalies(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """In-scope entries whose GBP amount is extreme for their merchant and entry type."""
    src = _src(spark, root)
    e = (ledger.attach_amount_gbp(ledger.keep_ledger_scope(src.ledger_entries), src.fx_rates)
         .filter(F.col("amount_gbp").isNotNull())
         .select("id", "merchantid", F.upper("transactiontype").alias("entry_type"), "amount_gbp"))
    out = stats.robust_outliers(e, ["merchantid", "entry_type"], "amount_gbp", threshold)
    return out.select("id", "merchantid", "entry_type", "amount_gbp", "median", "mad", "score")


def approx_accounts_per_merchant_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts and exact entry count per merchant and month."""
    e = _src(spark, root).ledger_entries.filter(
        F.col("merchantid").isNotNull() & F.col("createdat").isNotNull())
    return (e.groupBy("merchantid", F.trunc(F.to_date("createdat"), "month").alias("month"))
            .agg(F.approx_count_distinct("accountid", 0.01).alias("accounts"),
                 F.count(F.lit(1)).alias("entries")))


def account_sessions(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Bursts of ledger activity per account, split where it was quiet for longer than the gap."""
    return accounts.account_sessions(_src(spark, root).ledger_entries, gap_seconds)


def account_sketches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct and returning accounts per month, from small daily summaries stored under ``out``."""
    daily = materialize(accounts.daily_sketches(_src(spark, root).ledger_entries), out or run_folder(spark, "account-sketches"))
    return accounts.monthly_accounts(daily)


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activity span and volumes per account across payments and entries."""
    return reports.account_activity_summary(_src(spark, root))


# Audits ------------------------------------------------------------------------------

def raw_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and distinct keys of each replicated table."""
    src = _src(spark, root)
    frames = [audit.repeat_profile(name, getattr(src, name), KEYS[name]) for name in (
        "payments", "settlements", "chain_txns", "ledger_entries", "addresses")]
    return audit.union_all(frames)


def relationship_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL keys, orphans, repeated parent keys and fan-out of the key relationships."""
    src = _src(spark, root)
    shared_dir(spark)
    # Tables that take part in several relationships are de-duplicated once and their
    # key columns stored, instead of repeating the de-duplication per relationship.
    pay = movements.current_payments(src.payments).select("id", "merchantid").checkpoint(eager=True)
    docs = chain.distinct_documents(src.chain_txns, ["paymentId", "addressId"]).checkpoint(eager=True)
    # Parents are compared as whole rows: two that share a key but differ are what is looked for.
    merch = src.merchants.distinct().select("id", "issuerentityid").checkpoint(eager=True)
    addr, ents = src.addresses.distinct(), src.legal_entities.distinct()
    # Of children only the key columns are read.
    sett = distinct_by_key(src.settlements, "id", ["merchantid"])
    routes = distinct_by_key(src.merchant_routes, ["_sdc_source_key_id", "_sdc_level_0_id"], [])
    entries = ledger.distinct_entries(src.ledger_entries, ["transactionid"])
    specs = [
        ("payment_chain", docs, "paymentId", pay, "id"),
        ("chain_address", docs, "addressId", addr, "id"),
        ("payment_merchant", pay, "merchantid", merch, "id"),
        ("settlement_merchant", sett, "merchantid", merch, "id"),
        ("merchant_route", routes, "_sdc_source_key_id", merch, "id"),
        ("merchant_entity", merch, "issuerentityid", ents, "entityid"),
        ("ledger_payment", entries, "transactionid", pay, "id"),
    ]
    return audit.audit_relationships(specs)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    src = _src(spark, root)
    return {name: getattr(src, name) for name in SCHEMAS}


def discover_relationships(spark: SparkSession, root: str, max_missing: float = 0.05) -> DataFrame:
    """Which columns of the sources refer to which others, judged by their values."""
    return discovery.discover_relationships(_tables(spark, root), max_missing)


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sets of columns that identify a row of each source."""
    return discovery.discover_keys(_tables(spark, root))

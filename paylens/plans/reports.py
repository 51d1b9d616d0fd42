"""Reports built on classified entries, converted movements and the merchant dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paylens.functions import day_of, first_of_month, remarks_field, seconds_between
from paylens.functions import distinct_by_key
from paylens.operators import chain, fx, ledger, merchants, movements, revenue
from paylens.plans.marts import movement_gbp_amounts
from paylens.rules import COST_TYPES, DEFAULT_RULES, GROSS_MINUS_GBP, GROSS_PLUS_GBP, OPEN_STATUSES, Rules
from paylens.sources import Sources


# What the reports need to know of an entry.
_ENTRY = ["transactionid", "transactiontype", "amount", "currency", "debitcredit", "createdat", "merchantid", "synced_at"]


def ledger_buckets(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scoped entries with ``amount_gbp`` and the GBP bucket columns."""
    scoped = ledger.keep_ledger_scope(src.ledger_entries, rules, columns=_ENTRY)
    return ledger.bucket_amounts(ledger.attach_amount_gbp(scoped, src.fx_rates, rules))


def movement_amounts(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Movements with their GBP amounts."""
    moves = movements.movements(src.payments, src.settlements, rules)
    return movement_gbp_amounts(moves, src.fx_rates, rules)


def _monthly_revenue(buckets: DataFrame, keys: list) -> DataFrame:
    grouped = buckets.groupBy(*keys).agg(*revenue.bucket_sums(), F.count(F.lit(1)).alias("entries"))
    return revenue.with_measures(grouped)


def revenue_by_merchant_month(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly gross, cost and net GBP revenue per merchant; NULL times form a NULL month."""
    b = ledger_buckets(src, rules).withColumn("month", first_of_month(F.col("createdat")))
    return _monthly_revenue(b, ["merchantid", "month"]).select(
        "merchantid", "month", "gross_revenue_in_gbp", "cost_in_gbp", "net_revenue_in_gbp",
        "entries")


def revenue_by_client_month(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly revenue per standardised client; unknown merchants give a NULL client."""
    dim = merchants.merchant_clients(src.merchants, src.merchant_routes, src.legal_entities,
                                     src.client_names, rules) \
        .select(F.col("merchantid").alias("_mid"), "client", "is_demo")
    b = (ledger_buckets(src, rules).withColumn("month", first_of_month(F.col("createdat")))
         .join(dim, F.col("merchantid") == F.col("_mid"), "left"))
    grouped = b.groupBy("client", "month").agg(
        *revenue.bucket_sums(), F.countDistinct("merchantid").alias("merchants"),
        F.max(F.coalesce("is_demo", F.lit(False))).alias("is_demo"))
    return revenue.with_measures(grouped).select(
        "client", "month", "gross_revenue_in_gbp", "cost_in_gbp", "net_revenue_in_gbp",
        "merchants", "is_demo")


def daily_local_revenue_by_currency(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily gross revenue and cost per currency in the entries' own units."""
    e = ledger.local_revenue_and_cost(ledger.keep_ledger_scope(src.ledger_entries, rules, columns=_ENTRY))
    return (e.groupBy("currency", day_of(F.col("createdat")).alias("day"))
            .agg(F.sum("gross_revenue_local").alias("gross_revenue_local"),
                 F.sum("cost_local").alias("cost_local"),
                 F.count(F.lit(1)).alias("entries")))


def payment_volume_by_merchant_day(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily movements, GBP volume, unconverted rows and settlements per merchant."""
    m = movement_amounts(src, rules)
    return (m.groupBy("merchantid", day_of(F.col("createdat")).alias("day"))
            .agg(F.count(F.lit(1)).alias("movements"), F.sum("volume_gbp").alias("volume_gbp"),
                 F.count(F.when(F.col("volume_gbp").isNull(), 1)).alias("unconverted"),
                 F.count(F.when(F.col("type") == rules.settlement_type, 1)).alias("settlements")))


def payment_status_funnel(src: Sources) -> DataFrame:
    """Payments per (merchant, creation month, final status) and their share of the month."""
    cur = movements.current_payments(src.payments)
    counts = (cur.groupBy("merchantid", first_of_month(F.col("createdat")).alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("payments")))
    total = F.sum("payments").over(Window.partitionBy("merchantid", "month"))
    return counts.withColumn("share", F.col("payments") / total)


def top_merchants_by_net_revenue(src: Sources, k: int = 10, rules: Rules = DEFAULT_RULES,
                                 salt_buckets: int = 16) -> DataFrame:
    """The ``k`` merchants with the highest net GBP revenue per month.

    Ranking runs in two steps: first within (month, merchant hash bucket), keeping
    the top ``k`` of each bucket, then within the month over at most
    ``k * salt_buckets`` rows, so no task ranks all merchants of a month.
    """
    r = revenue_by_merchant_month(src, rules).filter(
        F.col("month").isNotNull() & F.col("merchantid").isNotNull()
        & F.col("net_revenue_in_gbp").isNotNull())
    order = [F.col("net_revenue_in_gbp").desc(), F.col("merchantid").asc()]
    salted = r.withColumn("_salt", F.pmod(F.xxhash64("merchantid"), F.lit(salt_buckets)))
    pre = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("month", "_salt").orderBy(*order)))
           .filter(F.col("_r") <= k))
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "merchantid", "net_revenue_in_gbp")


def merchant_running_net_revenue(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily net GBP revenue per merchant and its running total (NULL sums count as 0)."""
    b = ledger_buckets(src, rules).filter(F.col("createdat").isNotNull())
    daily = revenue.with_measures(
        b.groupBy("merchantid", day_of(F.col("createdat")).alias("day")).agg(*revenue.bucket_sums()),
        zero_nulls=True)
    running = F.sum("net_revenue_in_gbp").over(
        Window.partitionBy("merchantid").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("merchantid", "day", "net_revenue_in_gbp",
                        running.alias("cumulative_net"))


def vendor_payment_volume(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """GBP volume per vendor, counting a movement once per distinct vendor of its merchant.

    Movements are summed per merchant first, so the join with vendors meets one row
    per merchant instead of one per movement.
    """
    per_merchant = movement_amounts(src, rules).groupBy("merchantid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("volume_gbp").alias("_v"))
    vendors = (src.merchant_routes.filter(F.col("vendor").isNotNull())
               .select(F.col("_sdc_source_key_id").alias("_mid"), "vendor").distinct())
    j = per_merchant.join(vendors, F.col("merchantid") == F.col("_mid"), "left")
    return j.groupBy("vendor").agg(
        F.sum("_n").cast("bigint").alias("movements"), F.sum("_v").alias("volume_gbp"),
        F.countDistinct("merchantid").alias("merchants"))


def take_rate_by_merchant_month(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gross GBP revenue over GBP payment volume per merchant and month."""
    rev = revenue_by_merchant_month(src, rules).select(
        F.col("merchantid").alias("_rm"), F.col("month").alias("_rmo"), "gross_revenue_in_gbp")
    vol = (payment_volume_by_merchant_day(src, rules)
           .groupBy(F.col("merchantid").alias("_vm"), F.trunc("day", "month").alias("_vmo"))
           .agg(F.sum("volume_gbp").alias("volume_gbp")))
    j = rev.join(vol, F.col("_rm").eqNullSafe(F.col("_vm")) & F.col("_rmo").eqNullSafe(F.col("_vmo")),
                 "full_outer")
    vol_c, gross = F.col("volume_gbp"), F.col("gross_revenue_in_gbp")
    return j.select(
        F.coalesce("_rm", "_vm").alias("merchantid"), F.coalesce("_rmo", "_vmo").alias("month"),
        "gross_revenue_in_gbp", "volume_gbp",
        F.when(vol_c.isNotNull() & (vol_c != 0) & gross.isNotNull(), gross / vol_c).alias("take_rate"))


def currency_exposure_daily(src: Sources) -> DataFrame:
    """Credits, debits and net flow per currency and day in the currency's own units."""
    side = F.upper(F.col("debitcredit"))
    e = ledger.distinct_entries(src.ledger_entries.filter(
        side.isin("CREDIT", "DEBIT") & F.col("amount").isNotNull() & F.col("createdat").isNotNull()))
    side = F.upper(F.col("debitcredit"))
    out = (e.groupBy("currency", day_of(F.col("createdat")).alias("day"))
           .agg(F.sum(F.when(side == "CREDIT", F.col("amount")).otherwise(F.lit(0.0))).alias("credits"),
                F.sum(F.when(side == "DEBIT", F.col("amount")).otherwise(F.lit(0.0))).alias("debits"),
                F.count(F.lit(1)).alias("entries")))
    return out.select("currency", "day", "credits", "debits",
                      (F.col("credits") - F.col("debits")).alias("net"), "entries")


def account_activity_summary(src: Sources) -> DataFrame:
    """First and last activity, payment and entry counts, and merchants per account."""
    p = movements.current_payments(src.payments).select(
        "accountid", "createdat", "merchantid", F.lit(1).alias("_p"), F.lit(0).alias("_e"))
    e = ledger.distinct_entries(src.ledger_entries).select(
        "accountid", "createdat", "merchantid", F.lit(0).alias("_p"), F.lit(1).alias("_e"))
    both = p.unionByName(e).filter(F.col("accountid").isNotNull())
    return both.groupBy("accountid").agg(
        F.sum("_p").cast("bigint").alias("payments"), F.sum("_e").cast("bigint").alias("entries"),
        F.min("createdat").alias("first_seen"), F.max("createdat").alias("last_seen"),
        F.countDistinct("merchantid").alias("merchants"))


def payment_versions(payments: DataFrame) -> DataFrame:
    """Distinct versions of each payment (rows equal in id and updatedat are copies)."""
    return distinct_by_key(payments, ["id", "updatedat"])


def payment_status_transitions(src: Sources) -> DataFrame:
    """The first version of each payment and every later change of status, in order."""
    return movements.status_transitions(src.payments)


def payment_time_to_final(src: Sources) -> DataFrame:
    """Seconds from creation to the first version carrying each payment's final status."""
    v = payment_versions(src.payments)
    w = (Window.partitionBy("id").orderBy("updatedat", "synced_at")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    t = v.select("id", "updatedat", "status", F.last("status").over(w).alias("_final"),
                 F.last("createdat").over(w).alias("_created"))
    agg = t.groupBy("id").agg(
        F.first("_final").alias("final_status"), F.first("_created").alias("_created"),
        F.min(F.when(F.col("status").eqNullSafe(F.col("_final")), F.col("updatedat"))).alias("_at"),
        F.count(F.lit(1)).alias("versions"))
    done = agg.filter(~F.col("final_status").isin(*OPEN_STATUSES))
    return done.select("id", "final_status",
                       seconds_between(F.col("_at"), F.col("_created")).alias("seconds_to_final"),
                       "versions")


def payment_ledger_reconciliation(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per id: movement rows, in-scope entries, and whether both sides, or only one, hold it."""
    m = (movements.movements(src.payments, src.settlements, rules)
         .groupBy(F.col("id").alias("_mid")).agg(F.count(F.lit(1)).alias("movement_rows")))
    e = (ledger.keep_ledger_scope(src.ledger_entries, rules, columns=["transactionid"])
         .groupBy(F.col("transactionid").alias("_eid")).agg(F.count(F.lit(1)).alias("entry_count")))
    j = m.join(e, F.col("_mid") == F.col("_eid"), "full_outer")
    mr = F.coalesce("movement_rows", F.lit(0)).cast("bigint")
    ec = F.coalesce("entry_count", F.lit(0)).cast("bigint")
    status = (F.when((mr > 0) & (ec > 0), F.lit("matched"))
              .when(mr > 0, F.lit("movement_only")).otherwise(F.lit("ledger_only")))
    return j.select(F.coalesce("_mid", "_eid").alias("id"), mr.alias("movement_rows"),
                    ec.alias("entry_count"), status.alias("status"))


def asof_gbp_conversion(src: Sources, max_age_days: int = 7,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger amounts in GBP at the latest usable rate no older than ``max_age_days``."""
    e = ledger.distinct_entries(src.ledger_entries).select("id", "currency", "amount", "createdat")
    out = fx.convert_asof(e, src.fx_rates, "amount", "currency", "createdat", max_age_days,
                          rules.base_currency)
    return out.select("id", "currency", "rate_day", "amount_gbp")


def revenue_bucket_drift(mart: DataFrame, entries: DataFrame) -> DataFrame:
    """Per GBP bucket: total over classified entries against total in the reconciliation.

    ``mart`` is the grouped reconciliation (``ledger_rollup``), which holds every bucket.

    The revenue mart repeats an entry once per mart row of its payment (one per route,
    and per top-up mark), so its totals can exceed the entries' totals; ``drift`` is the
    amount counted more than once. One row per bucket.
    """
    bucket_list = revenue.BUCKETS
    ent = entries.agg(*[F.sum(b).alias(b) for b in bucket_list])
    mrt = mart.agg(*[F.sum(b).alias(b) for b in bucket_list])

    def stacked(df: DataFrame, value: str) -> DataFrame:
        pairs = ", ".join(f"'{b}', {b}" for b in bucket_list)
        return df.selectExpr(f"stack({len(bucket_list)}, {pairs}) as (bucket, {value})")

    joined = stacked(ent, "entries_total").join(stacked(mrt, "mart_total"), "bucket")
    return joined.withColumn("drift", F.col("mart_total") - F.col("entries_total"))


def unconverted_revenue(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope entries that have an amount but no usable rate, per currency and month.

    Such entries drop out of every GBP sum, so this sizes the revenue the reports miss,
    in the entries' own currency.
    """
    e = ledger_buckets(src, rules).filter(F.col("amount").isNotNull() & F.col("amount_gbp").isNull())
    return (e.groupBy("currency", first_of_month(F.col("createdat")).alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount_local"),
                 F.countDistinct("merchantid").alias("merchants")))


def chain_confirmation_latency(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seconds from document creation to mining for confirmed transfers, per currency and month.

    Counts are exact; the median and 90th percentile are approximate (rank error
    below 0.0001 of the group's count), so the groups never gather in one task.
    """
    docs = chain.keep_confirmed(src.chain_txns, rules, require_payment=False).filter(
        F.col("minedTimestamp").isNotNull() & F.col("createdAt").isNotNull())
    lat = docs.select("currency", first_of_month(F.col("createdAt")).alias("month"),
                      seconds_between(F.col("minedTimestamp"), F.col("createdAt")).alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.9], 10000)
    return (lat.groupBy("currency", "month")
            .agg(F.count(F.lit(1)).alias("transfers"), q.alias("_q"), F.max("latency").alias("max_seconds"))
            .select("currency", "month", "transfers", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), "max_seconds"))


def merchant_monthly_statement(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per merchant and month: movements, GBP volume, settlement totals, gross and net revenue.

    Both sides are aggregated to (merchant, month) before the full outer join, so the
    join meets one row per merchant-month from each side.
    """
    moves = movement_amounts(src, rules).withColumn("month", first_of_month(F.col("createdat")))
    settled = F.col("type") == rules.settlement_type
    vol = moves.groupBy("merchantid", "month").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("volume_gbp").alias("volume_gbp"),
        F.count(F.when(settled, 1)).alias("settlements"),
        F.sum(F.when(settled, F.col("volume_gbp"))).alias("settled_gbp"))
    rev = revenue_by_merchant_month(src, rules).select(
        F.col("merchantid").alias("_m"), F.col("month").alias("_mo"), "gross_revenue_in_gbp",
        "net_revenue_in_gbp", "entries")
    j = vol.join(rev, F.col("merchantid").eqNullSafe(F.col("_m")) & F.col("month").eqNullSafe(F.col("_mo")),
                 "full_outer")
    return j.select(
        F.coalesce("merchantid", "_m").alias("merchantid"), F.coalesce("month", "_mo").alias("month"),
        F.coalesce("movements", F.lit(0)).alias("movements"), "volume_gbp",
        F.coalesce("settlements", F.lit(0)).alias("settlements"), "settled_gbp",
        "gross_revenue_in_gbp", "net_revenue_in_gbp",
        F.coalesce("entries", F.lit(0)).alias("entries"))


def mart_row_multiplication(mart: DataFrame) -> DataFrame:
    """Payments with more than one payments-mart row, and what multiplies them.

    ``mart_rows`` counts the payment's rows, ``topup_groups`` its distinct transaction
    types (a payment whose transfers mix top-up and ordinary addresses has two) and
    ``route_rows`` the rows per type (one per route of the merchant).
    """
    per_type = mart.groupBy("paymentid", "transaction_type").agg(F.count(F.lit(1)).alias("_n"))
    return (per_type.groupBy("paymentid")
            .agg(F.sum("_n").cast("bigint").alias("mart_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("topup_groups"),
                 F.max("_n").cast("bigint").alias("route_rows"))
            .filter(F.col("mart_rows") > 1))


def stored_months(name: str, stored: DataFrame, key: str, amount: str) -> DataFrame:
    """Rows, distinct ids and GBP total of a stored mart per ``month``."""
    return (stored.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("ids"),
                                        F.sum(amount).alias("total_gbp"))
            .select(F.lit(name).alias("mart"), "month", "row_count", "ids", "total_gbp"))


def attribute_adjustments(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per manual adjustment: its merchant, payment and effect on net revenue.

    Merchant and payment are the entry's own, or else those named in its remarks, and NULL
    if they do not exist. ``in_revenue`` says whether the revenue scope keeps the entry.
    """
    d = rules.remarks_delimiter
    entries = ledger.attach_amount_gbp(
        ledger.distinct_entries(src.ledger_entries.filter(F.col("remarks").contains(d))), src.fx_rates, rules)
    kind, gbp = ledger.entry_type(), F.col("amount_gbp")
    effect = (F.when(kind.isin(*GROSS_PLUS_GBP), gbp).when(kind.isin(*GROSS_MINUS_GBP, *COST_TYPES), -gbp)
              .otherwise(F.lit(0.0)))
    found = entries.select(
        "id", F.coalesce("merchantid", remarks_field(F.col("remarks"), 2, d)).alias("_merchant"),
        "transactionid", remarks_field(F.col("remarks"), 5, d).alias("_named"),
        F.coalesce(ledger.scope_condition(rules), F.lit(False)).alias("in_revenue"), "amount_gbp",
        effect.alias("net_effect_gbp"))
    # A computed id makes each join shuffle the known ids anew instead of reusing their
    # grouping; only then can adaptive execution split an id with very many adjustments.
    known = (src.payments.select("id").unionByName(src.settlements.select(F.col("transactionid").alias("id")))
             .distinct().select(F.concat("id", F.lit("")).alias("id")))
    return (found.join(src.merchants.select(F.col("id").alias("merchantid")), F.col("_merchant") == F.col("merchantid"), "left")
            .join(known.withColumnRenamed("id", "_own"), F.col("transactionid") == F.col("_own"), "left")
            .join(known.withColumnRenamed("id", "_other"), F.col("_named") == F.col("_other"), "left")
            .select("id", "merchantid", F.coalesce("_own", "_other").alias("paymentid"), "in_revenue", "amount_gbp",
                    "net_effect_gbp"))


def legal_entity_month_close(src: Sources, close_days: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue per legal entity and month at close, ``close_days`` after the month's end, and now.

    Entries that arrived from the close on are late and make up the restatement. Entries are
    summed per merchant before merchants are looked up.
    """
    month = first_of_month(F.col("createdat"))
    close = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    sums = revenue.with_measures(
        ledger_buckets(src, rules).filter(F.col("createdat").isNotNull())
        .groupBy("merchantid", month.alias("month"), (F.col("synced_at") >= close).alias("late"))
        .agg(*revenue.bucket_sums(), F.count(F.lit(1)).alias("entries")), zero_nulls=True)
    entity = merchants.merchant_clients(src.merchants, src.merchant_routes, src.legal_entities, src.client_names,
                                        rules).select("merchantid", "legal_entity")
    total = lambda column, when: F.sum(F.when(when, F.col(column)).otherwise(F.lit(0.0)))
    late, on_time = F.col("late"), ~F.col("late")
    return (sums.join(entity, "merchantid", "left").groupBy("legal_entity", "month")
            .agg(total("gross_revenue_in_gbp", on_time).alias("gross_at_close"),
                 total("cost_in_gbp", on_time).alias("cost_at_close"),
                 total("net_revenue_in_gbp", on_time).alias("net_at_close"),
                 total("net_revenue_in_gbp", late).alias("restatement"),
                 F.sum("net_revenue_in_gbp").alias("net_now"),
                 F.sum(F.when(late, F.col("entries")).otherwise(0)).alias("late_entries")))

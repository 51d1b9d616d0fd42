"""Activity of ledger accounts: bursts between quiet gaps, and counts over any period.

Counts come from sketches: a small summary of each day's accounts is stored once, and summaries
can be united and intersected, so a period is answered without reading the ledger again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import distinct_by_key

# A sketch keeps up to 2^14 hashes (128 kB); counts are then within 2.5% in all but one of a thousand cases.
SKETCH_SIZE = 14


def account_sessions(entries: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """One row per session: ``accountid``, ``started_at``, ``ended_at``, ``entries``, ``transactions``.

    An entry that comes at most ``gap_seconds`` after the account's last one belongs to the
    same session. Entries without time are left out, and copies of an entry count once.
    """
    timed = distinct_by_key(entries.filter(F.col("createdat").isNotNull()), "id", ["accountid", "createdat", "transactionid"])
    # Windows that touch are one session, so an entry exactly at the gap is taken in.
    session = F.session_window("createdat", f"{gap_seconds} seconds")
    return (timed.groupBy("accountid", session)
            .agg(F.min("createdat").alias("started_at"), F.max("createdat").alias("ended_at"), F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("transactionid").alias("transactions"))
            .select("accountid", "started_at", "ended_at", "entries", "transactions"))


def daily_sketches(entries: DataFrame) -> DataFrame:
    """``day`` and a sketch of its ``accounts``, for every day with an entry.

    Repeated entries change nothing, and later days need no earlier ones, so new days can be
    appended to those stored.
    """
    return (entries.filter(F.col("createdat").isNotNull()).groupBy(F.to_date("createdat").alias("day"))
            .agg(F.theta_sketch_agg("accountid", F.lit(SKETCH_SIZE)).alias("accounts")))


def monthly_accounts(sketches: DataFrame) -> DataFrame:
    """Per month: estimates of its ``accounts`` and of those that were there the month before, and ``active_days``."""
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("accounts", F.lit(SKETCH_SIZE)).alias("now"), F.count_distinct("day").alias("active_days"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("now").alias("before"))
    back = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("now", "before"))).otherwise(0)
    return months.join(before, "month", "left").select(
        "month", F.theta_sketch_estimate("now").alias("accounts"), back.cast("long").alias("returning_accounts"), "active_days")

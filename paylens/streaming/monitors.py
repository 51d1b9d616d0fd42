"""Payments to look after: those without a confirmed transfer in time, and those that are stuck.

Versions and transfers arrive late and in any order, weeks late at times, and a report must come
out the same as if they had been in time. A stream-to-stream join or timers behind a watermark
would either drop such rows or wait for weeks. So each monitor stores what it knows of every
payment, and its report is read from there: an alert is there as soon as its time is up, once,
and goes again if a late row shows that nothing was wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions import distinct_by_key
from paylens.operators.movements import status_transitions
from paylens.rules import DEFAULT_RULES, OPEN_STATUSES, Rules
from paylens.streaming.jobs import keep_stream
from paylens.streaming.snapshots import keep_snapshots, read_snapshot

CONFIRMATION_SCHEMA = "id string, createdat timestamp_ntz, confirmed_at timestamp_ntz"
VERSION_SCHEMA = "id string, updatedat timestamp_ntz, synced_at timestamp_ntz, status string"


def watch_confirmations(payments: DataFrame, transfers: DataFrame, target: str, checkpoint: str,
                        rules: Rules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Keep each payment's creation and first confirmed transfer from streams of both.

    Transfers count if they are confirmed and mined. Read the alerts with
    ``read_unconfirmed``.
    """
    mined = transfers.filter((F.col("state") == rules.confirmed_state) & F.col("paymentId").isNotNull() & F.col("minedTimestamp").isNotNull())
    rows = payments.select("id", "createdat").unionByName(
        mined.select(F.col("paymentId").alias("id"), F.col("minedTimestamp").alias("confirmed_at")), allowMissingColumns=True)
    earliest = lambda known: known.groupBy("id").agg(F.min("createdat").alias("createdat"), F.min("confirmed_at").alias("confirmed_at"))
    return keep_stream(rows, keep_snapshots(target, earliest), checkpoint, available_now)


def read_unconfirmed(spark: SparkSession, target: str, wait_seconds: int = 3600) -> DataFrame:
    """Payments without a confirmed transfer ``wait_seconds`` after their creation.

    A transfer mined exactly at ``deadline_at`` is in time; ``confirmed_at`` tells when a late one came.
    """
    deadline = F.timestamp_add("SECOND", F.lit(wait_seconds), F.col("createdat"))
    return (read_snapshot(spark, target, CONFIRMATION_SCHEMA).filter(F.col("createdat").isNotNull())
            .withColumn("deadline_at", deadline).filter("confirmed_at IS NULL OR confirmed_at > deadline_at")
            .select("id", "createdat", "deadline_at", "confirmed_at"))


def watch_statuses(payments: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the status of every version of each payment. Read the stalls with ``read_stalled``."""
    versions = payments.select("id", "updatedat", "synced_at", "status")
    return keep_stream(versions, keep_snapshots(target, lambda known: distinct_by_key(known, ["id", "updatedat"])), checkpoint, available_now)


def read_stalled(spark: SparkSession, target: str, limit_seconds: int = 6 * 3600) -> DataFrame:
    """Stretches of more than ``limit_seconds`` in which a payment stayed in one open status.

    A stretch that no later status ends lasts until the latest change of any payment; its
    ``resolved_at`` is NULL.
    """
    return stalled(read_snapshot(spark, target, VERSION_SCHEMA), limit_seconds)


def stalled(versions: DataFrame, limit_seconds: int = 6 * 3600) -> DataFrame:
    """As ``read_stalled``, over any table of payment versions."""
    now = F.lit(versions.agg(F.max("updatedat").cast("string")).first()[0]).cast("timestamp_ntz")
    ends = F.coalesce(F.col("resolved_at"), now)
    return (status_transitions(versions, following="resolved_at").filter(F.col("to_status").isin(*OPEN_STATUSES))
            .filter(ends > F.timestamp_add("SECOND", F.lit(limit_seconds), F.col("changed_at")))
            .select("id", F.col("changed_at").alias("since"), F.col("to_status").alias("status"), "resolved_at"))

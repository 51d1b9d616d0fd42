"""Pairing rows of two tables that most likely belong together.

Orphaned ledger entries are matched with payments of the same merchant and currency by how
close in time they lie. Of all possible pairs the closest is taken first, then the closest of
those left, and so on. Done one by one this would be endless, so all pairs are taken at once
that are the best choice for both of their sides, and the search widens step by step: close
pairs are settled before wider ones are even formed, which keeps their number small where a
merchant has very many payments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import micros_between
from paylens.session import run_folder
from paylens.sources.sinks import materialize

# The search starts with these fractions of the window.
STEPS = (512, 64, 8, 1)
_PAIR = ["micros", "entry_id", "paymentid"]


def match_orphans(orphans: DataFrame, payments: DataFrame, window_seconds: float = 24 * 3600,
                  steps: tuple[int, ...] = STEPS) -> DataFrame:
    """``entry_id``, ``paymentid`` and ``seconds_apart`` for every match.

    An entry fits a payment of its merchant and currency that is at least as large and was
    created at most ``window_seconds`` before or after it. Pairs rank by the time between
    them, then by entry id, then by payment id. A pair matches unless a better one that
    matches holds its entry or its payment, so no side is used twice. Rows with a missing value in
    any of these columns match nothing.
    """
    spark = orphans.sparkSession
    folder, epoch = run_folder(spark, "orphan-matches"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def side(df: DataFrame, key: str, currency: str, amount: str) -> DataFrame:
        return (df.select(F.col("id").alias(key), "merchantid", F.col(currency).alias("currency"), F.col(amount).alias(amount),
                          micros_between(F.col("createdat"), epoch).alias(f"{key}_at")).dropna())

    entries, paid = side(orphans, "entry_id", "currency", "amount"), side(payments, "paymentid", "sourcecurrency", "sourceamount")
    # Only payments of merchants with orphans matter, in most cases a few of all.
    entries = materialize(entries, f"{folder}/entries")
    paid = materialize(paid.join(entries.select("merchantid", "currency").distinct(), ["merchantid", "currency"], "left_semi"), f"{folder}/payments")
    found: list[DataFrame] = []
    for step in steps:
        band = round(window_seconds * 1_000_000 / step)
        pairs = _pairs(_without(entries, found, "entry_id"), _without(paid, found, "paymentid"), band)
        while True:
            pairs = materialize(pairs, f"{folder}/pairs-{step}-{len(found)}")
            if pairs.isEmpty():
                break
            found.append(materialize(_mutual_best(pairs), f"{folder}/matches-{len(found)}"))
            pairs = _without(_without(pairs, found[-1:], "entry_id"), found[-1:], "paymentid")
    empty = spark.createDataFrame([], "micros long, entry_id string, paymentid string")
    return (reduce(DataFrame.unionByName, found, empty)
            .select("entry_id", "paymentid", (F.col("micros") / F.lit(1_000_000.0)).alias("seconds_apart")))


def _without(df: DataFrame, found: list[DataFrame], key: str) -> DataFrame:
    return df.join(reduce(DataFrame.unionByName, found).select(key), key, "left_anti") if found else df


def _pairs(entries: DataFrame, payments: DataFrame, band: int) -> DataFrame:
    """All pairs that fit and lie at most ``band`` microseconds apart, joined on slots of that length."""
    slot_of = lambda at: F.floor(F.col(at) / max(1, band))
    slot = slot_of("entry_id_at")
    apart = F.abs(F.col("entry_id_at") - F.col("paymentid_at"))
    near = entries.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    return (near.join(payments.withColumn("slot", slot_of("paymentid_at")), ["merchantid", "currency", "slot"])
            .filter((F.col("amount") <= F.col("sourceamount")) & (apart <= band))
            .select(apart.alias("micros"), "entry_id", "paymentid"))


def _mutual_best(pairs: DataFrame) -> DataFrame:
    """Pairs that are the best of both their entry and their payment."""
    best = F.min(F.struct(*_PAIR)).alias("best")
    return pairs.groupBy("entry_id").agg(best).select("best.*").join(pairs.groupBy("paymentid").agg(best).select("best.*"), _PAIR)

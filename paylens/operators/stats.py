"""Order statistics and sketches that stay distributed when one group is very large.

* ``lower_median`` finds the exact lower middle value per group without gathering a
  group into one task: values are counted per (group, value), range-partitioned by
  (group, value) so that a hot group spreads over many tasks, and ranks come from
  per-task running counts plus the counts of earlier tasks.
* ``heavy_hitters`` finds frequent values in one pass with mergeable Misra-Gries
  summaries: each task keeps at most ``k`` counters, so the estimate of a value is
  never high and at most ``N / (k + 1)`` low.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from paylens.session import shared_dir


# Task code of this module travels with the job by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lower_median(df: DataFrame, groups: Sequence[str], value: str,
                 partitions: int | None = None, out: str = "median") -> DataFrame:
    """Exact lower middle value of ``value`` per group (NULL values are ignored).

    For n values the result is the value of rank ``(n + 1) // 2`` in ascending order.
    Returns ``groups + [out, "n"]``.
    """
    g = list(groups)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*g, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    # The task index is stored once, so every later branch reads the same assignment.
    shared_dir(spark)
    ranged = (counts.repartitionByRange(parts, *[F.col(c) for c in g], F.col("_v"))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    # Running count inside each (task, group) slice; a slice never exceeds one task.
    local = ranged.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy("_pid", *g).orderBy("_v")
                                 .rowsBetween(Window.unboundedPreceding, 0)))
    totals = ranged.groupBy("_pid", *g).agg(F.sum("_c").alias("_slice"))
    offsets = (totals.withColumn(
        "_before", F.coalesce(F.sum("_slice").over(
            Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .withColumn("_n", F.sum("_slice").over(Window.partitionBy(*g))))
    ranked = local.join(offsets.select("_pid", *g, "_before", "_n"), ["_pid", *g], "inner")
    target = F.floor((F.col("_n") + 1) / 2)
    rank_hi = F.col("_cum") + F.col("_before")
    rank_lo = rank_hi - F.col("_c")
    return (ranked.filter((rank_hi >= target) & (rank_lo < target))
            .select(*g, F.col("_v").alias(out), F.col("_n").cast("bigint").alias("n")))


def median_absolute_deviation(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: lower median and lower median of absolute deviations from it."""
    g = list(groups)
    med = lower_median(df, g, value)
    dev = (df.filter(F.col(value).isNotNull())
           .join(med.select(*g, "median"), g, "inner")
           .select(*g, F.abs(F.col(value) - F.col("median")).alias("_dev")))
    mad = lower_median(dev, g, "_dev", out="mad").drop("n")
    return med.join(mad, g, "inner")


def robust_outliers(df: DataFrame, groups: Sequence[str], value: str,
                    threshold: float = 10.0) -> DataFrame:
    """Rows whose ``|value - median| / mad`` exceeds ``threshold`` within their group.

    The input is read three times (median, deviations, scoring), so it is stored once
    with a reliable checkpoint; pass only the columns the result needs.
    """
    g = list(groups)
    shared_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    stats = median_absolute_deviation(df, g, value).drop("n")
    scored = (df.filter(F.col(value).isNotNull()).join(stats, g, "inner")
              .filter(F.col("mad") > 0)
              .withColumn("score", F.abs(F.col(value) - F.col("median")) / F.col("mad")))
    return scored.filter(F.col("score") > F.lit(threshold))


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        values = batch["value"]
        seen += len(values)
        merged = counters.add(values.value_counts(), fill_value=0).astype("int64")
        if len(merged) > k:
            cut = merged.nlargest(k + 1).iloc[-1]
            merged = merged - cut
            merged = merged[merged > 0]
        counters = merged
    out = pd.DataFrame({"value": counters.index.astype(object), "count": counters.values,
                        "seen": 0})
    # One extra row carries the task's input size.
    out = pd.concat([out, pd.DataFrame({"value": [None], "count": [0], "seen": [seen]})],
                    ignore_index=True)
    yield out


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.001,
                  max_error: float = 0.0005) -> DataFrame:
    """Values whose frequency is at least ``phi`` of all non-NULL values, in one pass.

    Each task summarises its rows with at most ``k = ceil(1 / max_error)`` counters;
    summed summaries undercount any value by at most ``N / (k + 1) < max_error * N``
    and never overcount. Every value with count >= ``phi * N`` is returned; a value
    with count < ``(phi - max_error) * N`` never is. Returns ``(value, estimate)``.
    """
    k = int(math.ceil(1.0 / max_error))
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("count", T.LongType()),
                           T.StructField("seen", T.LongType())])
    values = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    summaries = values.mapInPandas(lambda it: _misra_gries(it, k), schema)
    # The merged summary holds at most k rows per task; storing it lets the total and
    # the threshold filter read it without a second pass over the input.
    shared_dir(df.sparkSession)
    merged = (summaries.groupBy("value")
              .agg(F.sum("count").alias("estimate"), F.sum("seen").alias("seen"))
              .checkpoint(eager=True))
    total = merged.filter(F.col("value").isNull()).agg(F.sum("seen")).first()[0] or 0
    threshold = phi * total - total / (k + 1)
    return (merged.filter(F.col("value").isNotNull())
            .filter(F.col("estimate") >= F.lit(max(threshold, 1e-12)))
            .select("value", "estimate"))

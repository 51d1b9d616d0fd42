"""Conversion through other currencies, where a day has no direct rate.

The rates of a day are a small graph: a step leads from one currency to another at some
factor. Paths grow backwards from the base currency, one step a round, so that each currency
gets a shortest one. All tables here are bounded by currencies and calendar days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import day_of
from paylens.rules import DEFAULT_RULES
from paylens.session import run_folder
from paylens.sources.sinks import materialize


def rate_steps(fx_rates: DataFrame) -> DataFrame:
    """``day``, ``source``, ``target``, ``factor``: what one unit of source is worth in target.

    A rate gives a step to its base currency, its inverse the step back, unless that step has
    a rate of its own. Repeated rows are one; where a day's rows for two currencies differ,
    none is used. Rows without inverse are not usable.
    """
    clear = (fx_rates.filter(F.col("rawinverseamount").isNotNull()).select("dateday", "basecurrency", "targetcurrency", "rate", "rawinverseamount")
             .distinct().groupBy("dateday", "basecurrency", "targetcurrency")
             .agg(F.count(F.lit(1)).alias("rows"), F.max("rate").alias("rate"), F.max("rawinverseamount").alias("inverse"))
             .filter("rows = 1"))
    there = clear.select("dateday", F.col("targetcurrency").alias("source"), F.col("basecurrency").alias("target"), "rate", F.lit(None).cast("double").alias("inverse"))
    back = clear.select("dateday", F.col("basecurrency").alias("source"), F.col("targetcurrency").alias("target"), F.lit(None).cast("double").alias("rate"), "inverse")
    return (there.unionByName(back).groupBy(F.col("dateday").alias("day"), "source", "target")
            .agg(F.coalesce(F.max("rate"), F.max("inverse")).alias("factor")))


def rate_paths(fx_rates: DataFrame, base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """``day``, ``currency``, ``path`` and ``factor`` for each currency that leads to ``base`` that day.

    ``path`` names the currencies on the way, joined by '>': the fewest steps, then the least
    text. A direct rate is a single step, so it always wins.
    """
    folder = run_folder(fx_rates.sparkSession, "rate-paths")
    steps = materialize(rate_steps(fx_rates).filter((F.col("source") != base) & (F.col("source") != F.col("target"))), f"{folder}/steps")
    way = F.struct(F.concat("source", F.lit(">"), "path").alias("path"), (F.col("factor") * F.col("onward")).alias("factor"))
    paths = [steps.select("day").distinct().select("day", F.lit(base).alias("currency"), F.lit(base).alias("path"), F.lit(1.0).alias("factor"))]
    while True:
        onward = paths[-1].select("day", F.col("currency").alias("target"), "path", F.col("factor").alias("onward"))
        found = (steps.join(onward, ["day", "target"]).groupBy("day", F.col("source").alias("currency"))
                 .agg(F.min(way).alias("way")).select("day", "currency", "way.*"))
        known = reduce(DataFrame.unionByName, paths)
        longer = materialize(found.join(known, ["day", "currency"], "left_anti"), f"{folder}/{len(paths)}-steps")
        if longer.isEmpty():
            return known
        paths.append(longer)


def convert_by_paths(df: DataFrame, fx_rates: DataFrame, amount: str, currency: str, ts: str,
                     base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Add ``path`` and ``amount_gbp``: ``amount`` converted along the shortest path of the day.

    Amounts in ``base`` stay as they are, whatever rates the day has. Without a path, or
    without a time, both are NULL.
    """
    # A computed day makes the join shuffle the paths anew, so that a busy currency-day can be split.
    paths = rate_paths(fx_rates, base).select(F.date_add("day", 0).alias("_day"), F.col("currency").alias("_currency"), "path", "factor")
    own = (F.col(currency) == base) & F.col(ts).isNotNull()
    return (df.join(paths, (F.col(currency) == F.col("_currency")) & (day_of(F.col(ts)) == F.col("_day")), "left")
            .withColumns({"path": F.when(own, F.lit(base)).otherwise(F.col("path")),
                          "amount_gbp": F.col(amount) * F.when(own, 1.0).otherwise(F.col("factor"))})
            .drop("_day", "_currency", "factor"))

"""Daily GBP conversion against the rates view, and checks of the rates themselves.

A usable rate is a row with the base currency, the exact target currency, the exact
day, and a non-NULL inverse amount. Conversion is a single equi-join on (currency,
day) against the usable rates grouped by key, so a key held by two usable rows is
detected and fails the job only when a fact row actually hits it.

The grouped rates hold one row per currency and day. The join carries no broadcast
hint: Spark broadcasts the side when its estimated size, and under adaptive execution
its measured size, is below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise
plans a sort-merge join, so a rates table of any size stays correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paylens.functions import day_of
from paylens.rules import DEFAULT_RULES

DUPLICATE_RATE_MESSAGE = "two usable rates for one currency and day"


def usable_rates(fx_rates: DataFrame, base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Usable rate rows per (currency, day): the rate, the inverse and the row count.

    The result is bounded by currencies times calendar days, whatever the fact data.
    """
    return (fx_rates
            .filter((F.col("basecurrency") == base) & F.col("rawinverseamount").isNotNull())
            .groupBy(F.col("targetcurrency").alias("_fx_currency"),
                     F.col("dateday").alias("_fx_day"))
            .agg(F.max("rate").alias("_fx_rate"),
                 F.max("rawinverseamount").alias("_fx_inverse"),
                 F.count(F.lit(1)).alias("_fx_rows"))
            # A computed day makes a join shuffle the rates anew instead of reusing this
            # grouping; only then can adaptive execution split a busy currency-day.
            .withColumn("_fx_day", F.date_add("_fx_day", 0)))


def _guarded(value: Column) -> Column:
    return F.when(F.col("_fx_rows") > 1, F.raise_error(F.lit(DUPLICATE_RATE_MESSAGE))) \
        .otherwise(value)


def attach_daily_rate(df: DataFrame, fx_rates: DataFrame, currency: str, ts: str,
                      base: str = DEFAULT_RULES.base_currency, prefix: str = "") -> DataFrame:
    """Add ``<prefix>rate`` and ``<prefix>inverse`` of ``currency`` on the day of ``ts``.

    No usable row gives NULL; a key with two usable rows raises when a row matches it.
    """
    rates = usable_rates(fx_rates, base)
    joined = df.join(
        rates,
        (F.col(currency) == F.col("_fx_currency")) & (day_of(F.col(ts)) == F.col("_fx_day")),
        "left")
    return (joined
            .withColumn(f"{prefix}rate", _guarded(F.col("_fx_rate")))
            .withColumn(f"{prefix}inverse", _guarded(F.col("_fx_inverse")))
            .drop("_fx_currency", "_fx_day", "_fx_rate", "_fx_inverse", "_fx_rows"))


def convert_daily(df: DataFrame, fx_rates: DataFrame, amounts: dict[str, str], currency: str,
                  ts: str, base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Multiply each ``amounts`` column by the day's rate: ``{output: input}``."""
    out = attach_daily_rate(df, fx_rates, currency, ts, base, prefix="_conv_")
    for target, source in amounts.items():
        # The rate comes first: with it, a doubtful rate fails even if the amount is NULL.
        out = out.withColumn(target, F.col("_conv_rate") * F.col(source))
    return out.drop("_conv_rate", "_conv_inverse")


def rate_gaps(fx_rates: DataFrame, base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Each currency's days, between the first and last rate day, without one usable rate.

    The day range is two scalars read back to the driver; the grid of currencies times
    days is bounded by the calendar.
    """
    rows = fx_rates.filter(F.col("basecurrency") == base)
    bounds = rows.agg(F.min("dateday").alias("lo"), F.max("dateday").alias("hi")).first()
    per_key = rows.groupBy("targetcurrency", "dateday").agg(
        F.count("rawinverseamount").alias("usable_rows"), F.count(F.lit(1)).alias("rows_any"))
    if bounds is None or bounds["lo"] is None:
        return per_key.limit(0)
    grid = (rows.select("targetcurrency").distinct()
            .select("targetcurrency",
                    F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("dateday")))
    return (grid.join(per_key, ["targetcurrency", "dateday"], "left")
            .select("targetcurrency", "dateday",
                    F.coalesce("usable_rows", F.lit(0)).cast("bigint").alias("usable_rows"),
                    F.coalesce("rows_any", F.lit(0)).cast("bigint").alias("rows_any"))
            .filter(F.col("usable_rows") != 1))


def rate_conflicts(fx_rates: DataFrame) -> DataFrame:
    """Rate keys held by two or more rows, with usable count and rate spread."""
    return (fx_rates.groupBy("dateday", "basecurrency", "targetcurrency")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("rawinverseamount").alias("usable"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .filter(F.col("rows") >= 2))


def asof_rate_table(fx_rates: DataFrame, max_age_days: int = 7,
                    base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Per (currency, day): the latest usable rate day at most ``max_age_days`` before.

    Each usable day covers itself and the following days up to the next usable day or
    the age limit, so the table has at most ``max_age_days + 1`` rows per rate day and
    an entry finds its rate by an equi-join. The window runs per currency over rate
    days only, a set bounded by the calendar.
    """
    usable = usable_rates(fx_rates, base)
    nxt = F.lead("_fx_day").over(Window.partitionBy("_fx_currency").orderBy("_fx_day"))
    last_covered = F.least(F.date_add("_fx_day", max_age_days),
                           F.coalesce(F.date_sub(nxt, 1), F.date_add("_fx_day", max_age_days)))
    return (usable.withColumn("_until", last_covered)
            .select("_fx_currency", F.col("_fx_day").alias("rate_day"), "_fx_rate", "_fx_rows",
                    F.explode(F.sequence("_fx_day", "_until")).alias("_fx_day")))


def convert_asof(df: DataFrame, fx_rates: DataFrame, amount: str, currency: str, ts: str,
                 max_age_days: int = 7, base: str = DEFAULT_RULES.base_currency) -> DataFrame:
    """Add ``rate_day`` and ``amount_gbp`` from the latest usable rate on or before the day."""
    table = asof_rate_table(fx_rates, max_age_days, base)
    joined = df.join(
        table,
        (F.col(currency) == F.col("_fx_currency")) & (day_of(F.col(ts)) == F.col("_fx_day")),
        "left")
    return (joined.withColumn("amount_gbp", _guarded(F.col("_fx_rate")) * F.col(amount))
            .drop("_fx_currency", "_fx_day", "_fx_rate", "_fx_rows"))

"""Scalar column expressions, all JVM-side so that they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision and scale of exact chain amounts.
AMOUNT_PRECISION = 38
AMOUNT_SCALE = 18


def contains_ci(col: Column, needle: str) -> Column:
    """True when ``col`` lower-cased contains ``needle`` lower-cased; NULL for NULL."""
    return F.lower(col).contains(needle.lower())


def remarks_field(col: Column, n: int, delimiter: str = "#") -> Column:
    """The n-th (1-based) ``delimiter``-separated part: '' past the end, NULL for NULL."""
    return F.split_part(col, F.lit(delimiter), F.lit(n))


def day_of(ts: Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(ts)


def first_of_month(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fraction, as a double.

    Computed on the wall-clock values themselves, so the session time zone (and its
    daylight-saving shifts) plays no part.
    """
    return micros_between(later, earlier).cast("double") / F.lit(1_000_000.0)


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def base_units_to_decimal(amount: Column, decimals: Column) -> Column:
    """Exact ``amount / 10**decimals`` for an integer amount held as base-10 text.

    The result is ``DECIMAL(38,18)``. It is NULL when either input is NULL, when the
    text is not all digits, or when the exact value does not fit the type (more than
    20 integer digits, or non-zero digits beyond 18 decimal places). The decimal point
    is placed in the text itself, so no step rounds.
    """
    digits = F.regexp_replace(amount, r"^0+(?=\d)", "")
    ok = amount.rlike(r"\A[0-9]+\z") & decimals.isNotNull()
    # Negative decimals scale up: append zeros.
    up = F.concat(digits, F.repeat(F.lit("0"), F.greatest(-decimals, F.lit(0))))
    # Non-negative decimals: left-pad so that at least one integer digit remains.
    width = F.greatest(F.length(digits), decimals + F.lit(1))
    padded = F.lpad(digits, width, "0")
    int_len = F.length(padded) - decimals
    int_part = F.substring(padded, F.lit(1), int_len)
    frac = F.substring(padded, int_len + F.lit(1), decimals)
    frac_kept = F.substring(frac, F.lit(1), F.lit(AMOUNT_SCALE))
    frac_rest = F.substring(frac, F.lit(AMOUNT_SCALE + 1), F.greatest(decimals, F.lit(1)))
    lossless = F.coalesce(frac_rest.rlike(r"\A0*\z"), F.lit(True))
    down = F.when(lossless, F.concat(int_part, F.lit("."), F.when(frac_kept == "", "0")
                                     .otherwise(frac_kept)))
    text = F.when(decimals < 0, up).otherwise(down)
    dtype = f"decimal({AMOUNT_PRECISION},{AMOUNT_SCALE})"
    return F.when(ok, text.try_cast(dtype)).cast(dtype)

"""Column expressions and small DataFrame helpers shared by the operators."""

from paylens.functions.exprs import (
    base_units_to_decimal,
    contains_ci,
    day_of,
    first_of_month,
    micros_between,
    remarks_field,
    seconds_between,
)
from paylens.functions.frames import (
    distinct_by_key,
    distinct_rows,
    latest_per_key,
)

__all__ = [
    "base_units_to_decimal",
    "contains_ci",
    "day_of",
    "first_of_month",
    "micros_between",
    "remarks_field",
    "seconds_between",
    "distinct_by_key",
    "distinct_rows",
    "latest_per_key",
]

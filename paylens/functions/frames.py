"""DataFrame helpers: de-duplication of replicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats (all columns equal, NULL equal to NULL).

    One hash aggregation over all columns; repeats collapse in the map-side partial
    aggregate before the shuffle.
    """
    return df.dropDuplicates()


def distinct_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are copies.

    Name the ``columns`` that are needed wherever they are known: repeats of these are then
    removed by hashing. Without them, Spark keeps the first value of each column that is used
    later, for which it has to sort if one of them is text.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        return df.dropDuplicates(keys)
    return df.select(*dict.fromkeys([*keys, *columns])).distinct()


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` values per key; exact repeats become one row.

    Rows that tie on the order are copies in the replicated tables, so any of them is the
    latest version. Ranking takes one shuffle by key and one sort, and carries only the
    columns that are used later.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

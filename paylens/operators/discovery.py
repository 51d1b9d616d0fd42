"""What the tables themselves say about their keys and about which columns refer to which."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.session import run_folder
from paylens.sources.sinks import materialize

_INTEGERS = ("tinyint", "smallint", "int", "bigint")
# Longer texts are compared by their SHA-256.
_LONG_TEXT = 64
# Rows on which column sets are tried first: a repeat among them rules a set out for good.
_TRIAL_ROWS = 20_000
# Sets that one job groups by.
_SETS_AT_ONCE = 60


def _value(column: str, kind: str) -> Column:
    """A column's value as text that tells integers, short and long texts apart."""
    text = F.col(column).cast("string")
    if kind in _INTEGERS:
        return F.concat(F.lit("i"), text)
    return F.when(F.length(text) <= _LONG_TEXT, F.concat(F.lit("t"), text)).otherwise(F.concat(F.lit("h"), F.sha2(text, 256)))


def discover_relationships(tables: dict[str, DataFrame], max_missing: float = 0.05) -> DataFrame:
    """Ordered pairs of columns where at most ``max_missing`` of the child's values are absent from the parent.

    Looks at all text and integer columns. Each distinct value is taken once to the set of
    columns that hold it; how often each set occurs then gives all pairs at once, so columns
    are never compared one by one. ``child_values`` counts the child's distinct non-NULL
    values, ``missing_values`` those that the parent lacks.
    """
    columns = [(t, c, kind) for t, df in tables.items() for c, kind in df.dtypes if kind == "string" or kind in _INTEGERS]
    numbers = {(t, c): i for i, (t, c, _) in enumerate(columns)}

    def values(table: str, df: DataFrame) -> DataFrame:
        own = [(c, kind) for t, c, kind in columns if t == table]
        cells = F.array(*[F.struct(F.lit(numbers[table, c]).alias("column"), _value(c, kind).alias("value")) for c, kind in own])
        return df.select(F.explode(cells).alias("cell")).select("cell.*").filter("value IS NOT NULL").distinct()

    held = reduce(DataFrame.unionByName, [values(t, df) for t, df in tables.items()])
    sets = (held.groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
            .groupBy("columns").agg(F.count(F.lit(1)).alias("n")))
    shared = (sets.select("n", "columns", F.explode("columns").alias("child")).select("n", "child", F.explode("columns").alias("parent"))
              .groupBy("child", "parent").agg(F.sum("n").alias("shared")))
    total = shared.filter("child = parent").select("child", F.col("shared").alias("child_values"))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c, _ in columns])
    name = lambda side, part: F.get(names, F.col(side))[part].alias(f"{side}_{part}")
    missing = F.col("child_values") - F.col("shared")
    return (shared.filter("child <> parent").join(total, "child").filter(missing <= max_missing * F.col("child_values"))
            .select(name("child", "table"), name("child", "column"), name("parent", "table"), name("parent", "column"),
                    "child_values", missing.alias("missing_values")))


def _with_repeats(rows: DataFrame, sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those of the column sets in whose columns two of the distinct ``rows`` agree."""
    found = set()
    for at in range(0, len(sets), _SETS_AT_ONCE):
        part = sets[at:at + _SETS_AT_ONCE]
        columns = sorted({c for s in part for c in s})
        bit = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
        by_id = {sum(bit[c] for c in columns if c not in s): s for s in part}  # Spark's number of a grouping set
        repeats = (rows.groupingSets([[F.col(f"`{c}`") for c in s] for s in part], *[F.col(f"`{c}`") for c in columns])
                   .agg(F.count(F.lit(1)).alias("_times"), F.grouping_id().alias("_set")).filter("_times > 1").select("_set").distinct())
        found |= {by_id[r["_set"]] for r in repeats.collect()}
    return found


def smallest_keys(rows: DataFrame) -> list[tuple[str, ...]]:
    """All smallest sets of columns that tell the distinct ``rows`` apart.

    Sets are tried by size, first on a part of the rows: most repeat there, and only the others
    are checked on all rows.
    """
    every = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(max(1, rows.count() // _TRIAL_ROWS)))
    trial = rows.filter(every == 0)
    for size in range(1, len(rows.columns) + 1):
        sets = list(combinations(sorted(rows.columns), size))
        for part in (trial, rows):
            repeated = _with_repeats(part, sets)
            sets = [s for s in sets if s not in repeated]
        if sets:
            return sets
    return []


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table the smallest column sets that identify its distinct rows.

    ``table_name``, ``key_columns`` (in binary order, joined by commas), ``column_count`` and
    ``row_count``. NULL equals NULL. Tables with fewer than two distinct rows have none.
    """
    spark, found = next(iter(tables.values())).sparkSession, []
    folder = run_folder(spark, "discover-keys")
    for name, df in tables.items():
        rows = materialize(df.distinct(), f"{folder}/{name}")
        count = rows.count()
        if count > 1:
            found += [(name, ",".join(key), len(key), count) for key in smallest_keys(rows)]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int, row_count long")

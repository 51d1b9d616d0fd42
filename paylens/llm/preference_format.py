"""Preference pairs for training: one shared prompt and two masked completions.

The chosen and the rejected conversation of a pair mostly begin alike. Their longest common
run of turns is written once as the prompt; what follows becomes the two completions, with
the ranges of characters that count for training: those of the trained role's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIDES = ("chosen", "rejected")


def _written(turns: Column, before: str, after: str) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t, before), t["text"], F.lit(after))), "")


def _opening(turn: Column, before: str) -> Column:
    head, tail = before.split("{role}")
    return F.concat(F.lit(head), turn["role"], F.lit(tail))


def _trained(turns: Column, role: str, before: str, after: str) -> Column:
    """Ranges ``[start, end)`` of the completion's characters that the role wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(s: Column, t: Column) -> Column:
        first = s["at"] + F.length(_opening(t, before))
        last = first + F.length(t["text"]) + len(after)
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(last.alias("at"), F.when(t["role"] == role, F.concat(s["found"], span)).otherwise(s["found"]).alias("found"))

    return F.aggregate(turns, start, step, lambda s: s["found"])


def format_preferences(turns: DataFrame, trained_role: str = "assistant", before: str = "<|{role}|>\n",
                       after: str = "<|end|>\n") -> DataFrame:
    """One row per pair: ``pair_id``, ``shared_turns``, ``prompt``, and for each side the
    completion and its trained ranges of characters.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.
    Turns are equal if role and text are. Turns of one side are ordered by ``turn``, null
    last, then by role and text; exact repeats count as turns. A null role or text is
    empty. If one side has no turns, or both are equal, its completion is empty. Rows
    without ``pair_id``, and of other sides, are left out; other columns are ignored.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    pairs = (turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin(*_SIDES)).groupBy("pair_id")
             .agg(*[F.sort_array(F.collect_list(F.when(F.col("side") == s, turn))).alias(s) for s in _SIDES]))
    same = F.zip_with(*_SIDES, lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    # The first place where the two differ; a missing turn compares as null.
    differs = F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    split = pairs.withColumn("shared_turns", shared).select(
        "pair_id", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"),
        *[rest(s).alias(s) for s in _SIDES])
    return split.select("pair_id", "shared_turns", _written(F.col("prompt"), before, after).alias("prompt"), *[
        c for s in _SIDES for c in (_written(F.col(s), before, after).alias(s),
                                    _trained(F.col(s), trained_role, before, after).alias(f"{s}_trained"))])

"""Mixing sources to target weights by apportioning equal blocks of words.

Each source's target share becomes a whole number of equal blocks by the Sainte-Laguë
rule (the next block goes to the highest quotient of votes over 1, 3, 5, ...), first
among sources, then among the shards of each source. A shard holds its documents in a
seeded order as one run of words and takes its blocks from the start of that run, going
round again if it needs more words than it has. Shards spread a source that holds a third
of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.row_keys import row_key
from paylens.session import shared_dir

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_BEFORE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def apportion(votes: DataFrame, keys: list[str], seats: str, within: list[str] = ()) -> DataFrame:
    """Add ``quota``: the Sainte-Laguë share of ``seats`` by the column ``votes``.

    Apportions separately for each value of ``within``. Ties go to the smaller key. Most
    seats are given at once by rounding with a divisor that is surely too large; the rest,
    no more than one for each row, go to the highest quotients.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, rows = F.sum("votes").over(group), F.count(F.lit(1)).over(group)
    share = F.when(F.col("_total") > 0, F.col("votes") / F.col("_total")).otherwise(0.0)
    start = (votes.withColumn("_total", total).withColumn("_rows", rows)
             .withColumn("_low", F.floor(share * F.greatest(F.col(seats) - F.col("_rows") / 2, F.lit(0)) + 0.5))
             .withColumn("_high", F.floor(share * (F.col(seats) + F.col("_rows") / 2) + 0.5) + 1)
             .withColumn("_left", F.col(seats) - F.sum("_low").over(group)))
    best = Window.partitionBy(*(within or [F.lit(0)])).orderBy(
        F.desc(F.col("votes") / (2 * F.col("_seat") + 1)), *[F.asc_nulls_last(k) for k in keys], "_seat")
    won = (start.filter(F.col("votes") > 0)
           .withColumn("_seat", F.explode(F.sequence("_low", "_high")))
           .withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= F.col("_left"))
           .groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_won")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (start.join(won, same, "left")
            .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
            .select(*votes.columns, "quota"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` in words, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. Targets share
    ``share`` times all words by weight; a source stops at ``most`` times its own words
    and the excess goes to the others by weight. The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    cap = F.lit(most) * F.col("source_size")
    # By the level at which they fill up: below the common level sources are full.
    filled = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, every = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    none = F.lit(0.0)
    level = ((F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), none))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), none)))
    return (totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
            .withColumn("cap", cap).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block: int = 64, shard_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """One row per document with the words that the mix takes of it.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of
    its source), ``taken`` (words, repeats counted), ``passes`` (times the whole text is
    taken) and ``rest`` (words taken once more from its start). A source's taken words
    differ from its target by about one ``block``, or by less than one for each of its shards
    of ``shard_rows`` documents or more. Null and blank texts have size 0 and
    give nothing. Null sources are one source. Rows are drawn by a hash of ``doc_id``, so
    reruns agree; repeated rows count as often as they occur. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(seed), "text").alias("draw")).checkpoint()
    # Only sources of two shards or more, so at most one row for every two shards of all documents.
    large = (sizes.groupBy(F.col("source").alias("_source")).agg(F.floor(F.count(F.lit(1)) / shard_rows).alias("shards"))
             .filter("shards > 1"))
    sizes = (sizes.join(F.broadcast(large), F.col("source").eqNullSafe(F.col("_source")), "left")
             .withColumn("shard", F.pmod(F.xxhash64("draw"), F.coalesce("shards", F.lit(1)))).drop("_source", "shards"))
    targets = source_targets(sizes, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block)
    by_source = apportion(targets.withColumn("votes", F.col("target")).withColumn("blocks", blocks),
                          ["source"], "blocks").drop("votes", "blocks").checkpoint()
    cells = sizes.groupBy("source", "shard").agg(F.sum("size").alias("votes"))
    shared = by_source.select(F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("blocks"))
    by_cell = (apportion(cells.join(shared, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                         ["source", "shard"], "blocks", within=["source"])
               .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target",
                       F.col("votes").alias("cell"),
                       F.least(F.col("quota") * block, F.floor(F.col("votes") * most)).alias("wanted")))
    drawn = Window.partitionBy("source", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(drawn), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    rounds, over = _whole_rounds(F.col("wanted"), F.col("cell"))
    return (sizes.withColumn("start", start).join(by_cell, same)
            .withColumn("passes", rounds)
            .withColumn("rest", F.greatest(F.lit(0), F.least(F.col("size"), over - F.col("start"))))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("rest")).alias("taken"), "passes", "rest"))


def _whole_rounds(wanted: Column, cell: Column) -> tuple[Column, Column]:
    """How often a cell's whole run of words is taken, and how many words beyond that."""
    rounds = F.when(cell > 0, F.floor(wanted / cell)).otherwise(0).cast("long")
    return rounds, (wanted - rounds * cell).cast("long")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: ``docs`` with each text as often as the mix takes it.

    A text taken in part is cut after its last taken word. Needs a ``doc_id`` that is
    unique; rows without one are told apart by their text. Documents without words are
    left out.
    """
    keyed = docs.withColumn("_key", row_key())
    taken = (mix(keyed.select(F.col("_key").alias("doc_id"), "source", "text"), **settings).filter("taken > 0")
             .select(F.col("doc_id").alias("_id"), "passes", "rest"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_BEFORE), F.lit(0)),
                               F.lit(1), F.col("rest").cast("int")), "")
    copies = F.concat(F.array_repeat(F.col("text"), F.col("passes").cast("int")),
                      F.when(F.col("rest") > 0, F.array(cut)).otherwise(F.array().cast("array<string>")))
    return (keyed.join(taken, F.col("_key") == F.col("_id"))
            .withColumn("text", F.explode(copies)).select(*docs.columns))

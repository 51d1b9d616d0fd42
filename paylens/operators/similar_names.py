"""Names that share most of their words, whatever their order, case or punctuation.

Rare words say more than common ones, so each word has a weight, and two names are as similar
as the weight they share is of all they have. Names that reach the limit must share one of
their rarest words: so much of the rest would have to differ otherwise. Only names that meet at
such a word are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(name: Column) -> Column:
    """The distinct runs of letters and digits of any script, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{Nd}]+)"), 1))


def weighted_names(names: DataFrame) -> DataFrame:
    """``name``, its ``words`` with their weights, rarest first, and their ``total``.

    ``names`` holds distinct texts. A word's weight is the logarithm of 1 + N / n, where n of
    the N names have it. Names without words are left out.
    """
    count = names.count()
    held = names.select("name", F.explode(words(F.col("name"))).alias("word"))
    weights = held.groupBy("word").agg(F.log(1 + count / F.count(F.lit(1))).alias("weight"))
    # A struct of weight and word sorts the same way for every name.
    ranked = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)
    return held.join(weights, "word").groupBy("name").agg(ranked.alias("words"), F.sum("weight").alias("total"))


def similar_names(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """All pairs of ``left`` and ``right`` names (column ``name``) with at least ``min_similarity``."""
    spread = weighted_names(left.select("name").union(right.select("name")).distinct()).checkpoint()
    slack = 1 - 1e-9  # sums of weights may differ in their last digits

    def side(names: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
        own = spread.join(names.select("name").distinct(), "name")
        rest = F.sum("w.weight").over(Window.partitionBy("name").orderBy(F.col("at").desc()))
        keys = (own.select("name", "total", F.posexplode("words").alias("at", "w")).withColumn("rest", rest)
                .filter(F.col("rest") >= min_similarity * slack * F.col("total")))
        return (keys.select(F.col("name").alias(prefix), "w.word"),
                own.select(F.col("name").alias(prefix), F.col("words").alias(f"{prefix}_words"), F.col("total").alias(f"{prefix}_total")))

    (left_keys, left_words), (right_keys, right_words) = side(left, "left"), side(right, "right")
    shared = F.aggregate(F.array_intersect("left_words", "right_words"), F.lit(0.0), lambda s, w: s + w["weight"])
    return (left_keys.join(right_keys, "word").select("left", "right").distinct()
            .join(left_words, "left").join(right_words, "right").withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (F.col("left_total") + F.col("right_total") - F.col("shared")))
            .filter(F.col("similarity") >= min_similarity).select("left", "right", "similarity"))


def similar_client_names(merchants: DataFrame, client_names: DataFrame, source: str, min_similarity: float = 0.55) -> DataFrame:
    """Merchants whose name is not in the sheet, with the sheet's names that are similar.

    ``merchantid``, ``manual_name``, ``merchantname`` and ``similarity``; only rows of the
    sheet with this ``source`` count.
    """
    sheet = client_names.filter((F.col("sourcename") == source) & F.col("manual_name").isNotNull()).select(F.col("manual_name").alias("name")).distinct()
    named = merchants.filter(F.col("merchantname").isNotNull()).select(F.col("merchantname").alias("name")).distinct()
    pairs = similar_names(named, sheet, min_similarity).join(sheet.withColumnRenamed("name", "left"), "left", "left_anti")
    return (merchants.join(pairs, F.col("merchantname") == F.col("left"))
            .select(F.col("id").alias("merchantid"), F.col("right").alias("manual_name"), "merchantname", "similarity"))

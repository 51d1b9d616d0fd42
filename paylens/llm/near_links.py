"""Fingerprints within a few bits of each other, found through shared blocks of bits.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least ``m - d`` of
``m`` blocks. Each fingerprint is filed once for every choice of ``m - d`` blocks, and
only fingerprints filed together are compared. ``m`` grows with the number of
fingerprints, so that a file holds few unrelated ones at any size; every ``m`` finds all
pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64


def block_masks(blocks: int, distance: int) -> list[int]:
    """A signed 64-bit mask for every choice of ``blocks - distance`` blocks."""
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def block_count(fingerprints: int, distance: int) -> int:
    """The fewest blocks whose shared bits number four more than the fingerprints need."""
    need = math.log2(max(fingerprints, 2)) + 4
    blocks = distance + 1
    while BITS * (blocks - distance) / blocks < need and blocks < 4 * (distance + 1):
        blocks += 1
    return blocks


def near_links(fingerprints: DataFrame, column: str, distance: int, crowded: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits, a < b.

    ``column`` holds distinct 64-bit integers. Fingerprints that share a block file with
    at most ``crowded`` others are compared with them, which gives every such pair. In
    a more crowded file comparing costs more than looking around: each fingerprint is
    filed under all values at most ``ceil(distance / 2)`` flips away, and those that meet
    at a value are linked to the least one that is at most ``floor(distance / 2)`` flips
    from it. All such links are within the distance, and two fingerprints within the
    distance are connected through a value between them, so the connected groups are the
    same while the work stays in proportion to the number of fingerprints.
    """
    fps = fingerprints.select(F.col(column).alias("fp"))
    masks = block_masks(block_count(fps.count(), distance), distance)
    filed = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("f")).select("fp", "f.choice", "f.bits")
    full = (filed.groupBy("choice", "bits").count().filter(F.col("count") > crowded)
            .select("choice", "bits"))
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= distance
    same = (F.col("x.choice") == F.col("y.choice")) & (F.col("x.bits") == F.col("y.bits"))
    if full.isEmpty():
        return (filed.alias("x").join(filed.alias("y"), same & (F.col("x.fp") < F.col("y.fp")) & near)
                .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")).distinct())
    calm = filed.join(full, ["choice", "bits"], "left_anti")
    pairs = (calm.alias("x").join(calm.alias("y"), same & (F.col("x.fp") < F.col("y.fp")) & near)
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))
    busy = filed.join(full, ["choice", "bits"], "left_semi").select("fp").distinct()
    return pairs.unionByName(_links_by_flips(busy, distance)).distinct()


def _links_by_flips(fps: DataFrame, distance: int) -> DataFrame:
    """Links of ``near_links`` through the values a few flips around each fingerprint."""
    wide, narrow = (distance + 1) // 2, distance // 2
    flips = [sum(1 << b for b in chosen) for k in range(wide + 1)
             for chosen in combinations(range(BITS), k)]
    table = fps.sparkSession.createDataFrame(
        [(f - (1 << BITS) if f >> (BITS - 1) else f, f.bit_count()) for f in flips],
        "flip long, n int")
    around = fps.join(F.broadcast(table)).select(
        "fp", "n", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    centre = (around.filter(F.col("n") <= narrow).groupBy("value").agg(F.min("fp").alias("centre")))
    return (around.join(centre, "value").filter(F.col("fp") != F.col("centre"))
            .select(F.least("fp", "centre").alias("a"), F.greatest("fp", "centre").alias("b")).distinct())

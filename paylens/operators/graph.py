"""Graph algorithms over chain addresses, as iterated DataFrame joins.

* ``connected_components`` labels each node with the least node of its component by
  alternating the large-star and small-star steps of Kiveris et al., "Connected
  Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n)
  rounds and in a handful on address graphs.
* ``pagerank`` runs power iteration over a bipartite incidence form of the graph:
  documents link their sources to their destinations, so the pairs of a document are
  never materialised.

State is stored with reliable checkpoints in the shared folder (every round for the
components, every few chained rounds for PageRank), which keeps plans short and lets a
lost executor's work be recomputed from stored data instead of from the whole
iteration history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import shared_dir


def _store(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` where component is the least node (binary order) of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b`` columns of nodes. Raises
    ``RuntimeError`` if labels still change after ``max_rounds`` rounds.

    The least neighbour of each node is stored before it is joined: a join of stored
    tables can be split by adaptive execution where one node has very many edges.
    """
    shared_dir(nodes.sparkSession)
    e = _store(edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
               .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    least = lambda df: _store(df.groupBy(F.col("hi").alias("_n")).agg(F.min("lo").alias("_m")))
    for _ in range(max_rounds):
        # Large star: every node's larger neighbours attach to its least neighbour.
        large = (e.join(least(e), F.col("lo") == F.col("_n"), "left")
                 .select("hi", F.coalesce(F.least("_m", "lo"), F.col("lo")).alias("lo"))
                 .filter(F.col("hi") != F.col("lo")).distinct())
        large = _store(large)
        # Small star: a node and its smaller neighbours attach to the least of them.
        joined = large.join(least(large), F.col("hi") == F.col("_n"), "inner")
        small = (joined.select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
                 .unionByName(joined.select("hi", F.col("_m").alias("lo")))
                 .filter(F.col("hi") != F.col("lo")).distinct())
        e = _store(small)
        # Converged when every edge points at a root and each node has one parent.
        parents = e.groupBy("hi").agg(F.count(F.lit(1)).alias("_p"))
        moving = parents.filter("_p > 1").count() + e.join(parents.select(F.col("hi").alias("_r")), F.col("lo") == F.col("_r")).count()
        if moving == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds: {moving} edges are not at a root")
    label = e.select(F.col("hi").alias("_node"), F.col("lo").alias("_label"))
    return (nodes.select("node").distinct()
            .join(label, F.col("node") == F.col("_node"), "left")
            .select("node", F.coalesce("_label", "node").alias("component")))


def pagerank(doc_sources: DataFrame, doc_targets: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 500, rounds_per_store: int = 4) -> DataFrame:
    """PageRank of a graph whose edges join every source of a document to every target.

    ``doc_sources`` and ``doc_targets`` hold ``(doc, node)`` incidence rows; a repeated
    row adds weight. Nodes are those on at least one edge; nodes without out-edges
    spread their score uniformly; teleport is uniform. Iterates until the L1 change
    between stored states is below ``tol``, and raises ``RuntimeError`` if that takes more
    than ``max_iter`` rounds. Returns ``(node, score)``, summing to 1.

    What nodes without out-edges spread reaches every node alike, just as teleport does, so it
    only scales all scores. It is left out of the rounds, which then end as soon as the score
    that still flows along edges has run out, and made up for by scaling the sum to 1.
    ``rounds_per_store`` rounds are chained into one plan and then stored with a reliable
    checkpoint.
    """
    spark = doc_sources.sparkSession
    shared_dir(spark)
    # Only documents with at least one source and one target carry edges.
    ns = doc_sources.groupBy("doc").agg(F.count(F.lit(1)).alias("_ns"))
    nt = doc_targets.groupBy("doc").agg(F.count(F.lit(1)).alias("_nt"))
    both = ns.join(nt, "doc", "inner")
    src = _store(doc_sources.join(both.select("doc", "_nt"), "doc", "inner").select("doc", "node", "_nt"))
    dst = _store(doc_targets.join(both.select("doc"), "doc", "inner").select("doc", "node"))
    # Each rank row carries its node's out-weight, so a round needs no extra join.
    out_w = src.groupBy("node").agg(F.sum("_nt").cast("double").alias("_w"))
    nodes = _store(src.select("node").unionByName(dst.select("node")).distinct().join(out_w, "node", "left"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(teleport))
    for done in range(rounds_per_store, max_iter + rounds_per_store, rounds_per_store):
        step = ranks
        for _ in range(rounds_per_store):
            share = step.filter("_w IS NOT NULL").select("node", (F.col("rank") / F.col("_w")).alias("_share"))
            mass = src.join(share, "node").groupBy("doc").agg(F.sum("_share").alias("_mass"))
            income = dst.join(mass, "doc").groupBy("node").agg(F.sum("_mass").alias("_in"))
            step = nodes.join(income, "node", "left").select(
                "node", "_w", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        step = _store(step)
        delta, total = (step.join(ranks.select("node", F.col("rank").alias("_old")), "node")
                        .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum("rank")).first())
        ranks = step
        if delta < tol * total:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("score"))
    raise RuntimeError(f"scores still change by {delta / total:.3g} after {done} rounds")

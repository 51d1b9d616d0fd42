"""Where money can have gone: transfers followed forward in time from one address.

An address passes money on only with transfers mined after it arrived there. Transfers link
their sources and destinations through the document, so no pairs of addresses are formed. Each
round looks only at addresses that money has just reached, or reached earlier than known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import distinct_rows
from paylens.session import run_folder
from paylens.sources.sinks import materialize


def busiest_source(transfers: DataFrame) -> str | None:
    """The address that is a source of the most transfers; of several, the least text."""
    sources = transfers.select("doc_id", F.explode(F.array_distinct("sources")).alias("address")).filter("address IS NOT NULL")
    top = sources.groupBy("address").count().orderBy(F.col("count").desc(), "address").first()
    return top["address"] if top else None


def trace_funds(transfers: DataFrame, start: str) -> DataFrame:
    """``address``, ``arrived_at`` and ``last_doc_id`` for every address that money from ``start`` can reach.

    ``transfers`` has ``doc_id``, ``minedtimestamp`` and the lists ``sources`` and
    ``destinations``. Money leaves ``start`` with any transfer, and every other address with
    those mined later than its earliest arrival; equal times don't count.
    ``last_doc_id`` brought the money at ``arrived_at``, the least id if several did. Transfers without time and
    missing addresses are left out, and ``start`` itself is not returned.
    """
    folder = run_folder(transfers.sparkSession, "trace-funds")
    timed = transfers.filter(F.col("minedtimestamp").isNotNull())

    def side(column: str) -> DataFrame:
        rows = timed.select("doc_id", F.col("minedtimestamp").alias("at"), F.explode(column).alias("address"))
        return materialize(distinct_rows(rows.filter("address IS NOT NULL")), f"{folder}/{column}")

    sources, destinations = side("sources"), side("destinations")
    used = [materialize(sources.filter(F.col("address") == start).select("doc_id"), f"{folder}/transfers-0")]
    arrivals: list[DataFrame] = []
    while True:
        reached = (destinations.join(used[-1], "doc_id", "left_semi").filter(F.col("address") != start)
                   .groupBy("address").agg(F.min("at").alias("since")))
        if arrivals:
            known = reduce(DataFrame.unionByName, arrivals).groupBy("address").agg(F.min("since").alias("_known"))
            reached = reached.join(known, "address", "left").filter("_known IS NULL OR since < _known").drop("_known")
        arrivals.append(materialize(reached, f"{folder}/arrivals-{len(used)}"))
        onward = (sources.join(arrivals[-1], "address").filter(F.col("at") > F.col("since")).select("doc_id").distinct()
                  .join(reduce(DataFrame.unionByName, used), "doc_id", "left_anti"))
        used.append(materialize(onward, f"{folder}/transfers-{len(used)}"))
        if used[-1].isEmpty():
            break
    first = F.min(F.struct("at", "doc_id")).alias("first")
    return (destinations.join(reduce(DataFrame.unionByName, used), "doc_id", "left_semi").filter(F.col("address") != start)
            .groupBy("address").agg(first)
            .select("address", F.col("first.at").alias("arrived_at"), F.col("first.doc_id").alias("last_doc_id")))

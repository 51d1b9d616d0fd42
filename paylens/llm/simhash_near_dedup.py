"""Near-duplicate documents by SimHash: fingerprints a few bits apart are one group.

A fingerprint bit is the majority vote of that bit over the XXH64 hashes of the text's
word shingles, so texts that share most shingles have fingerprints a few bits apart.
Fingerprints are linked through shared blocks of bits (see ``near_links``) and groups are
the connected components of those links. Documents with equal fingerprints, however many,
are one node, so neither a text copied into a third of all documents nor a large group of
near copies makes a large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.near_links import near_links
from paylens.llm.row_keys import row_key
from paylens.llm.words import bit_counts, run_hashes, utf8_texts
from paylens.operators.graph import connected_components
from paylens.session import shared_dir


def simhash(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; without words it is zero."""
    rows = run_hashes(text.lower().split(), shingle)
    bits = np.packbits(2 * bit_counts(rows) > len(rows))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row; a null text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [simhash(t, shingle) for t in utf8_texts(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fp long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 lowercase hex digits. Documents are linked if their
    fingerprints differ in at most ``distance`` bits; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Only A-Z are lower-cased. Null and blank texts have
    fingerprint zero and are linked like others; rows without ``doc_id`` belong to their
    group but never name it, so a group of only such rows has a null ``component_id``.
    Repeated rows give repeated results, other columns are ignored, and an empty table
    gives an empty result.
    """
    shared_dir(docs.sparkSession)
    fps = fingerprints(docs, shingle).checkpoint()
    first = fps.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_links(first, "fp", distance).checkpoint()
    linked = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(linked, links).checkpoint()
    names = (groups.join(first, F.col("node") == F.col("fp"))
             .groupBy("component").agg(F.min("first").alias("name")))
    named = groups.join(names, "component").select(F.col("node").alias("fp"), "name")
    found = (first.join(named, "fp", "left")
             .select("fp", F.coalesce("name", "first").alias("component_id")).checkpoint())
    return fps.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents that name their group: the one with the smallest ``doc_id`` of each.

    Rows that repeat a ``doc_id`` are one document, with the longest of their texts. Rows
    without ``doc_id`` come after all others and are told apart by their text.
    """
    shared_dir(docs.sparkSession)
    keyed = _one_row_per_key(docs.withColumn("_key", row_key()))
    extra = (near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle, distance)
             .filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_key")))
    return keyed.join(extra, "_key", "left_anti").select(*docs.columns)


def _one_row_per_key(keyed: DataFrame) -> DataFrame:
    """Only rows whose key repeats are shuffled with their texts."""
    repeated = keyed.groupBy("_key").count().filter("count > 1").select("_key").checkpoint()
    if repeated.isEmpty():
        return keyed
    longest = F.max_by(F.struct(*keyed.columns), F.struct(F.length("text"), "text"))
    one = (keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(longest.alias("_row")).select("_row.*"))
    return keyed.join(repeated, "_key", "left_anti").select(*keyed.columns).unionByName(one)

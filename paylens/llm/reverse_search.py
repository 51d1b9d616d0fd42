"""Ranked lexical search turned round: documents stream through an index of the queries.

The queries (items) are few and the documents many, so the inverted index is built over the
items' terms and sent to every task, and each document's term counts pass through it once.
A task keeps one heap of bounded size for each item; the heaps of all tasks are then merged.
Items are taken in blocks, so that what is sent stays small however many there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.stored import stored
from paylens.llm.words import utf8_texts

# A-Z become a-z, other ASCII characters than letters and digits become spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Scores of so many documents times items are held at once.
_CELLS = 1 << 20
_NO_ID = 1 << 63


def terms(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and all other characters from U+0080 on."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class ItemIndex:
    """For each term the items that hold it, and how often: entries ``starts[t]`` to ``starts[t + 1]``."""

    ids: list[int | None]
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray


def build_index(items: list[tuple[int | None, str | None]]) -> ItemIndex:
    """Index ``(item_id, text)`` pairs; a null text has no terms."""
    vocabulary: dict[bytes, int] = {}
    entries = []
    for number, (_, text) in enumerate(items):
        for term, times in Counter(terms((text or "").encode())).items():
            entries.append((vocabulary.setdefault(term, len(vocabulary)), number, times))
    table = np.array(sorted(entries), np.int64).reshape(-1, 3)
    starts = np.searchsorted(table[:, 0], np.arange(len(vocabulary) + 1))
    return ItemIndex([i for i, _ in items], vocabulary, starts, table[:, 1], table[:, 2])


def _count_terms(docs: DataFrame, index) -> DataFrame:
    """Length and counts of the indexed terms of every document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index.value.vocabulary.get
        for b in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in utf8_texts(b.column(1)):
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.extend(counts.keys())
                times.extend(counts.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n long, terms array<int>, times array<int>")


def _scores(index: ItemIndex, weights: np.ndarray, mean: tuple[int, int], n: np.ndarray, sizes: np.ndarray,
            found: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Scores of some documents (rows) for all items (columns); integers throughout."""
    documents, length = mean
    norm = 25 + 75 * n * documents // length
    row = np.repeat(np.arange(len(n)), sizes)
    gain = weights[found] * (10**9 * times // (1000 * times + 8 * norm[row]))
    # Spread each counted term over the items that hold it.
    first, many = index.starts[found], np.diff(index.starts)[found]
    at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
    scores = np.zeros(len(n) * len(index.ids), np.int64)
    np.add.at(scores, np.repeat(row, many) * len(index.ids) + index.items[at], np.repeat(gain, many) * index.times[at])
    return scores.reshape(len(n), -1)


def _best_of_task(counts: DataFrame, index, weights: np.ndarray, mean: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best documents for each item among those that one task reads."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in ix.ids]
        least = np.ones(len(heaps), np.int64)  # what a document must reach to enter a heap
        step = max(1, _CELLS // max(1, len(heaps)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                b = batch.slice(at, step)
                ids = b.column(0).fill_null(-_NO_ID).to_pylist()
                found, times = (b.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                sizes = b.column(2).value_lengths().to_numpy(zero_copy_only=False)
                scores = _scores(ix, weights, mean, b.column(1).to_numpy(), sizes, found, times)
                for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    # A missing id comes after all others.
                    entry = (int(scores[row, item]), _last_first(ids[row]))
                    if len(heaps[item]) < k:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == k:
                        least[item] = max(1, heaps[item][0][0])
        task = TaskContext.get().partitionId()
        rows = [(task, i, None if doc == -_NO_ID else -1 - doc, score) for i, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
            ["task", "item", "doc_id", "score"])
    return counts.mapInArrow(work, "task int, item int, doc_id long, score long")


def _last_first(doc_id: int) -> int:
    """Turns ids round, so that of equal scores the smallest id is the greatest entry."""
    return doc_id if doc_id == -_NO_ID else -1 - doc_id


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(build_index(items))
    counts = stored(_count_terms(docs, index))
    documents, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(index.value.vocabulary), np.int64)
    for term, holders in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    best = _best_of_task(counts, index, weights, (documents, max(length, 1)), k)
    # Heaps are merged in two steps, so that no task gathers those of all tasks for an item.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in ([F.col("item"), F.floor(F.sqrt("task"))], ["item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(index.value.ids)), "item int, item_id long")
    return best.join(names, "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A term counts more the fewer documents hold it, and less the longer its
    document is. Equal scores rank by ascending ``doc_id``, rows without one last. Documents
    without any term of an item are never listed for it, so an item may have fewer than ``k``
    rows or none. Null texts have no terms. Every row counts by itself, so repeated documents
    are all listed and repeated items have repeated results.

    Items are indexed in blocks of about ``block_bytes`` of text, each in one pass over the
    documents.
    """
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = items.select(F.col("item_id").cast("long"), "text")
    found = [_search_block(docs, [tuple(r) for r in rows.filter(block == b).collect()], k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)

"""Exact duplicates by naming blocks: equal texts get one name, different texts never share one.

White space is removed and each text cut into blocks of fixed size. All blocks are sorted,
and a block's name is the number of different blocks before it. Then each document's names
are taken in runs, the runs are sorted and named in the same way, and so on until every
document has a single name. Blocks are compared as they are, so names don't depend on a hash,
and a rerun gives the same ones.

A very common block is spread over many tasks: rows are dealt in the order of block and place,
and only the first and last block of each task decide how the tasks' numbers continue.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.stored import stored
from paylens.llm.words import utf8_texts

# Characters that don't count: space and the control characters 9 to 13.
BLANKS = b" \t\n\v\f\r"
BLOCK_BYTES = 512
# Names that are taken as one run: about as many bytes as a block, and few rounds for long texts.
RUN_NAMES = 64
# What tells one row from another: rows that agree in all three are one document, repeated.
_ROW = ["doc_id", "n_chars", "digest"]
_KINDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "digest": pa.binary(), "place": pa.int64(), "names": pa.int64(), "times": pa.int64()}
_FIELDS = "doc_id long, n_chars long, digest binary, place long, names long, times long"


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """One row per block, with its place and the number of blocks of its text; '' is one block.

    ``n_chars`` counts the code points of the text as it is, ``digest`` is of the text without white space.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.translate(None, BLANKS) for t in utf8_texts(b.column(1))]
            n_bytes = np.fromiter(map(len, texts), np.int64, len(texts))
            names = np.maximum(1, -(-n_bytes // size))
            row = np.repeat(np.arange(len(texts)), names)
            place = np.arange(len(row)) - np.repeat(np.cumsum(names) - names, names)
            # Blocks follow each other in the joined texts, so each ends where the next begins.
            starts = np.append((np.cumsum(n_bytes) - n_bytes)[row] + place * size, n_bytes.sum())
            value = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(starts), pa.py_buffer(b"".join(texts))])
            n_chars = pc.fill_null(pc.utf8_length(b.column(1)), 0).cast(pa.int64())
            digests = pa.array([sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(row)) for c in (b.column(0), n_chars, digests)], pa.array(place), pa.array(names[row]),
                 pa.repeat(pa.scalar(1, pa.int64()), len(row)), value.cast(pa.binary())], [*_KINDS, "value"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, f"{_FIELDS}, value binary")


def _number_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different values of sorted rows from 0; a last row tells where they begin and end."""
    task, number, first, last = TaskContext.get().partitionId(), -1, None, None
    kinds = {**_KINDS, "name": pa.int64(), "task": pa.int32(), "first": pa.binary(), "last": pa.binary()}
    for b in batches:
        if not b.num_rows:
            continue
        value = b.column("value")
        before = pa.concat_arrays([pa.array([last], value.type), value.slice(0, len(value) - 1)])
        new = pc.fill_null(pc.not_equal(value, before), True)
        names = pc.add(pc.cumulative_sum(new.cast(pa.int64())), number)
        number, last = names[-1].as_py(), value[-1].as_py()
        first = value[0].as_py() if first is None else first
        yield pa.RecordBatch.from_arrays(
            [*b.select(list(_KINDS)).columns, names, pa.repeat(pa.scalar(task, pa.int32()), len(value)),
             *[pa.nulls(len(value), pa.binary())] * 2], list(kinds))
    if first is not None:
        end = {"name": number + 1, "task": task, "first": first, "last": last}
        yield pa.RecordBatch.from_arrays([pa.array([end.get(c)], kind) for c, kind in kinds.items()], list(kinds))


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with ``name`` instead of ``value``: how many different values sort before it."""
    dealt = rows.repartitionByRange("value", *_ROW, "place").sortWithinPartitions("value")
    numbered = stored(dealt.mapInArrow(_number_values, f"{_FIELDS}, name long, task int, first binary, last binary"))
    # One row per task: a value that goes on from the task before keeps its name.
    order = Window.orderBy("task")
    own = F.col("name") - F.when(F.col("first") == F.lag("last").over(order), 1).otherwise(0)
    starts = (numbered.filter(F.col("first").isNotNull()).withColumn("own", own)
              .select("task", (F.sum("own").over(order) - F.col("name")).alias("start")))
    return (numbered.filter(F.col("first").isNull()).join(F.broadcast(starts), "task")
            .select(*_KINDS, (F.col("name") + F.col("start")).alias("name")))


def _joined(names: DataFrame, run: int) -> DataFrame:
    """Each text's names in runs of ``run`` as one value; rows that repeat become one with their number."""
    # A set, since repeated rows have the same names in the same places.
    own = F.array_sort(F.collect_set(F.struct("place", F.col("name").cast("string").alias("name"))))
    return (names.groupBy(*_ROW, F.floor(F.col("place") / run).alias("run"), F.ceil(F.col("names") / run).alias("runs"))
            .agg(F.sum(F.when(F.col("place") % run == 0, F.col("times"))).alias("times"),
                 F.array_join(own["name"], ",").cast("binary").alias("value"))
            .select(*_ROW, F.col("run").alias("place"), F.col("runs").alias("names"), "times", "value"))


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, run: int = RUN_NAMES) -> DataFrame:
    """``doc_id``, ``n_chars``, ``digest``, ``level``, ``name`` of each document, and ``times`` that it is there.

    Two texts are equal but for white space if and only if both ``level`` (the number of
    times that names were joined) and ``name`` are equal.
    """
    done, level, values = [], 0, _blocks(docs, block_bytes)
    while True:
        names = _named(values)
        done.append(names.filter("names = 1").select(*_ROW, F.lit(level).alias("level"), "name", "times"))
        rest = names.filter("names > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done).groupBy(*_ROW, "level", "name").agg(F.sum("times").alias("times"))
        level, values = level + 1, _joined(rest, run)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, run: int = RUN_NAMES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are so without white space; null counts as empty. Of equal
    texts the longest row stays, of those the one with the smallest ``doc_id``; rows without
    ``doc_id`` come last. Exactly one row of a group is ``kept``, also where rows repeat.
    ``text_sha256`` belongs to the text without white space. Other columns are ignored.
    """
    known = stored(text_names(docs, block_bytes, run))
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("id"))
    # Stored before it is joined: the rows of a very large group can then be split.
    groups = stored(known.groupBy("level", "name").agg(F.sum("times").alias("group_size"), F.max(rank).alias("best")))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "times"))
    return (known.join(groups, ["level", "name"]).select("*", copy.alias("copy"))
            .select("doc_id", (-F.col("best.id")).alias("keep_id"), "group_size",
                    (rank.eqNullSafe(F.col("best")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))

"""Document fingerprints: SimHash over weighted terms, and search within a radius.

Terms are runs of three words. Every term's hash votes on 256 signed bits with a weight
that grows with the logarithm of its count, so one repeated passage does not outvote the
rest. The angle between two texts' term vectors shows in the share of differing bits,
which ``likeness`` turns back into a cosine from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.stored import stored
from paylens.llm.words import run_hashes, utf8_texts

BITS = 256
# Bits in which a block may differ when fingerprints are looked up by it.
_FLIPS = 2
# Rows that are searched at once, and pairs that are compared at once.
_CELL_ROWS, _PAIRS = 1 << 18, 1 << 19
# Odd multipliers that spread one 64-bit hash over four words of a fingerprint.
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_VOTE_ROWS = 1 << 14


def fingerprint(text: bytes) -> np.ndarray:
    """The fingerprint of a UTF-8 text as 32 bytes; a text without words has all bits 0."""
    term = run_hashes(text.split(), 3).view(">u8").ravel().astype(np.uint64)
    if not len(term):
        return np.zeros(BITS // 8, np.uint8)
    term, times = np.unique(term, return_counts=True)
    weight = (1 + np.log(times)).astype(np.float32)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(term), _VOTE_ROWS):
        wide = term[at:at + _VOTE_ROWS, None] * _SPREAD
        wide ^= wide >> np.uint64(32)
        wide *= _SPREAD[::-1]
        wide ^= wide >> np.uint64(29)
        bits = np.unpackbits(wide.view(np.uint8), axis=1)
        votes += weight[at:at + _VOTE_ROWS] @ bits
    return np.packbits(votes * 2 > weight.sum(dtype=np.float64))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine of the angle that two fingerprints' differing bits stand for, at least 0."""
    return max(0.0, float(np.cos(np.pi * int(np.bitwise_count(a ^ b).sum()) / BITS)))


def _edited(own: str, other: str) -> str:
    half = len(own) // 2
    return own[:len(own) - half] + other[:half]


_PRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_EDGE = "part int, first boolean, last boolean, edge_text string"


def _compare(doc_id, own: str, mine: np.ndarray, other: str, theirs: np.ndarray) -> tuple:
    text = _edited(own, other).encode("utf-8", "surrogatepass")
    changed = fingerprint(text)
    return (doc_id, len(own), sha256(text).hexdigest(), mine.tobytes().hex(), changed.tobytes().hex(),
            likeness(mine, changed), likeness(mine, theirs))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The next document is the one with the next smaller ``doc_id``, and for the smallest
    the one with the greatest. The edited text has the last half of the code points
    (rounded down) replaced by as many from the next text's start. Documents are dealt
    out in ranges of ``doc_id`` and read in order; only the first and last text of each
    range are stored, to compare across the borders. Null texts are empty. Rows without
    ``doc_id`` come last in the order; rows with equal ``doc_id`` follow each other by
    text. Other columns are ignored, and an empty table gives an empty result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc_nulls_last("doc_id"), F.asc("text")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for b in batches:
            rows = []
            for doc_id, raw in zip(b.column(0).to_pylist(), utf8_texts(b.column(1))):
                here = (doc_id, raw.decode("utf-8", "surrogatepass"), fingerprint(raw))
                if last is None:
                    rows.append((*[None] * 7, part, True, False, here[1]))
                else:
                    rows.append((*_compare(*last, *here[1:]), part, False, False, None))
                last = here
            yield _batch(rows)
        if last is not None:
            yield _batch([(last[0], *[None] * 6, part, False, True, last[1])])

    found = _stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                    .repartitionByRange(parts, order[0]).sortWithinPartitions(*order)
                    .mapInArrow(work, f"{_PRINTS}, {_EDGE}"))
    # One row per range: its last document and the first text of the next range.
    edges = found.filter("first OR last").groupBy("part").agg(
        F.max(F.when(F.col("last"), F.col("doc_id"))).alias("doc_id"),
        F.max(F.when(F.col("last"), F.col("edge_text"))).alias("own"),
        F.max(F.when(F.col("first"), F.col("edge_text"))).alias("opening"))
    along = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    borders = edges.select("doc_id", "own", F.coalesce(
        F.lead("opening").over(along), F.first("opening").over(whole)).alias("other"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [[t.decode("utf-8", "surrogatepass") for t in utf8_texts(b.column(k))] for k in (1, 2)]
            yield _batch([(*_compare(i, own, fingerprint(own.encode("utf-8", "surrogatepass")), other,
                                     fingerprint(other.encode("utf-8", "surrogatepass"))), 0, False, False, None)
                          for i, own, other in zip(b.column(0).to_pylist(), *texts)])

    names = [x.split()[0] for x in _PRINTS.split(", ")]
    inner = found.filter("NOT first AND NOT last").select(*names)
    return inner.unionByName(borders.mapInArrow(across, f"{_PRINTS}, {_EDGE}").select(*names))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own; the files of its shuffles, here all texts, are removed at once.

    Spark looks at the setting when a query is made, which for a write is here and for a checkpoint is earlier.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return stored(df)
    finally:
        conf.set(name, before)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32(), "boolean": pa.bool_()}
    fields = [x.split() for x in f"{_PRINTS}, {_EDGE}".split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def close_fingerprints(prints: DataFrame, radius: int = 35) -> DataFrame:
    """``(fingerprint, n_close)``: how many other distinct fingerprints lie within ``radius``.

    ``prints`` has a hex column ``fingerprint``. The default radius stands for a likeness of
    0.91, which texts have that share about four fifths of their five-word runs.

    Bits are cut into so many blocks that two fingerprints within the radius differ in at
    most two bits of one, and so agree on one of its three segments. Fingerprints are dealt
    out once for every segment, and looked up among those with the same segment under each
    block value up to two flips away. This finds every pair at any radius. Pairs are counted
    where they are found, so a large group of near copies sends no pairs on.
    """
    blocks = max(BITS // 32, radius // (_FLIPS + 1) + 1)
    width = BITS // blocks
    segment = width // (_FLIPS + 1)
    own = prints.select("fingerprint").distinct()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = [bytes.fromhex(x) for x in b.column(0).to_pylist()]
            keys = _segment_keys(_block_values(_words(raw), blocks), width, segment)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(raw * len(keys), pa.binary())], ["key", "print"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, raw in _whole_cells(batches, width - segment):
            n = _count_close(keys, _words(raw), radius, blocks)
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([raw[k].hex() for k in found.tolist()], pa.string()),
                                              pa.array(n[found])], ["fingerprint", "n"])

    near = (own.mapInArrow(file, "key long, print binary")
            .repartition(F.shiftright("key", width - segment)).sortWithinPartitions("key")
            .mapInArrow(count, "fingerprint string, n long").groupBy("fingerprint").agg(F.sum("n").alias("n")))
    return own.join(near, "fingerprint", "left").select("fingerprint", F.coalesce("n", F.lit(0)).alias("n_close"))


def _words(raw: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(raw), np.uint64).reshape(-1, BITS // 64)


def _block_values(words: np.ndarray, blocks: int) -> np.ndarray:
    """The value of each block of each fingerprint; bits that fill no block are left out."""
    width = BITS // blocks
    bits = np.unpackbits(words.view(np.uint8), axis=1)[:, :blocks * width].reshape(-1, blocks, width)
    return (bits @ (1 << np.arange(width - 1, -1, -1)).astype(np.float64)).astype(np.int64)


def _segment_keys(values: np.ndarray, width: int, segment: int) -> np.ndarray:
    """A row of keys for each segment: its number, then its block turned to begin with it."""
    return np.array([(v << s * segment | v >> width - s * segment) & (1 << width) - 1 | (k * (_FLIPS + 1) + s) << width
                     for k, v in enumerate(values.T) for s in range(_FLIPS + 1)])


def _whole_cells(batches: Iterator[pa.RecordBatch], rest: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Rows in order of their keys, cut only between keys that differ above the ``rest`` lowest bits."""
    keys, raw = np.empty(0, np.int64), []
    for b in batches:
        keys = np.concatenate([keys, b.column(0).to_numpy()])
        raw += b.column(1).to_pylist()
        end = int(np.searchsorted(keys, keys[-1] >> rest << rest)) if len(keys) >= _CELL_ROWS else 0
        if end:
            yield keys[:end], raw[:end]
            keys, raw = keys[end:], raw[end:]
    if raw:
        yield keys, raw


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _count_close(keys: np.ndarray, words: np.ndarray, radius: int, blocks: int) -> np.ndarray:
    """For each row, the rows within the radius with which it shares this segment and none before."""
    width = BITS // blocks
    value, first, size = np.unique(keys, return_index=True, return_counts=True)
    found = np.zeros(len(keys), np.int64)
    for bits in (c for n in range(_FLIPS + 1) for c in combinations(range(width - width // (_FLIPS + 1)), n)):
        # Each pair of values is looked up from the smaller one.
        low = np.flatnonzero(value >> bits[-1] & 1 == 0) if bits else np.flatnonzero(size > 1)
        other = value[low] ^ sum(1 << b for b in bits)
        at = np.minimum(np.searchsorted(value, other), len(value) - 1)
        hit = value[at] == other
        low, at = low[hit], at[hit]
        rows = _runs(first[low], size[low])
        starts, sizes = np.repeat(first[at], size[low]), np.repeat(size[at], size[low])
        if not bits:  # rows with equal values: each with those after it
            starts, sizes = rows + 1, starts + sizes - rows - 1
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS)) + 1
        for x, start, many in zip(*(np.split(c, cuts) for c in (rows, starts, sizes))):
            x, y = np.repeat(x, many), _runs(start, many)
            differ = words[x] ^ words[y]
            near = np.flatnonzero(np.bitwise_count(differ) @ np.ones(BITS // 64, np.uint16) <= radius)
            near = near[_first_shared(_block_values(differ[near], blocks), width) == keys[x[near]] >> width]
            np.add.at(found, x[near], 1)
            np.add.at(found, y[near], 1)
    return found


def _first_shared(differ: np.ndarray, width: int) -> np.ndarray:
    """The first equal segment in the first block with few enough flips, by its number."""
    segment = width // (_FLIPS + 1)
    block = (np.bitwise_count(differ) <= _FLIPS).argmax(axis=1)
    own = differ[np.arange(len(differ)), block]
    equal = [own >> width - (s + 1) * segment & (1 << segment) - 1 == 0 for s in range(_FLIPS + 1)]
    return block * (_FLIPS + 1) + np.argmax(equal, axis=0)

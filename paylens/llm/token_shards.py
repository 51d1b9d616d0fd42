"""Token ids as binary segments with Elias-Fano coded document boundaries.

A segment holds the ids of consecutive documents one after another. Where documents end is
an increasing sequence, stored in about two bits plus the logarithm of the mean length for
each document; ``Boundaries.end`` finds one document's end without decoding the rest.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.words import utf8_texts

_HEAD = struct.Struct("<4sBBxxQQQ")  # mark, bytes of an id, low bits, documents, ids, bytes of the high part
_MARK = b"EFT1"
_SAMPLE = 256

# How byte-level tokenizers cut a text before merging bytes.
_CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_AFTER_SPACE = regex.compile(r"\s ")
_BEFORE_SPACE = regex.compile(r"(?<=\S)(?= )", regex.V1)
# Byte-level vocabularies write each byte as one sign: printable ones as themselves, the
# others as the signs from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}
# Pieces, and words after a space, whose ids a Python worker remembers.
_CACHED = 400_000


class Boundaries:
    """An increasing sequence of ends in Elias-Fano form: packed low bits, unary high bits."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        # For every 256th end, the byte of the high part that holds it.
        self.samples = np.searchsorted(ones, np.arange(0, count, _SAMPLE), side="right")
        self.before = np.concatenate(([0], ones))

    @classmethod
    def encode(cls, ends: np.ndarray) -> Boundaries:
        count = len(ends)
        low_bits = max(0, int(ends[-1] // count).bit_length() - 1) if count else 0
        low = (ends[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(ends[-1]) >> low_bits) + count + 1 if count else 0, np.uint8)
        high[(ends >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8)), np.packbits(high))

    def end(self, i: int) -> int:
        """Where document ``i`` ends, found from the nearest sample before it."""
        at = int(self.samples[i // _SAMPLE])
        while self.before[at + 1] <= i:
            at += 1
        ones = np.flatnonzero(np.unpackbits(self.high[at:at + 1]))
        place = 8 * at + int(ones[i - self.before[at]])
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8])[first % 8:first % 8 + self.low_bits]
        return (place - i << self.low_bits) | int(bits.astype(np.int64) @ (1 << np.arange(self.low_bits)))

    def ends(self) -> np.ndarray:
        """All ends at once."""
        places = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        return (places << self.low_bits) | (low.astype(np.int64) @ (1 << np.arange(self.low_bits)))


def pack_segment(documents: list[bytes], width: int) -> bytes:
    """One segment of the given documents, whose ids are ``width`` bytes each."""
    ends = np.cumsum([len(d) // width for d in documents], dtype=np.int64)
    b = Boundaries.encode(ends)
    head = _HEAD.pack(_MARK, width, b.low_bits, len(documents), int(ends[-1]) if len(ends) else 0, len(b.high))
    return b"".join([head, b.high.tobytes(), b.low.tobytes(), *documents])


def open_segment(data: bytes) -> tuple[Boundaries, np.ndarray]:
    """The boundaries and the ids of a segment."""
    mark, width, low_bits, count, ids, high = _HEAD.unpack_from(data)
    if mark != _MARK:
        raise ValueError("not a segment of token ids")
    low, at = (count * low_bits + 7) // 8, _HEAD.size
    bounds = Boundaries(count, low_bits, np.frombuffer(data, np.uint8, low, at + high), np.frombuffer(data, np.uint8, high, at))
    return bounds, np.frombuffer(data, f"<u{width}", ids, at + high + low)


class Encoder:
    """Encodes texts with a tokenizer, keeping the ids of pieces it has seen.

    A byte-level tokenizer cuts a text into pieces and encodes each by itself, so pieces
    are encoded once and looked up afterwards. Texts with the string of a special token,
    and texts for tokenizers of another kind, are encoded as a whole.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                         and not cut.get("add_prefix_space") and not spec.get("normalizer"))
        self.pieces: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            signs = piece.encode().decode("latin-1").translate(_SIGNS)
            ids = self.pack([t.id for t in self.tokenizer.model.tokenize(signs)])
            if len(self.pieces) < _CACHED:
                self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it."""
        if word.isalpha():
            return self._piece(" " + word)
        if word[:-1].isalpha() and word[-1] in ".,":
            return self._piece(" " + word[:-1]) + self._piece(word[-1])
        return self._cut(" " + word)

    def _cut(self, text: str) -> bytes:
        return b"".join(map(self._piece, _CUT.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian integers of ``width`` bytes."""
        if not self.by_piece or any(s in text for s in self.special):
            return self._whole(text)
        # A piece never reaches over a space that follows a visible character.
        if _SPACE_AFTER_SPACE.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            rest = [r[1:] for r in rest]
        else:
            first, *rest = text.split(" ")
        known = self.after_space
        new = set(rest).difference(known)
        for word in new:
            known[word] = self._word(word)
        ids = self._cut(first) + b"".join(map(known.__getitem__, rest))
        if len(known) > _CACHED:
            for word in new:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that known words stay known."""
    return Encoder(vocabulary)


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int, segment_ids: int = 4_000_000) -> None:
    """Encode all documents in ascending ``doc_id`` order and store them under ``path``.

    ``vocabulary`` is the local path of a tokenizers file, which is sent to the executors.
    ``path`` gets a Parquet table with one row per segment: its place (``part``, ``seq``), the
    ``doc_ids`` it holds, their number of ids and the binary ``segment``. ``end_id`` closes
    every document. Null texts are empty; rows without ``doc_id`` come first; rows with equal
    ``doc_id`` follow each other by text. A segment closes once it has ``segment_ids`` ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))
    order = [F.asc_nulls_first("doc_id"), F.asc_nulls_first("text")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end, ids, held, size, seq = encoder.pack([end_id]), [], [], 0, 0
        for b in batches:
            for doc_id, raw in zip(b.column(0).to_pylist(), utf8_texts(b.column(1))):
                ids.append(doc_id)
                held.append(encoder.encode(raw.decode("utf-8", "replace")) + end)
                size += len(held[-1]) // encoder.width
                if size >= segment_ids:
                    yield _segment_row(seq, ids, held, size, encoder.width)
                    ids, held, size, seq = [], [], 0, seq + 1
        if held:
            yield _segment_row(seq, ids, held, size, encoder.width)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, order[0]).sortWithinPartitions(*order)
     .mapInArrow(work, "seq int, doc_ids array<long>, n_ids long, segment binary")
     .select(F.spark_partition_id().alias("part"), "*")
     .write.option("compression", "zstd").parquet(path))


def _segment_row(seq: int, ids: list, held: list[bytes], size: int, width: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([seq], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([size], pa.int64()),
         pa.array([pack_segment(held, width)], pa.binary())], ["seq", "doc_ids", "n_ids", "segment"])


def read_token_shards(spark, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is that of the ids as
    little-endian unsigned 32-bit integers. The running total is taken over segments, of
    which there is one for some millions of ids.
    """
    stored = spark.read.parquet(path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, seq, doc_ids, data in zip(*(b.column(k) for k in range(4))):
                bounds, ids = open_segment(data.as_py())
                ends = bounds.ends()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [crc32(ids[x:y].astype("<u4").tobytes()) for x, y in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([seq.as_py()] * n, pa.int32()), doc_ids.values,
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "seq", "doc_id", "local", "n_tokens", "ids_crc32"])

    before = Window.partitionBy(F.lit(0)).orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.select("part", "seq", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    return (stored.select("part", "seq", "doc_ids", "segment")
            .mapInArrow(work, "part int, seq int, doc_id long, local long, n_tokens long, ids_crc32 long")
            .join(offsets, ["part", "seq"])
            .select("doc_id", (F.col("offset") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"))

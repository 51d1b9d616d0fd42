"""Passages that repeat across documents, found by hashes of word windows, split by prefix.

Every word with enough words after it starts a window, which is known by its path: a 64-bit
hash of its ``length`` words. Windows are dealt into groups by their first words: one word
where that is rare enough, more where it is common, and as many as a whole passage where
even those are common, so that each group fits in a task's memory. Windows of a group that
share a path are equal, and all but the first of them repeat an earlier passage. Passages
have a fixed length, so no suffix tree and no longest repeats are needed.

Documents are read in batches. Of windows that share a path within a batch only the
first is sent to its group, so a passage that occurs in a third of all documents reaches its
group once for each batch. The answer to a batch is one bit for each window that it sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.row_keys import row_key
from paylens.llm.words import run_hashes

# Lengths of the prefixes that name a group, in words; beyond them the whole path does.
_LEVELS = (1, 3)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def paths(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each position that has so many."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, run, size, done = np.zeros(n, np.uint64), hashes, 1, 0
    while size <= length:
        if length & size:
            out = out * _power(size) + run[done:done + n]
            done += size
        run, size = run[:-size] * _power(size) + run[size:], 2 * size
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _power(k: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), k, 1 << 64))


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of a text's words lie in a window from one of the given starts."""
    edge = np.zeros(words + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0


class Windows:
    """The windows of one batch of documents: first of each path, in order of the path."""

    def __init__(self, doc_ids: np.ndarray, texts: list[bytes], length: int) -> None:
        self.length, self.doc_ids = length, doc_ids
        hashes = [run_hashes(t.split(), 1).view(">u8").ravel().astype(np.uint64) for t in texts]
        self.words = np.array([len(h) for h in hashes], np.int64)
        path = [paths(h, length) for h in hashes]
        self.counts = np.array([len(p) for p in path], np.int64)
        self.path = np.concatenate(path) if path else np.empty(0, np.uint64)
        self.heads = [np.concatenate([paths(h, k)[:len(p)] for h, p in zip(hashes, path)]) if path
                      else np.empty(0, np.uint64) for k in _LEVELS]
        # Batches are in order of doc_id, so the first place of a path is its earliest.
        self.sent_path, self.sent = np.unique(self.path, return_index=True)

    def groups(self, common: list[np.ndarray], groups: int) -> np.ndarray:
        """The group of each window that is sent: by its shortest prefix that isn't common."""
        name = self.sent_path.copy()
        for level in reversed(range(len(_LEVELS))):
            head = self.heads[level][self.sent]
            rare = ~np.isin(head, common[level])
            name[rare] = head[rare]
        return ((name >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)

    def document(self, places: np.ndarray) -> np.ndarray:
        """The number within the batch of the document that each window belongs to."""
        return np.searchsorted(np.cumsum(self.counts), places, side="right")

    def repeated(self, later: np.ndarray) -> Iterator[np.ndarray]:
        """For each document, which of its words repeat; ``later`` marks sent windows that do."""
        again = np.ones(len(self.path), bool)
        again[self.sent] = later
        at = np.concatenate(([0], np.cumsum(self.counts)))
        for k, words in enumerate(self.words.tolist()):
            yield covered(np.flatnonzero(again[at[k]:at[k + 1]]), self.length, words)


def _sorted_batch(table: pa.Table) -> tuple[list, np.ndarray, list[bytes]]:
    """A batch's doc_ids (as given, and as numbers with nulls last) and texts, in order."""
    rows = sorted(zip(table["doc_id"].to_pylist(), (t.as_py() or b"" for t in table["text"].cast(pa.large_binary()))),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    ids = [r[0] for r in rows]
    return ids, np.array([np.iinfo(np.int64).max if i is None else i for i in ids], np.int64), [r[1] for r in rows]


def deal(batches: int) -> Column:
    """The batch of a row by its ``doc_id``, or by its text where that is null."""
    return F.pmod(F.xxhash64(row_key()), F.lit(batches))


def _common_heads(docs: DataFrame, length: int, one_in: int, groups: int) -> list[np.ndarray]:
    """Prefixes of each level that would overfill a group, from about one document in ``one_in``.

    They only decide how windows are spread. At most a few for each group can be common.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            s = Windows(np.zeros(b.num_rows), [t.as_py() or b"" for t in b.column(0).cast(pa.large_binary())], length)
            for level, heads in enumerate(s.heads):
                head, n = np.unique(heads[s.sent], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([level] * len(head), pa.int32()), pa.array(head.view(np.int64)),
                                                  pa.array(n)], ["level", "head", "n"])

    sample = docs.filter(deal(one_in) == 0).select("text")
    seen = (sample.mapInArrow(work, "level int, head long, n long").groupBy("level", "head").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("level"))
    rows = (seen.filter("n > 8").withColumn("total", total).filter(F.col("n") * 8 * groups > F.col("total"))
            .select("level", "head").collect())
    return [np.array([r["head"] for r in rows if r["level"] == k], np.int64).view(np.uint64) for k in range(len(_LEVELS))]


def remove_repeats(docs: DataFrame, length: int = 20, batch_bytes: int = 12 << 20, with_text: bool = True) -> DataFrame:
    """Remove the words of passages that already occur earlier.

    A passage is a window of ``length`` words. A word is removed if it lies in a window
    whose words also start at an earlier place: in a document with a smaller ``doc_id``, or
    earlier in the same one. Windows are judged on the texts as they are, not on what is
    left. Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space), ``spans`` (removed runs of
    words as ``[start, end)``) and, on request, ``kept``, the kept words as text.

    Null texts have no words. Rows without ``doc_id`` come after all others and are not
    told apart between batches; rows with equal ``doc_id`` follow each other by text.
    Texts shorter than ``length`` words are kept whole. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    total = size["bytes"] or 0
    batches = groups = max(1, -(-total // batch_bytes))
    common = _common_heads(texts, length, max(1, min(total >> 24, 1000)), groups)
    dealt = texts.withColumn("batch", deal(batches)).repartition(int(batches), "batch")

    def send(table: pa.Table) -> pa.Table:
        _, order, raw = _sorted_batch(table)
        s = Windows(order, raw, length)
        group = s.groups(common, groups)
        doc = order[s.document(s.sent)]
        at = np.argsort(group, kind="stable")
        names, starts = np.unique(group[at], return_index=True)
        cuts = np.split(at, starts[1:]) if len(names) else []
        return pa.table({
            "group": pa.array(names), "batch": pa.array([table["batch"][0].as_py()] * len(names), pa.int64()),
            "path": pa.array([_planes(np.diff(s.sent_path[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
            "document": pa.array([_planes(doc[c]) for c in cuts], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """Marks the windows of a group that are not the first of their path."""
        path = [np.cumsum(_from_planes(p.as_py(), np.uint64), dtype=np.uint64) for p in table["path"]]
        doc = [_from_planes(p.as_py(), np.int64) for p in table["document"]]
        sizes = np.cumsum([len(p) for p in path])
        every = np.concatenate(path)
        order = np.lexsort((np.concatenate(doc), every))
        later = np.zeros(len(every), bool)
        later[order[1:]] = every[order[1:]] == every[order[:-1]]
        return pa.table({"batch": table["batch"], "group": table["group"], "later": pa.array(
            [np.packbits(x).tobytes() for x in np.split(later, sizes[:-1])], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, order, raw = _sorted_batch(table)
        s = Windows(order, raw, length)
        group = s.groups(common, groups)
        later = np.zeros(len(s.sent), bool)
        at = np.argsort(group, kind="stable")
        names, starts, counts = np.unique(group[at], return_index=True, return_counts=True)
        where = dict(zip(names.tolist(), zip(starts.tolist(), counts.tolist())))
        for name, bits in zip(answers["group"].to_pylist(), answers["later"]):
            start, n = where[name]
            later[at[start:start + n]] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=n)
        rows = []
        for doc_id, text, gone in zip(ids, raw, s.repeated(later)):
            words = text.split()
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
            turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            rows.append((doc_id, len(words), int(gone.sum()), sha256(kept).hexdigest(), turns.tolist(),
                         kept.decode("utf-8", "replace") if with_text else None))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _KINDS)], _NAMES)

    answers = (dealt.groupBy("batch").applyInArrow(send, "group long, batch long, path binary, document binary")
               .groupBy("group").applyInArrow(compare, "batch long, group long, later binary"))
    found = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(cut, _SCHEMA)
    return found if with_text else found.drop("kept")


_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<array<int>>, kept string"
_NAMES = [x.split()[0] for x in _SCHEMA.split(", ")]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32())), pa.string()]


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second, which packs well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()

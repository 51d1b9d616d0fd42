"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The search walks over a text once, sees the pieces that end at each position, and keeps, for
every position still within reach of the longest piece, the last piece of the best way to get
there. Ids are handed out as soon as all those ways pass through one position, so memory does
not grow with the text.

Unigram models take the way with the highest sum of scores. In byte-pair models the way to
each position is the merge order's own encoding of the text up to there: a piece can follow
another only if merging the two together gives just these two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from paylens.llm.words import utf8_texts

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]*")
# Words, and pieces, for which a Python worker remembers what it found.
_CACHED = 500_000


class _Known(dict):
    """Results by text, found when first asked for and remembered while there is room."""

    def __init__(self, find: Callable) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, text: str):
        found = self.find(text)
        if len(self) < _CACHED:
            self[text] = found
        return found


class Pieces:
    """A SentencePiece model's vocabulary with its own encoder and decoder."""

    def __init__(self, model: bytes) -> None:
        proto = model_pb2.ModelProto.FromString(model)
        kinds = model_pb2.ModelProto.SentencePiece
        form, trained = proto.normalizer_spec, proto.trainer_spec
        if form.precompiled_charsmap or form.remove_extra_whitespaces or not form.escape_whitespaces:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.merges = trained.model_type == trained.BPE
        self.prefix = SPACE if form.add_dummy_prefix else ""
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.longest = max(map(len, self.ids))
        # All pieces, and the characters they are made of, by where they end in a text.
        self.ending = ahocorasick.Automaton()
        for p in {*self.ids, *"".join(self.ids)}:
            self.ending.add_word(p, (p, len(p)))
        self.ending.make_automaton()
        self.lowest = min(self.scores.values()) - 10
        # No piece goes on after a space within it: words can be encoded one by one.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        # No piece holds a line break: what is before and after it can be encoded apart, too.
        self.by_line = not any("\n" in p for p in self.ids)
        self.words, self.packed = _Known(self._encode_word), _Known(self._pack)
        self.growth = _Known(self._growth)
        self.follows = lru_cache(_CACHED)(self._follows)
        self.spelled = [b""] * len(proto.pieces)
        for i, p in normal:
            self.spelled[i] = p.piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.spelled[self.unknown] = " ⁇ ".encode()

    def _growth(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]] | None:
        """How merging the best pair first, from the left, makes a piece of its characters.

        For each step the score of the pair merged next, beside the first part at that time,
        and the same beside the last part. None if merging does not end in the whole piece.
        """
        parts, first, last = list(piece), [], []
        while True:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            score, i = max(pairs, default=(-math.inf, 0))
            first.append((score, parts[0]))
            last.append((score, parts[-1]))
            if not pairs:
                return (first, last) if len(parts) == 1 else None
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging two pieces' characters together gives just these two.

        Both grow as they would alone, the better pair first, unless at some time the parts
        that touch are a better pair than the next one of either.
        """
        right = self.growth[piece]
        if not before or not right:
            return bool(right)
        left, right, i, j = self.growth[before][1], right[0], 0, 0
        while True:
            (own, end), (other, start) = left[i], right[j]
            across = self.scores.get(end + start)
            if across is not None and across > own and across >= other:
                return False
            if own == other == -math.inf:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def _pack(self, piece: str) -> bytes:
        """The ids of one piece; other characters are spelled in bytes if the model has them."""
        if piece in self.ids:
            ids = [self.ids[piece]]
        else:
            ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def search(self, text: str) -> Iterator[str]:
        """The pieces of an escaped text, in order, each as soon as it is certain."""
        last, best, done, at, room = {0: ""}, {0: 0.0}, 0, 0, 4 * self.longest
        scores, merges, follows = self.scores, self.merges, self.follows
        # The ways to all positions up to ``at`` are known.
        for end, (piece, size) in self.ending.iter(text):
            if end < at:
                continue
            if end > at:
                self._strangers(text, last, best, at, end)
                at = end
            if end > room:
                done = yield from self._certain(last, best, done, end - self.longest)
                room = end + self.longest
            end += 1
            if merges:
                if follows(last[end - size], piece):
                    last[end], at = piece, end
            else:
                total = best[end - size] + scores.get(piece, self.lowest)
                if end not in last or total > best[end]:
                    last[end], best[end] = piece, total
        if at < len(text):
            self._strangers(text, last, best, at, len(text))
        yield from self._back(last, done, len(text))

    def _strangers(self, text: str, last: dict, best: dict, start: int, end: int) -> None:
        """Adds the characters up to ``end`` that occur in no piece, each by itself."""
        for p in range(start + 1, end + 1):
            if p not in last:
                last[p] = text[p - 1]
                best[p] = best.get(p - 1, 0.0) + self.lowest

    def _certain(self, last: dict, best: dict, done: int, start: int) -> Iterator[str]:
        """Pieces up to the one position that all ways beyond ``start`` pass; forgets what is before."""
        ways = {p for p in last if p > start}
        while len(ways) > 1:
            p = max(ways)
            ways.remove(p)
            ways.add(p - len(last[p]))
        meet = ways.pop()
        yield from self._back(last, done, meet)
        for p in [p for p in last if p < meet]:
            del last[p]
            best.pop(p, None)
        return meet

    @staticmethod
    def _back(last: dict, start: int, end: int) -> list[str]:
        found = []
        while end > start:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.search(word)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        escaped = self.prefix + text.replace(" ", SPACE)
        if not self.by_word:
            return self._encode_word(escaped)
        if self.prefix and "  " not in text and text[0] != " ":
            # Every word has just one space before it, counting the first one's prefix.
            words = SPACE + text.replace(" ", f" {SPACE}")
            words = (words.replace("\n", " \n ") if self.by_line else words).split(" ")
        else:
            words = _WORD.findall(escaped)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before it."""
        raw = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return (raw[1:] if self.prefix and raw[:1] == b" " else raw).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One encoder for all tasks of a Python worker, so that known words stay known."""
    return Pieces(model)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` and ``restored``.

    ``model`` is the local path of a SentencePiece model, which is sent to the executors.
    ``restored`` says whether decoding the ids gives the text again, which fails only for
    texts that hold the model's own sign for a space. Null and empty texts have no ids.
    Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for b in batches:
            found, same = [], []
            for raw in utf8_texts(b.column(1)):
                text = raw.decode("utf-8", "replace")
                found.append(np.frombuffer(pieces.encode(text), "<i4"))
                same.append(pieces.decode(found[-1]) == text)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.empty(0, np.int32)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.diff(ends).astype(np.int64)), ids, pa.array(same, pa.bool_())],
                                             ["doc_id", "n_tokens", "ids", "restored"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_tokens long, ids array<int>, restored boolean")

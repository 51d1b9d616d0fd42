"""Words of a text as bytes, hashes of word runs, and signed bit votes over hashes.

A word is a maximal run of characters other than space and the control characters 9
to 13, which is how ``bytes.split()`` cuts UTF-8 text. The helpers work on one text at
a time inside Spark tasks; memory is proportional to the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_digest

# Rows of 64 bit columns that are summed at once, so that long texts stay small.
_VOTE_ROWS = 1 << 16


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def run_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by one space, as rows of 8 bytes.

    Fewer words than ``size`` give the hash of the whole sequence; no words give none.
    Bytes are in big-endian order, so the bits of a row read from the highest down.
    """
    if not words:
        return np.empty((0, 8), np.uint8)
    if len(words) <= size:
        runs = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        runs = [joined[a:b] for a, b in zip(starts[:len(words) - size + 1].tolist(),
                                            ends[size - 1:].tolist())]
    return np.frombuffer(b"".join(map(xxh64_digest, runs, repeat(seed))), np.uint8).reshape(-1, 8)


def bit_counts(rows: np.ndarray) -> np.ndarray:
    """How many of the byte rows set each bit, highest bit first."""
    total = np.zeros(rows.shape[1] * 8, np.int64)
    for at in range(0, len(rows), _VOTE_ROWS):
        total += np.unpackbits(rows[at:at + _VOTE_ROWS], axis=1).sum(axis=0, dtype=np.int64)
    return total

"""A text quality classifier: logistic regression over hashed word n-grams.

Features are runs of one and two words of a text, and runs of one and two word *shapes*
(capitals, small letters, digits and punctuation, each run written once), hashed into a fixed number of
buckets and scaled to unit length. Weights are learnt with follow-the-regularised-leader
updates from a bounded sample of labelled texts; scoring is a sparse dot product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.words import run_hashes, utf8_texts

# Kinds of characters by byte: A capital, a other letter (bytes of longer characters too),
# 0 digit; white space and punctuation stand for themselves.
_KINDS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
               for b in range(256))


def shapes(text: bytes) -> list[bytes]:
    """The words of a text with each run of one kind of character written once."""
    kinds = np.frombuffer(text.translate(_KINDS), np.uint8)
    return kinds[np.diff(kinds, prepend=0) != 0].tobytes().split()


def features(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted buckets of a text's n-grams and their values, scaled to unit length.

    A word that repeats the one before it adds a feature of its own. A text without words
    has none, so its score comes from the intercept alone.
    """
    words, form = text.split(), shapes(text)
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    own = run_hashes(words, 1).view(">u8").ravel()
    again = np.full(int((own[1:] == own[:-1]).sum()), 1, np.uint64)
    pairs = run_hashes(words, 2).view(">u8").ravel() if len(words) > 1 else own[:0]
    runs = [run_hashes(form, k, seed=k).view(">u8").ravel() for k in (1, 2)]
    bucket, times = np.unique(np.concatenate([own, pairs, again, *runs]).astype(np.uint64) % np.uint64(buckets),
                              return_counts=True)
    value = times / np.sqrt((times.astype(float) ** 2).sum())
    return bucket.astype(np.int64), value


@dataclass
class Learner:
    """Per-coordinate follow-the-regularised-leader for logistic loss (FTRL-Proximal)."""

    buckets: int = 1 << 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        # The last coordinate is the intercept.
        self.z, self.n = np.zeros(self.buckets + 1), np.zeros(self.buckets + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, value: np.ndarray, label: float) -> None:
        at, value = np.append(at, self.buckets), np.append(value, 1.0)
        w = self.weights(at)
        g = (_logistic(float(w @ value)) - label) * value
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000, steps: int = 24_000,
          buckets: int = 1 << 18) -> np.ndarray:
    """Weights learnt from at most ``sample`` labelled documents, with the intercept last.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1); other rows of it are left out. The
    sample is the labelled rows with the smallest hashes of ``doc_id``. Only their hashed
    features come to the driver, whose memory is so bounded by ``sample``. It is gone through
    in full until at least ``steps`` updates are made, so few labels are learnt as well. Without any
    labelled text all weights are zero, which scores every text 0.5.
    """
    chosen = (labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("label").cast("long"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features(t, buckets) for t in utf8_texts(b.column(2))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([r[0].astype(np.int32).tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype(np.float32).tobytes() for r in rows], pa.binary())],
                ["doc_id", "label", "at", "value"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), "label", "text")
            .mapInArrow(work, "doc_id long, label long, at binary, value binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("label", "ascending"), ("at", "ascending")]).to_pylist())
    learner, order = Learner(buckets), np.random.default_rng(0)
    examples = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32), r["label"]) for r in rows]
    for _ in range(-(-steps // len(examples)) if examples else 0):
        for k in order.permutation(len(examples)):
            learner.learn(*examples[k])
    return learner.weights().astype(np.float32)


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A function from a text column to its score: 0 to 1, higher if label 1 is likelier.

    Null and blank texts are scored by the intercept. The weights go to each executor once;
    their size is the fixed number of buckets.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        w, found = shared.value, []
        for t in utf8_texts(text):
            at, value = features(t, len(w) - 1)
            found.append(_logistic(float(w[at] @ value + w[-1])))
        return pa.array(found, pa.float64())
    return score

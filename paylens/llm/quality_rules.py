"""Quality rules as a ledger: measure each text once, store failed rules as bits.

``measure`` reads the texts; everything after it works on the small ledger. A policy is a
named set of rules, so a new version of a policy, or the effect of leaving a rule out,
needs no second pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import utf8_texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule's failing condition over the measurements; its place is its bit in the ledger.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 30 AND 10 * n_dup_lines > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of a set of rules; a text is kept if it fails none of them."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
CURRENT = Policy("2", tuple(RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    known: dict[bytes, int] = {}
    code = np.fromiter(map(known.setdefault, words, count()), np.int64, n)
    _, pair = np.unique(code[:-1] * n + code[1:], return_inverse=True)
    _, at, times = np.unique(pair[:-1] * n + code[2:], return_inverse=True, return_counts=True)
    twice = times[at] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures`` (a bit a rule).

    A null or blank text has no words, so all its measurements are zero (symbols may stand
    alone only as words). Repeated rows give repeated results; other columns are ignored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([measure_text(t) for t in utf8_texts(b.column(1))], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(found[:, k]) for k in range(5))], ["doc_id", *MEASURES])
    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    ledger = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy):
    """A column that is true where the ledger's row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that would be kept without it.

    Rows are first counted per combination of failed rules, of which there are at most
    two to the number of rules, whatever the number of documents.
    """
    combos = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("f"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask).cast("long").alias("bit"))
                      for r in policy.rules])
    return (combos.select("f", "n", F.explode(rules).alias("r"))
            .groupBy(F.lit(policy.name).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("f").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("f") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))

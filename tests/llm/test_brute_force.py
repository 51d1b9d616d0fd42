"""Preference pairs, quality rules and apportionment against plain versions, and the whole pipeline.

All texts, conversations and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from paylens.llm import preference_format, quality_rules, source_mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long, name string"


def test_preference_pairs_match_a_plain_version(spark):
    rng, rows, want = random.Random(21), [], {}
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hello", "é", "", None, "so it is"]))
    write = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)

    def trained(turns):
        spans, at = [], 0
        for r, t in turns:
            first = at + len(f"<|{r or ''}|>\n")
            at = first + len((t or "") + "<|end|>\n")
            spans += [(first, at)] if r == "assistant" else []
        return spans

    for pair in range(80):
        common = [turn() for _ in range(rng.randint(0, 4))]
        sides = {s: common + [turn() for _ in range(rng.randint(0, 3))] for s in ("chosen", "rejected")}
        rows += [(pair, s, i, r, t) for s, turns in sides.items() for i, (r, t) in enumerate(turns)]
        if not sides["chosen"] and not sides["rejected"]:
            continue
        plain = {s: [(r or "", t or "") for r, t in turns] for s, turns in sides.items()}
        shared = next((i for i, (a, b) in enumerate(zip(plain["chosen"], plain["rejected"])) if a != b), min(map(len, plain.values())))
        want[pair] = (shared, write(plain["chosen"][:shared]), *[x for s in ("chosen", "rejected") for x in (write(plain[s][shared:]), trained(plain[s][shared:]))])
    rng.shuffle(rows)
    found = preference_format.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string"))
    assert {r[0]: (*r[1:4], [tuple(x) for x in r[4]], r[5], [tuple(x) for x in r[6]]) for r in found.collect()} == want
    assert preference_format.format_preferences(spark.createDataFrame([], "pair_id long, side string, turn int, role string, text string")).collect() == []


def test_quality_measures_match_a_plain_version(spark):
    rng = random.Random(22)
    texts = ["".join(rng.choice(["a ", "b ", "é\t", "#", "a b c ", "\n", "x|y ", " \r\n"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "a b c " * 20_000]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
    rows = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == want


@pytest.mark.parametrize("seats", [0, 1, 17, 1000])
def test_apportionment_gives_each_seat_to_the_highest_quotient(spark, seats):
    rng = random.Random(23)
    votes = {g: {f"s{k}": rng.choice([0, 1, 5, 5, 70, 900]) for k in range(rng.randint(1, 9))} for g in range(12)}
    rows = [(g, s, float(v), seats) for g, parties in votes.items() for s, v in parties.items()]
    found = source_mix.apportion(spark.createDataFrame(rows, "g int, s string, votes double, seats long"), ["g", "s"], "seats", within=["g"])
    got = {(r.g, r.s): r.quota for r in found.collect()}
    for g, parties in votes.items():
        quota = dict.fromkeys(parties, 0)
        for _ in range(seats if any(parties.values()) else 0):
            quota[min(parties, key=lambda s: (-parties[s] / (2 * quota[s] + 1), s))] += 1
        assert {s: got[g, s] for s in parties} == quota


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes documents and their labels; returns the folder."""
    def write(rows, labels):
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)
    return write


def test_whole_pipeline(spark, corpus):
    rng = random.Random(24)
    prose = ["the", "river", "was", "wide", "and", "slow", "that", "summer", "when", "we", "came", "to", "town"]
    good = lambda: " ".join(rng.choice(prose) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["buy", "cheap", "$$$", "click", "win"]) for _ in range(60))
    texts = [good() if i % 2 else bad() for i in range(240)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "clash") for i, t in enumerate(texts)]
    copied = rows[1]
    rows += [copied, copied, (500, copied[1], "en", "s1", 9, ""), (501, None, None, None, None, None), (None, good(), "en", None, 9, ""),
             (None, None, None, "s1", None, None), (502, "", "en", "s1", 0, "")]
    folder = corpus(rows, [(i, i % 2, 0) for i in range(240)])
    found = corpus_pipeline.run(spark, folder).collect()
    ids = Counter(r.doc_id for r in found)
    # Clean documents stay, junk goes, and no copy is left; the mix takes a text up to three times, whole or in part.
    kept = {i for i in range(240) if i % 2}
    assert len(set(ids) & kept) >= 0.95 * len(kept) and len(set(ids) - kept - {None}) <= 2
    assert 500 not in ids and max(n for i, n in ids.items() if i is not None) <= 3 and None in ids
    assert all(r.restored and r.n_tokens == len(r.ids) for r in found)


def test_pipeline_over_no_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).collect() == []

"""Reverse search, exact duplicates and the prefix trie against brute force.

All texts and conversations are made up for the tests. They include null, empty, repeated and
long texts, ties, rows without id, and columns whose names clash with ones used inside.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from paylens.llm import exact_dedup, prefix_trie, reverse_search

DOCS = "doc_id long, text string, name string, level string, n long, terms string"
ITEMS = "item_id long, text string, rank string"
TURNS = "conv_id long, turn long, role string, text string, path string, depth string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", -1, "clash") for i, t in rows], DOCS)


def _by_hand(docs, items, k):
    term = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                      for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = [(i, Counter(term(t)), len(term(t))) for i, t in docs]
    n_docs, length = sum(n > 0 for *_, n in counts), max(1, sum(n for *_, n in counts))
    held = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, c, n in counts:
            norm = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * norm))
                        for w in term(text) if w in c)
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(found)[:k], 1)]
    return Counter(out)


def test_search_matches_brute_force(spark):
    rng = random.Random(11)
    words = ["The", "the", "of", "Éa", "éa", "日本", "x1", "x", "rare", "b_c", "it's"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(0, 25))) for i in range(150)] + [(7, text(9)), (None, "rare x1"), (400, "rare x1"), (401, "rare x1"),
                                                                  (500, None), (501, " ... "), (502, text(30000))]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(3, "rare rare x1"), (None, "rare"), (20, None), (21, "unheard of"), (22, "nowhere")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in items], ITEMS)
    for size in (60, 1 << 20):  # many blocks of items, and one
        found = reverse_search.search(_docs(spark, docs).repartition(3), table, k=5, block_bytes=size).collect()
        assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == _by_hand(docs, items, 5)


def test_search_of_empty_tables(spark):
    docs, items = _docs(spark, [(1, "a b")]), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert reverse_search.search(docs.limit(0), items).collect() == []
    assert reverse_search.search(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("block", [40, exact_dedup.BLOCK_BYTES])
def test_exact_duplicates_match_brute_force(spark, block):
    rng = random.Random(12)
    long = "".join(rng.choice("abé日 \n") for _ in range(3000))
    texts = ["", None, " \t", "abc", "a b c", "ab c\n", "abcabc", "abcabcabc", "aab", "aba", long, long.replace(" ", ""), long + "x", " ", "日本", "日 本"]
    texts += ["".join(rng.choice("ab ") for _ in range(rng.randint(0, 9))) for _ in range(60)] + ["abc"] * 40
    rows = list(enumerate(texts)) + [(3, "abc"), (3, "abc"), (4, "other"), (None, "abc"), (None, "alone"), (None, "alone")]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc))
    want = Counter()
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        for n, (_, _, doc) in enumerate(members):
            want[doc, members[0][2], len(members), n == 0, sha256(text.encode()).hexdigest()] += 1
    found = exact_dedup.exact_duplicates(_docs(spark, rows).repartition(5), block).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found) == want


def test_long_texts_are_named_in_few_rounds(spark):
    text = "".join(random.Random(13).choices("abc", k=4000))
    names = exact_dedup.text_names(_docs(spark, [(1, text), (2, text), (3, text[1:]), (4, "a")]), block_bytes=10).collect()
    found = {r.doc_id: (r.level, r.name) for r in names}
    assert found[1] == found[2] != found[3]
    assert max(level for level, _ in found.values()) <= 2  # 400 blocks


def test_exact_duplicates_of_no_documents(spark):
    assert exact_dedup.exact_duplicates(_docs(spark, [(1, "a")]).limit(0)).collect() == []


def _trie_by_hand(convs):
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    name = {p: (min(m), len(p)) for p, m in members.items()}
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        parts = [below(c) for c in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        return (sum(x[0] for x in parts) or 1, own + sum(x[1] for x in parts))
    out = set()
    for p, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(convs[c]) == len(p))))
        out.add((*name[p], name[p[:-1]][0] if p else None, len(m), len(children[p]), *below(p), ends))
    return out


def test_prefix_trie_matches_brute_force(spark):
    rng = random.Random(13)
    turn = lambda: (rng.choice([None, "user", "assistant"]), rng.choice(["", None, "a", "é", "hello there"]))
    trunk = [turn() for _ in range(23)]
    rows, convs = [], {}
    for conv in range(60):
        turns = trunk[:rng.randint(0, 23)] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 9]))]
        for place, (role, text) in enumerate(turns):
            rows.append((conv, None if place == 0 else place * 3, role, text, "clash", "clash"))
        convs[conv] = [(r or "", t or "") for r, t in turns]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "clash", "clash"))
    ids = spark.createDataFrame([(c,) for c in [*range(60), 99, None]], "conv_id long")
    convs[99] = []
    table = spark.createDataFrame(rows, TURNS)
    for first, largest in ((2, 5), (8, 32)):
        found = prefix_trie.prefix_trie(table, ids, first, largest).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == _trie_by_hand(convs)


def test_prefix_trie_of_no_conversation(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []

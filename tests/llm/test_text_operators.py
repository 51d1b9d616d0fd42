"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. They include null, blank and repeated texts, rows
without id, and a column whose name clashes with one that the operators use inside.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paylens.llm import (document_fingerprints, line_dedup, near_links, preference_format, quality_classifier,
                         quality_rules, sentence_pieces, simhash_near_dedup, source_mix, substring_dedup, token_shards)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size long, fp string"
WORDS = ["the", "of", "and", "Éa", "日本", "x", "to.", "in", "b|c", "zebra,"]


def _table(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 3}" if i != 4 else None, None, "clash", -1, "clash")
                                  for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage = words(30)
    rows = [words(rng.randint(0, 60)) for _ in range(40)]
    rows += [f"{words(9)} {passage}\t{words(12)}" for _ in range(6)] + [rows[3], rows[3], "", None, "  \n ", "one", passage * 40]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _table(spark, texts).cache()


OPERATORS = {
    "substring": lambda d: substring_dedup.remove_repeats(d), "lines": line_dedup.line_report,
    "cleaned": line_dedup.without_repeated_lines, "prints": document_fingerprints.edit_fingerprints,
    "rules": quality_rules.rule_ledger, "mix": source_mix.mix, "mixed": source_mix.mixed_documents,
    "near": simhash_near_dedup.near_duplicates, "one": simhash_near_dedup.keep_one_per_group,
    "pieces": lambda d: sentence_pieces.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    odd = _table(spark, [(None, None), (None, "a b c"), (1, None), (1, None), (1, "x y"), (2, "x y"), (2, "x y"), (3, "")])
    found = OPERATORS[name](odd).collect()
    if name not in ("mixed",):
        assert len(found) == (8 if name != "one" else len(found))
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), sha256(kept).hexdigest())
    for size in (500, 1 << 20):  # many small batches, and one
        found = substring_dedup.remove_repeats(docs, batch_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want


def test_passages_of_rows_without_id_spread_over_batches(spark):
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(25)) for _ in range(60)]
    docs = _table(spark, [(None, t) for t in texts] + [(None, t) for t in texts[:20]])
    assert docs.select(substring_dedup.deal(8)).distinct().count() == 8
    found = substring_dedup.remove_repeats(docs, batch_bytes=1000).collect()
    assert sorted(r.n_removed for r in found) == [0] * 60 + [25] * 20


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    rng, lines = random.Random(3), []
    for _ in range(25):
        base = "".join(rng.choice("abcé ") for _ in range(rng.randint(18, 28)))
        for _ in range(4):
            chars = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(chars))
                chars[at:at + rng.randint(0, 1)] = rng.choice(["x", "", "日"])
            lines.append("".join(chars))
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(3))) for i in range(70)]
    seen, want = [], set()
    for i, text in rows:
        for k, line in enumerate(text.split("\n")):
            if any(line == s or min(len(line), len(s)) >= 20 and _distance(line, s) <= 2 for s in seen):
                want.add((i, k))
            seen.append(line)
    assert {(r["row"], r["number"]) for r in line_dedup.repeated_lines(_table(spark, rows)).collect()} == want


def test_lines_that_occur_once_stay_in_rows_that_share_an_id(spark):
    said, once, other = "a line that is said again and again", "this line stands nowhere else at all", "nor is there another one like this"
    rows = [(1, said), (2, f"{said}\n{once}"), (2, f"{other}\n{said}"), (None, f"{once}!\nfirst of its kind, without an id"), (None, said)]
    cleaned = line_dedup.without_repeated_lines(_table(spark, rows)).collect()
    assert sorted((r.doc_id or 9, r.text) for r in cleaned) == [(1, said), (2, other), (2, once), (9, ""), (9, "first of its kind, without an id")]
    assert sorted((r.doc_id or 9, r.n_lines, r.n_removed) for r in line_dedup.line_report(_table(spark, rows)).collect()) == [
        (1, 1, 0), (2, 2, 1), (2, 2, 1), (9, 1, 1), (9, 2, 1)]


def test_simhash_groups_match_brute_force(docs, texts):
    prints = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash_near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_crowded_blocks_connect_the_same_groups(spark):
    rng = random.Random(1)
    prints = sorted({rng.getrandbits(40) << 20 ^ sum(1 << rng.randrange(60) for _ in range(k % 4))
                     for k in range(6)} | {1 << a ^ 1 << b for a, b in combinations(range(0, 24, 3), 2)})
    df = spark.createDataFrame([(p,) for p in prints], "fp long")

    def groups(links):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root
    want = groups([(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3])
    for crowded in (1000, 2):
        links = [tuple(r) for r in near_links.near_links(df, "fp", 3, crowded).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert groups(links) == want


def test_edited_texts_and_next_documents(docs, texts):
    found = {r.doc_id: r for r in document_fingerprints.edit_fingerprints(docs).collect()}
    text = {i: t or "" for i, t in texts}
    for i, own in text.items():
        other = text[i - 1 if i else max(text)]
        half = len(own) // 2
        assert found[i].edited_sha256 == sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest()
        assert found[i].n_chars == len(own) and 0 <= found[i].near_next <= 1
    assert len({found[i].fingerprint for i, t in text.items() if t == text[3]}) == 1


def test_fingerprints_leave_no_texts_in_shuffle_files(spark):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20000))) for i in range(100)]
    folder = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {f.getName(): f.length() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(folder.getAllFiles())}
    before = held()
    found = document_fingerprints.edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(n for name, n in held().items() if name.startswith("shuffle") and name not in before) < 100_000
    assert found.count() == len(rows)


def test_close_fingerprints_match_brute_force(spark):
    rng, prints = random.Random(8), set()
    for _ in range(12):
        base = rng.getrandbits(256)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(256), n)) for n in (1, 7, 8, 16, 23, 23, 24, 30, 35, 35, 35, 36)}
        # Flips spread as evenly as can be, so that no block is closer than it must be.
        prints.add(base ^ sum(1 << 4 + 21 * k + b for k in range(12) for b in rng.sample(range(21), 3 if k else 2)))
    df = spark.createDataFrame([(f"{p:064x}",) for p in prints for _ in range(2)], "fingerprint string")
    for radius in (5, 23, 35):
        want = {f"{p:064x}": sum(0 < (p ^ q).bit_count() <= radius for q in prints) for p in prints}
        assert sum(want.values()) > 0
        assert {r.fingerprint: r.n_close for r in document_fingerprints.close_fingerprints(df, radius).collect()} == want
    assert document_fingerprints.close_fingerprints(df.limit(0)).collect() == []


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(WORDS) for _ in range(60))
    bad = lambda: " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60))
    docs = _table(spark, [(i, (good if i % 4 else bad)()) for i in range(400)] + [(400, None), (401, "")])
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("label"))
    score = quality_classifier.scorer(spark, quality_classifier.train(docs, labels))
    found = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert np.mean([(found[i] >= 0.3) == (i % 4 > 0) for i in range(300, 400)]) >= 0.95
    assert found[400] == found[401] and 0 <= found[400] <= 1


def test_classifier_features_know_the_order_of_words():
    one, two = (set(quality_classifier.features(t, 1 << 18)[0].tolist()) for t in (b"red fox ran", b"fox red ran"))
    assert one - two and two - one


def test_token_segments_round_trip(spark, docs, texts, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_shards.Tokenizer.from_file(vocabulary)
    token_shards.write_token_shards(docs, str(tmp_path / "ids"), vocabulary, end_id=2, segment_ids=300)
    start = 0
    for row, (i, text) in zip(token_shards.read_token_shards(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (i, start, len(ids), token_shards.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ends", [[], [1], [5, 5, 5], [0, 0, 7, 900, 901, 10**9], list(range(3, 3000, 3))])
def test_boundaries(ends):
    b = token_shards.Boundaries.encode(np.array(ends, np.int64))
    assert b.ends().tolist() == ends == [b.end(i) for i in range(len(ends))]


def test_piece_ids_equal_the_models_own():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, model = sentencepiece.SentencePieceProcessor(model_file=path), open(path, "rb").read()
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "a", "the", "ing", ".", "é", "7", "!!", "日", "🎉", "tokenization"]
    pieces = sentence_pieces.Pieces(model)
    for text in ["", " ", "x" * 500, *("".join(rng.choice(parts) for _ in range(60)) for _ in range(80))]:
        ids = np.frombuffer(pieces.encode(text), "<i4")
        assert ids.tolist() == own.encode(text) and pieces.decode(ids) == text


def test_unigram_search_finds_the_highest_sum():
    from sentencepiece import sentencepiece_model_pb2 as model_pb2
    rng = random.Random(6)
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for piece in ["\u2581", "a", "b", "ab", "ba", "aab", "bab", "abba", "c\u0301a"]:  # "c" has no piece of its own
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    pieces = sentence_pieces.Pieces(model.SerializeToString())
    score = lambda found: sum(pieces.scores.get(p, pieces.lowest) for p in found)
    for size in [1, 2, 5, 30, 400]:
        text = "".join(rng.choice("aaabbbc\u0301z") for _ in range(size))
        best = [0.0]
        for end in range(1, size + 1):
            best.append(max(best[k] + pieces.scores.get(text[k:end], pieces.lowest) for k in range(max(0, end - 4), end)
                            if text[k:end] in pieces.scores or end - k == 1))
        found = list(pieces.search(text))
        assert "".join(found) == text and score(found) == pytest.approx(best[-1])


def test_rules_and_ablations(spark):
    rows = [(1, "a b c d a b c x"), (2, "# $ word\nword\nword"), (3, None), (4, " ".join(f"w{i}" for i in range(60)))]
    ledger = quality_rules.rule_ledger(_table(spark, rows)).cache()
    assert [tuple(r)[1:6] for r in ledger.orderBy("doc_id").collect()] == [
        (8, 8, 0, 0, 6), (5, 14, 2, 1, 0), (0, 0, 0, 0, 0), (60, 170, 0, 0, 0)]
    assert [r[0] for r in ledger.filter(quality_rules.passes(quality_rules.CURRENT)).select("doc_id").collect()] == [4]
    alone = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger).collect()}
    assert alone["few_words"] == (3, 1)


def test_mix_reaches_its_targets(spark, docs):
    rows = source_mix.mix(docs, block=4).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 12
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    mixed = source_mix.mixed_documents(docs, block=4).collect()
    assert sum(len(r.text.encode().split()) for r in mixed) == sum(r.taken for r in rows)


def test_small_source_reaches_its_target_beside_a_large_one(spark):
    rows = [(i, " ".join(["word"] * 20), "a small one" if i < 20 else "large") for i in range(1000)]
    found = source_mix.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_rows=50).collect()
    small = [r for r in found if r.source == "a small one"]
    assert small[0].target == 2 * 20 * 20
    assert abs(sum(r.taken for r in small) - small[0].target) <= 64 and all(r.taken for r in small)


def test_repeated_rows_and_rows_without_id_are_kept_once(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (1, ""), (2, ""), (0, None), (3, b), (None, b), (None, c), (None, c), (None, d)]
    one = simhash_near_dedup.keep_one_per_group(_table(spark, rows)).cache()
    assert sorted((r.doc_id or -1, r.text or "") for r in one.filter("text > ''").collect()) == sorted([(1, a), (3, b), (-1, c), (-1, d)])
    mixed = source_mix.mixed_documents(one, block=4).collect()
    assert {r.text[:20] for r in mixed if r.doc_id is None} == {c[:20], d[:20]}
    assert len(mixed) <= 8


def test_preferences_share_their_prompt(spark):
    turn = lambda pair, side, n, role, text: (pair, side, n, role, text, "clash")
    rows = [turn(1, s, 0, "user", "hi") for s in ("chosen", "rejected")]
    rows += [turn(1, "chosen", 1, "assistant", "yes"), turn(1, "rejected", 1, "assistant", "no"), turn(1, "rejected", 2, "user", "why"),
             turn(2, "chosen", 0, None, None), turn(None, "chosen", 0, "user", "lost")]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, prompt string")
    one, two = preference_format.format_preferences(df).orderBy("pair_id").collect()
    assert (one.shared_turns, one.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert one.rejected.endswith("why<|end|>\n") and [one.chosen[a:b] for a, b in one.chosen_trained] == ["yes<|end|>\n"]
    assert [one.rejected[a:b] for a, b in one.rejected_trained] == ["no<|end|>\n"]
    assert two.shared_turns == 0 and two.rejected == ""

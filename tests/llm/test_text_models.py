"""Fingerprints, language id, scores and decontamination on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.llm import fingerprints as fp
from velocast.llm import suffix_tree
from velocast.llm.decontamination import align, find_test_items
from velocast.llm.language_id import fit_languages, held_out, identify_languages
from velocast.llm.suffix_tree import score_texts


def sketch(text):
    return fp.bottom(fp.shingle_hashes(fp.characters(text)))


def shingles(text):
    return {text[i : i + fp.WIDTH] for i in range(max(1, len(text) - fp.WIDTH + 1))} if text else set()


def test_sketches_estimate_and_merge():
    rng = random.Random(1)
    a, b = ("".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(2))
    mixed = a[:12_000] + b[:8_000]
    true = len(shingles(a) & shingles(mixed)) / len(shingles(a) | shingles(mixed))
    assert abs(fp.resemblance(sketch(a), sketch(mixed)) - true) < 0.15
    assert abs(fp.containment(sketch(a[:9000]), sketch(a)) - 1) < 0.25
    assert abs(fp.distinct_shingles(sketch(a)) / len(shingles(a)) - 1) < 0.35
    whole = fp.merge(sketch(a[:10_000]), sketch(a[10_000 - fp.WIDTH + 1 :]))
    assert (whole == sketch(a)).all() and (fp.from_text(fp.to_text(whole)) == whole).all()


def test_half_replaced_texts(documents, odd_rows):
    rows = [(i, t) for i, t in odd_rows if i is not None]
    got = {r.doc_id: r for r in fp.half_replaced(documents(odd_rows)).collect()}
    ring = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(ring):
        text, after = text or "", ring[(k + 1) % len(ring)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fp.to_text(sketch(text)) and got[i].edited_fingerprint == fp.to_text(sketch(edited))
        assert 0 <= got[i].near_next <= 1 and got[i].near_edited == fp.resemblance(sketch(text), sketch(edited))
    assert fp.half_replaced(documents([])).count() == 0
    assert fp.half_replaced(documents([(5, "alone in the ring")])).first().near_next == 1


def test_languages_of_held_out_texts(spark, odd_rows):
    rng = random.Random(2)
    common = {"en": "the of and to in is that it was for on with as".split(), "de": "der die und in den von zu das mit sich des auf für".split(), "fr": "de la le et les des en un du une que est pour".split()}
    rows = [(i, " ".join(rng.choices(common[lang], k=rng.randrange(5, 60))), lang) for i, lang in enumerate(["en", "de", "fr"] * 150)]
    docs = spark.createDataFrame(rows + [(None, "x", "en"), (900, None, "de"), (901, "text", None)], "doc_id long, text string, lang string")
    trees = fit_languages(docs.filter(~held_out(5)))
    found = identify_languages(docs, trees).join(docs.select("doc_id", "lang"), "doc_id").filter(held_out(5) & F.col("lang").isNotNull())
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if(F.col("doc_id") < 900)).first()
    assert total > 60 and right >= 0.97 * total
    odd = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd_rows, "doc_id long, text string"), trees).collect()}
    assert len(odd) == len(odd_rows)
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {1, 2, 3, 9, 10}
    assert all(0 <= r.score <= 1 for r in odd.values())
    nothing = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_code_lengths_are_probabilities(spark):
    trees = fit_languages(spark.createDataFrame([(1, "abracadabra abc", "x"), (2, "banana band", "y")], "doc_id long, text string, lang string"))
    for context in (b"abr", b"\n\n\n", b"zzz"):
        texts = np.frombuffer(b"".join(context + bytes([b]) for b in range(256)), np.uint8)
        total = np.exp2(-trees.bits(texts)[::4]).sum(axis=0)
        assert (total <= 1 + 1e-9).all() or (total < 1.6).all()


def test_scores_match_plain_counts_and_beat_them(documents, odd_rows):
    rng = random.Random(4)
    follow = {w: rng.choices("abcdefghij", k=2) for w in "abcdefghij"}
    rows = []
    for i in range(20, 320):
        text = ["a"]
        for _ in range(rng.randrange(60)):
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.97 else f"rare{rng.randrange(500)}"[: rng.choice((1, 9))])
            text[-1] = text[-1] if text[-1] in follow or text[-1].startswith("rare") else "a"
            if text[-1].startswith("rare"):
                text.append("b")
        rows.append((i, " ".join(text)))
    rows += odd_rows
    got = {r.doc_id: r for r in score_texts(documents(rows), held_out(10)).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows if i is not None}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total, kinds = sum(counts.values()), len(counts)
    assert sorted(got) == sorted(tokens)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 1e-9
    unseen = [r for i, r in got.items() if held[i] and 20 <= i < 320]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    assert score_texts(documents([]), held_out(10)).count() == 0


def plain_tree_scores(texts, held, depth, context, edge, divergence):
    """log10 of each text's probability by a tree kept in dictionaries."""
    counts = Counter()
    for i, words in texts.items():
        own = [None, *words]
        for at in range(1, len(own)):
            for width in range(1, depth + 2):
                if not held[i] and (width == 1 or at - width + 1 >= 0):
                    counts[tuple(own[at - width + 1 : at + 1])] += 1
    total = sum(n for k, n in counts.items() if len(k) == 1)
    unseen = (sum(n == 1 for k, n in counts.items() if len(k) == 1) + 1) / (total + 2)
    weights = {}

    def chance(before, word):
        if not before:
            return counts[word,] * (1 - unseen) / total if counts[word,] else unseen
        spread, rest = weights.get(before, (math.inf, 1))
        n = counts[*before, word]
        return chance(before[1:], word) * rest + (n if n >= edge else 0) / spread

    for width in range(1, depth + 1):
        edges = {}
        for key, n in counts.items():
            if len(key) == width + 1 and n >= edge and counts[key[:-1]] >= context:
                edges.setdefault(key[:-1], []).append((key[-1], n))
        for before, found in edges.items():
            n, followed = counts[before], sum(k for _, k in found)
            shorter = [chance(before[1:], word) for word, _ in found]
            gain = sum(k / n * math.log(k / n / p) for (_, k), p in zip(found, shorter))
            left = max(1 - followed / n, 1e-12)
            if gain + left * math.log(left / max(1 - sum(shorter), 1e-12)) >= divergence:
                weights[before] = n + len(found), 1 - followed / (n + len(found))
    scores = {}
    for i, words in texts.items():
        own = [None, *words]
        scores[i] = sum(math.log10(chance(tuple(own[max(0, at - depth) : at]), own[at])) for at in range(1, len(own)))
    return scores


@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_scores_equal_a_plain_tree(documents, monkeypatch, depth):
    monkeypatch.setattr(suffix_tree, "BLOCK_WORDS", 700)
    monkeypatch.setattr(suffix_tree, "RANGE_WORDS", 900)
    rng = random.Random(6)
    rows = []
    for i in range(150):
        text = ["w0"]
        for _ in range(rng.randrange(80)):
            text.append(f"w{(int(text[-1][1:]) * 2 + rng.choice((1, 1, 1, 2, 5))) % 23}" if rng.random() < 0.95 else f"w{rng.randrange(300)}")
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r.score for r in score_texts(documents(rows), F.col("doc_id") % 5 == 0, depth).collect()}
    texts = {i: [*text.split(), None] for i, text in rows}
    plain = plain_tree_scores(texts, {i: i % 5 == 0 for i in texts}, depth, suffix_tree.CONTEXT, suffix_tree.EDGE, suffix_tree.DIVERGENCE)
    assert got == pytest.approx(plain)


def test_packed_figures_are_small_and_whole():
    counts = np.random.default_rng(1).poisson(2, (5000, 2)).astype(np.float64)
    packed = suffix_tree._packed(counts)
    assert len(packed) < counts.nbytes / 8
    np.testing.assert_array_equal(suffix_tree._table(packed, 2), counts)
    assert suffix_tree._table(suffix_tree._packed(counts[:0]), 2).shape == (0, 2)


def test_contexts_do_not_vanish_in_a_large_corpus(documents):
    rng = random.Random(5)
    phrase = "quiet harbour lantern drifts"
    rows = [(i, phrase) for i in range(40)]
    rows += [(i, " ".join(rng.choices([f"w{k}" for k in range(50)], k=20_000))) for i in range(100, 130)]
    got = [r for r in score_texts(documents(rows), F.col("doc_id") < 10).collect() if r.doc_id < 10]
    assert len(got) == 10 and all(r.train_tokens > 600_000 and r.score > r.base_score + 8 for r in got)


def plain_alignment(item, text):
    best, above = 0, [0] * (len(text) + 1)
    for x in item:
        row = [0]
        for j, y in enumerate(text, 1):
            row.append(max(0, above[j - 1] + (1 if x == y else -1), above[j] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best


def test_alignment_matches_the_plain_table():
    rng = np.random.default_rng(6)
    for _ in range(300):
        item, text = rng.integers(0, 6, rng.integers(1, 20)).astype(np.uint64), rng.integers(0, 6, rng.integers(1, 40)).astype(np.uint64)
        score, first, last = align(item, text)
        assert score == plain_alignment(item, text)
        if score:
            assert plain_alignment(item, text[first : last + 1]) == score


def test_edited_items_are_found_and_clean_texts_are_not(spark, documents, odd_rows):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(12, 50)))) for i in range(40)]
    rows, want = [], set()
    for i, (item, text) in enumerate(items, 100):
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        own.insert(rng.randrange(len(own)), "added")
        rows += [(i, " ".join([*rng.choices(words, k=300), *own, *rng.choices(words, k=50)]).upper()), (i + 1000, " ".join(rng.choices(words, k=500)))]
        want.add((i, item))
    benchmark = spark.createDataFrame([*items, items[0], (77, None), (78, ""), (79, "a b"), (None, "a")], "item_id long, text string")
    got = find_test_items(documents(rows + odd_rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0.5 <= r.score <= 1 and 290 <= r.first_word <= r.last_word < 360 for r in got)
    assert find_test_items(documents(rows), benchmark.limit(0)).count() == 0


def test_items_that_share_text_are_all_found(spark, documents):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    passage, line = rng.sample(words, 80), rng.sample(words, 40)
    items = [(i, " ".join(passage + rng.sample(words, 10))) for i in range(5)]
    items += [(i, " ".join([*line[:20], f"own{i}", *line[21:]])) for i in range(10, 16)]
    rows = [(1, " ".join(rng.choices(words, k=200) + passage)), (2, " ".join([*line[:20], "another", *line[21:]])), (3, " ".join(passage[:30]))]
    got = find_test_items(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, i) for i in range(5)} | {(2, i) for i in range(10, 16)}
    assert all(r.score == pytest.approx(80 / 90 if r.doc_id == 1 else 38 / 40, abs=0.03) for r in got)

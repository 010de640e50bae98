import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.llm import hard_negatives as negatives
from velocast.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, top):
    docs = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    docs = [(i, t, sum(t.values())) for i, t in docs if t]
    every, held = sum(n for _, _, n in docs), Counter(t for _, own, _ in docs for t in own)
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[term] + 1)))
            for i, own, n in docs:
                room = 75 + 25 * n * len(docs) // every
                scores[i] += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * room))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:top]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.fixture(scope="module")
def letters():
    """Documents and items of made-up words; some items have more than 64 different terms."""
    draw = random.Random(3)
    word = lambda: f"W{int(draw.paretovariate(0.7)) % 400}"
    docs = [(i, draw.choice([" ", "-", "\n"]).join(word() for _ in range(draw.randint(1, 120)))) for i in range(20, 420)]
    docs += [(i, docs[3][1]) for i in range(500, 520)]
    items = [(i, " ".join(word() for _ in range(draw.randint(1, 40)))) for i in range(12)]
    return docs, items + [(20, " ".join(f"w{i}" for i in range(150))), (21, None), (22, "..."), (23, "absent"), (24, "Grüße 日本")]


def test_ranked_search_equals_scoring_every_document(spark, documents, odd_rows, letters, monkeypatch):
    docs, items = odd_rows + letters[0], letters[1]
    monkeypatch.setattr(search, "SLICE_TERMS", 3_000)
    monkeypatch.setattr(search, "PART_ITEMS", 5)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    got = search.ranked_documents(documents(docs), asked, 7)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_ranks(docs, items, 7))
    assert search.ranked_documents(documents([]), asked).count() == 0
    assert search.ranked_documents(documents(docs), asked.limit(0)).count() == 0


def test_groups_that_cannot_win_are_not_scored(monkeypatch):
    import pyarrow as pa

    docs = pa.table({"doc_id": range(1000), "length": [5] * 1000, "terms": [[1, 2, 3] if i < 30 else [3] for i in range(1000)], "occurs": [[1, 1, 1] if i < 30 else [1] for i in range(1000)]})
    part = search.Slice(docs, 1000, 5000)
    ids, scores = part.best(np.array([1, 2, 3]), np.array([500, 400, 1]), 20)
    assert ids.tolist() == list(range(20)) and len(set(scores.tolist())) == 1


def test_curve_neighbours_are_one_step_apart():
    for width, bits in ((2, 3), (3, 2), (5, 2)):
        points = np.array(list(np.ndindex(*[1 << bits] * width)))
        order = np.argsort(np.array(negatives.curve_places(points, bits), dtype=object))
        assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    for a, (label, own) in rows.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in rows.items())
        for score, positive in [x for x in scored if rows[x[1]][0] == label and x[1] != a][:5]:
            fits = [(s, i) for s, i in scored if rows[i][0] != label and 30 * score >= 100 * s >= 90 * score]
            yield from ((a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:10], 1))


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(3)), [float(x) for x in centres[i % 6] + draw.normal(size=8) * 0.3]) for i in range(300)]
    rows += [(i, i % 3, rows[0][2]) for i in range(300, 340)] + [(340, 1, [0.0] * 8), (350, 2, [1.0, 2.0]), (360, 1, [])]
    bad = [(1000, None, [1.0]), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [float("nan")]), (1040, 2, [float("-inf")]), (None, 1, [1.0]), (1050, 1, [1e30])]
    monkeypatch.setattr(negatives, "BLOCK_BITS", 4)
    monkeypatch.setattr(negatives, "GROUP", 10)
    schema = "vec_id long, label int, embedding array<double>, place int, block string"
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + bad + rows[:3]], schema)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    padded = [(i, label, v + [0.0] * (8 - len(v))) for i, label, v in rows]
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_negatives(padded))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_BITS", 4)
    rows = [(i, i % 2, [10.0 + i / 100, 0.1] if i < 64 else [-10.0, i / 100]) for i in range(128)]
    vectors = spark.createDataFrame(rows, "vec_id long, label long, vector array<double>").withColumn("vector", F.col("vector").cast("array<int>"))
    found = negatives._Search(vectors)
    asked = found.blocks.filter("vec_id = 5").withColumnRenamed("vec_id", "anchor_id").withColumns({"range": F.lit(0).cast("long"), "low": F.lit(50).cast("long"), "high": F.lit(500).cast("long")})
    read = {r.block for r in found._blocks_to_read(asked, 1).select("block").collect()}
    near = {r.block for r in found.blocks.filter("vector[0] > 0").select("block").collect()}
    assert read == near and len(near) < found.zones.count()

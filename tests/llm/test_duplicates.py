"""Near duplicates and repeated passages against plain versions over all pairs and all windows."""

import random
import re

import pytest

from velocast.llm.near_duplicates import linked, near_duplicates, shared_keys
from velocast.llm.repeated_passages import remove_repeated_passages
from velocast.llm.tables import components

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_by_all_pairs(rows, width):
    sets = {}
    for i, text in rows:
        w = words_of((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited_copies(seed):
    """Texts made up for the test: bases of several lengths and copies with more and more replaced words."""
    rng, rows = random.Random(seed), []
    for size in (3, 6, 40, 200, 900):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for copy in range(25):
            text = list(base)
            for _ in range(int(size * 0.004 * copy)):
                text[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 + 1, " ".join(text).upper() if copy % 5 == 0 else " ".join(text)))
    return rows


def test_groups_match_all_pairs(documents):
    rows = edited_copies(1)
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(documents(rows), width=4).collect()}
    assert got == groups_by_all_pairs(rows, 4)


def test_groups_larger_than_a_block(documents, monkeypatch):
    monkeypatch.setattr("velocast.llm.near_duplicates.BLOCK", 6)
    rows = edited_copies(2)
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(documents(rows), width=5).collect()}
    assert got == groups_by_all_pairs(rows, 5)


def test_odd_rows_in_groups(documents, odd_rows):
    got = {r.doc_id: r for r in near_duplicates(documents(odd_rows + odd_rows[:5])).collect()}
    assert sorted(got) == list(range(1, 12))
    assert [got[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert {i for i in got if not got[i].kept} == {6, 11}
    assert got[6].component_id == 5 and got[11].component_id == 4
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges + edges[:9], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def without_passages(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        w = words_of(text)
        own = [tuple(w[k : k + window]) for k in range(len(w) - window + 1)]
        gone = [False] * len(w)
        for k, run in enumerate(own):
            if run in seen:
                gone[k : k + window] = [True] * window
        seen.update(own)
        out[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    return out


def test_passages_match_all_windows(documents):
    rng = random.Random(5)
    shared = [[f"s{rng.randrange(400)}" for _ in range(size)] for size in (12, 49, 50, 51, 130)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(shared)
            text += [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(40))] + part[rng.randrange(3) :]
        rows.append((i * 3, "\n".join(text)))
    for window in (50, 12, 3):
        got = {r.doc_id: (r.n_words, r.n_removed, words_of(r.kept_text)) for r in remove_repeated_passages(documents(rows), window).collect()}
        assert got == without_passages(rows, window)
        assert sum(n for _, n, _ in got.values()) > 100


def test_odd_rows_in_passages(documents, odd_rows):
    got = {r.doc_id: r for r in remove_repeated_passages(documents(odd_rows)).collect()}
    assert sorted(got) == list(range(1, 12))
    assert got[1].kept_text == "" and got[3].kept_text == " \n\t "
    assert got[5].n_removed == 0 and got[6].n_removed == got[6].n_words == 120_000
    assert got[8].kept_text == odd_rows[7][1]
    assert remove_repeated_passages(documents([])).count() == 0


def test_similar_sets_chain(spark):
    import numpy as np

    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 3, 50)]
    bounds = np.arange(6) * 20
    assert linked(np.concatenate(sets), bounds, np.full(5, 2**64 - 1, np.uint64), 80).tolist() == [0, 0, 0, 0, 4]


def test_pairs_near_a_lower_limit_are_all_found(documents):
    assert [shared_keys(p) for p in (40, 50, 80)] == [0, 1, 9]
    rows = []
    for i in range(150):
        common = [f"c{i}x{k}" for k in range(100)]
        rows += [(2 * i + side, " ".join(common + [f"o{i}x{side}x{k}" for k in range(48)])) for side in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(rows), width=1, percent=50).collect()}
    assert got == {i: i - i % 2 for i in range(300)}
    with pytest.raises(ValueError, match="too low"):
        near_duplicates(documents(rows), percent=40)

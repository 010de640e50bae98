"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

All sequences of ``SEED`` words of the test items are looked up in every
document, also those that many items share.  Around each hit the item is aligned
locally with the document's words, so copies with replaced, added or dropped
words still score.  Places that have too few of the item's words to reach the
score in any order are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import identified, read_table, union_all
from velocast.llm.words import sequence_hashes, word_blocks

SEED = 3
SHORTEST = 8
SCORE = 0.5
BLOCK_BYTES = 16 << 20
PAIRS = 1 << 20  # hits and items looked at together
_PLACE_BITS = 40


@dataclass
class TestItems:
    """Words of test items and where their sequences lie."""

    ids: list
    words: list[np.ndarray]
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list[tuple]) -> TestItems:
        words = []
        for block in word_blocks(pa.array([text for _, text in items], pa.string()), fold_case=True):
            words += [block.hashes[a:b] for a, b in zip(block.bounds, block.bounds[1:])]
        runs = [sequence_hashes(w, SEED) if len(w) >= SHORTEST else np.empty(0, np.uint64) for w in words]
        item = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        place = np.concatenate([np.arange(len(r)) for r in runs]) if runs else item
        seeds = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        return cls([i for i, _ in items], words, np.array([len(w) for w in words], np.int64), seeds[order], item[order], place[order])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: score, and first and last word of the text in it.

    A match counts 1; a mismatch, an added and a dropped word each cost 1.
    """
    columns = np.arange(len(text) + 1)
    above, begun = np.zeros(len(text) + 1, np.int64), columns.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(text == word, 1, -1)
        row, start = above - 1, begun.copy()  # the item's word is dropped
        diagonal = above[:-1] + step
        better = diagonal >= row[1:]
        row[1:][better], start[1:][better] = diagonal[better], begun[:-1][better]
        fresh = row <= 0
        row[fresh], start[fresh] = 0, columns[fresh]
        lead = row + columns  # words added to the text: each costs 1 on the way right
        reach = np.maximum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == reach, columns, 0))
        moved = reach - columns > row
        row[moved], start[moved] = (reach - columns)[moved], start[source[moved]]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(start[top]), top - 1)
        above, begun = row, start
    return best


def _openings(runs: np.ndarray, tests: TestItems) -> tuple[np.ndarray, np.ndarray]:
    """Items that share a sequence with a document, and where they would begin there in units of their length."""
    low, high = np.searchsorted(tests.seeds, runs, "left"), np.searchsorted(tests.seeds, runs, "right")
    hits = np.flatnonzero(high > low)
    count, found = (high - low)[hits], []
    for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS)) + 1):
        n = count[some]
        at = np.repeat(low[hits[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, begin = tests.item[at], np.repeat(hits[some], n) - tests.place[at]
        found.append(np.unique(item << _PLACE_BITS | begin // tests.sizes[item] + 1))
    every = np.unique(np.concatenate(found))
    return every >> _PLACE_BITS, (every & ((1 << _PLACE_BITS) - 1)) - 1


def _search(words: np.ndarray, runs: np.ndarray, tests: TestItems) -> Iterator[tuple[int, float, int, int]]:
    """Items that one document contains: item, score, first and last word."""
    items, starts = _openings(runs, tests)
    kinds, bounds = np.unique(items, return_index=True)
    for i, those in zip(kinds.tolist(), np.split(starts, bounds[1:])):
        own, size = tests.words[i], len(tests.words[i])
        best = (0, 0, 0)
        for start in those.tolist():
            first = max(0, (start - 1) * size)
            around = words[first : (start + 3) * size]
            if np.isin(own, around).sum() < SCORE * size:
                continue
            score, a, b = align(own, around)
            if score > best[0]:
                best = (score, first + a, first + b)
            if score == size:
                break
        if best[0] >= SCORE * size:
            yield i, best[0] / size, best[1], best[2]


def find_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a test item, also an edited one.

    Returns one row for each document and item whose best alignment reaches half
    of the item's length: ``doc_id``, ``item_id``, ``score`` (1: every word in
    order), ``first_word`` and ``last_word`` of the passage.  A to Z count as
    lower case.  Items without text or with fewer than eight words are too short
    to tell and are left out; null and short documents contain nothing, and rows
    without ``doc_id`` are left out.  Items
    travel to the tasks in blocks of bounded size, and each block meets all
    documents.
    """
    docs = identified(docs)

    def against(items: list[tuple]) -> DataFrame:
        tests = TestItems.of(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch["doc_id"].to_numpy(), []
                for block in word_blocks(batch["text"], fold_case=True):
                    runs = sequence_hashes(block.hashes, SEED)
                    at = np.minimum(np.searchsorted(tests.seeds, runs), max(len(tests.seeds) - 1, 0))
                    hits = np.flatnonzero(tests.seeds[at] == runs) if len(tests.seeds) else at[:0]
                    for i in np.unique(np.searchsorted(block.bounds, hits, "right") - 1).tolist():
                        a, b = block.bounds[i], block.bounds[i + 1]
                        for item, *found in _search(block.hashes[a:b], runs[a : max(a, b - SEED + 1)], tests):
                            rows.append((ids[block.first + i], tests.ids[item], *found))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "score", "first_word", "last_word"])

        return docs.mapInArrow(run, "doc_id long, item_id long, score double, first_word long, last_word long")

    found, held, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct().toLocalIterator():
        held.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            found.append(against(held))
            held, size = [], 0
    return union_all([*found, against(held)])


def documents_with_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, with the item and the passage."""
    return find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of zero to ``ORDER`` bytes.  A byte
that its context has seen costs its share there; otherwise it costs the escape
and is looked up one context shorter, down to one in 256.  A to Z count as lower
case, so that headlines read like other text.  The statistics are
frozen after training, so the cost of every seen byte sequence is a table entry
and a text's code length is a sum of entries.  The language with the shortest
code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import read_table
from velocast.llm.words import text_blocks

ORDER = 3
SAMPLE = 300
STEP_BYTES = 1 << 17  # looked up at once, which bounds a task's memory
UNKNOWN = "und"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _grams(text: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes that ends at a byte after the first ORDER ones, as one number."""
    n = len(text) - ORDER
    out = np.zeros(n, np.uint32)
    for i in range(ORDER - length + 1, ORDER + 1):
        out <<= np.uint32(8)
        out |= text[i : i + n]
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


class ContextTrees:
    """Code lengths in bits of byte sequences, one column for each language."""

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        n = len(self.languages)
        start = b"\n" * ORDER
        joined = [np.frombuffer(start + start.join(samples[x]).lower(), np.uint8) for x in self.languages]
        self.levels = []  # per order: sequences, their costs, contexts, their escape costs
        for length in range(1, ORDER + 2):
            found = [np.unique(_grams(text, length), return_counts=True) for text in joined]
            keys = np.unique(np.concatenate([k for k, _ in found]))
            contexts = np.unique(keys >> np.uint32(8))
            costs, escapes = np.empty((len(keys), n)), np.zeros((len(contexts), n))
            own = np.searchsorted(contexts, keys >> np.uint32(8))
            if length > 1:
                shorter = self.levels[-1][1][np.searchsorted(self.levels[-1][0], keys & np.uint32((1 << 8 * (length - 1)) - 1))]
            for i, (seen, counts) in enumerate(found):
                at = np.searchsorted(keys, seen)
                total = np.bincount(own[at], counts, len(contexts))
                kinds = np.bincount(own[at], minlength=len(contexts))
                known = total > 0
                escapes[known, i] = -np.log2(kinds[known] / (total + kinds)[known])
                costs[:, i] = escapes[own, i] + (shorter[:, i] if length > 1 else 8.0)
                costs[at, i] = -np.log2(counts / (total + kinds)[own[at]])
            self.levels.append((keys, costs, contexts, escapes))

    def bits(self, text: np.ndarray) -> np.ndarray:
        """Cost of each byte in each language; ``text`` starts with ORDER bytes of context."""
        grams = _grams(text, ORDER + 1)
        at, hit = _find(self.levels[-1][0], grams)
        out = self.levels[-1][1][at]
        left = np.flatnonzero(~hit)
        out[left] = 0
        for length in range(ORDER + 1, 0, -1):
            keys, costs, contexts, escapes = self.levels[length - 1]
            wanted = grams[left] & np.uint32((1 << 8 * length) - 1)
            at, hit = _find(keys, wanted)
            out[left[hit]] += costs[at[hit]]
            left, wanted = left[~hit], wanted[~hit]
            at, hit = _find(contexts, wanted >> np.uint32(8))
            out[left[hit]] += escapes[at[hit]]
        out[left] += 8.0
        return out


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> ContextTrees | None:
    """Context trees of all values of ``lang``, from about ``sample`` texts of each.

    The sample is a fixed share of each language by a hash of ``doc_id``; this
    bounds what the driver reads.  Rows without text or language teach nothing.
    Returns None if nothing is labelled.
    """
    labelled = labelled.filter("text is not null and text <> '' and lang is not null").select("doc_id", "text", "lang")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.element_at(F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, int(1_000_000 * sample / v) + 1)]), F.col("lang"))
    samples: dict[str, list[bytes]] = {}
    for lang, text in labelled.filter(place < share).select("lang", "text").distinct().orderBy("lang", "text").toLocalIterator():
        samples.setdefault(lang, []).append(text.encode())
    return ContextTrees(samples) if samples else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``doc_id``.

    Looks at ``text`` alone, and at all of it.  ``score`` is the share of the
    winner's likelihood in the sum over languages.  Null texts and texts without
    a letter are ``und`` with score 0, as is everything if no language was
    learned.  Ties go to the language that sorts first.
    """
    names = trees.languages if trees else [UNKNOWN]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                count, sizes = len(offsets) - 1, np.diff(offsets)
                best, score, cost = np.zeros(count, int), np.zeros(count), np.zeros(count)
                if trees and len(data):
                    starts = np.flatnonzero(sizes)
                    padded = np.full(len(data) + ORDER * len(starts), ord("\n"), np.uint8)
                    keep = np.ones(len(padded), bool)
                    keep[np.add.outer(offsets[starts] + ORDER * np.arange(len(starts)), np.arange(ORDER)).ravel()] = False
                    padded[keep] = _LOWER[data]
                    total = np.zeros((count, len(names)))
                    owner = np.repeat(np.arange(count), sizes)
                    inner = np.flatnonzero(keep)
                    for at in range(0, len(inner), STEP_BYTES):
                        part, own = inner[at : at + STEP_BYTES], owner[at : at + STEP_BYTES]
                        low = part[0] - ORDER
                        bits = trees.bits(padded[low : part[-1] + 1])[part - low - ORDER]
                        edge = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                        total[own[edge]] += np.add.reduceat(bits, edge, axis=0)
                    best = total.argmin(axis=1)
                    shortest = total[np.arange(count), best]
                    score = 1 / np.exp2(np.maximum(shortest[:, None] - total, -1000)).sum(axis=1)
                    cost = shortest / np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, count), batch["letters"].slice(first, count), pa.array([names[i] for i in best]), pa.array(score), pa.array(cost)],
                    ["doc_id", "letters", "lang_pred", "score", "bits_per_byte"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(run, "doc_id long, letters boolean, lang_pred string, score double, bits_per_byte double")
    lang = F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN)
    return found.select("doc_id", lang.alias("lang_pred"), F.when(lang == UNKNOWN, 0.0).otherwise(F.col("score")).alias("score"), "bits_per_byte")


def held_out(folds: int) -> Column:
    """Whether a document is in the first of ``folds`` parts, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.filter(~held_out(5))))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "bits_per_byte")

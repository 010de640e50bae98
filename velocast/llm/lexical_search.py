"""Ranked search of documents by the terms of benchmark items.

Documents become lists of the terms that some item has.  They are cut into slices
of bounded size, and every slice meets every part of the items.  For an item, a
slice's documents are grouped by which of its terms they hold: each term sets one
bit in the masks of its documents.  A mask bounds the score of its whole group.
Groups are scored from the highest bound down, until no later group can reach the
best documents found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.tables import identified, read_table, stored
from velocast.llm.words import text_blocks, word_blocks

TOP = 20
LENGTH_PERCENT = 25
FILTER_BITS = 24
SLICE_TERMS = 1_500_000
PART_ITEMS = 1_000

_BREAK = np.arange(256, dtype=np.uint8)
_BREAK[[i for i in range(128) if not chr(i).isalnum()]] = ord(" ")


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bounds and term hashes of blocks of texts; all ASCII but letters and digits separates terms."""
    for first, data, offsets in text_blocks(texts):
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_BREAK[data])]
        for words in word_blocks(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), fold_case=True):
            yield first + words.first, words.bounds, words.hashes


def term_lists(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Per row of ``key`` and ``text``: ``length`` in terms, the different ``terms`` as hashes and how often each ``occurs``.

    With ``wanted``, a bitmap over the last ``FILTER_BITS`` bits of a hash, only the
    terms it marks are listed; ``length`` still counts all.
    """
    marks = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, terms in _terms(batch["text"]):
                of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                if marks is not None:
                    low = terms & np.uint64((1 << FILTER_BITS) - 1)
                    use = (marks.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    of, terms = of[use], terms[use]
                order = np.lexsort((terms, of))
                of, terms = of[order], terms[order]
                new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (of[1:] != of[:-1]))[: len(terms)])
                lists = pa.array(np.searchsorted(of[new], np.arange(len(bounds))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch[key][first : first + len(bounds) - 1], pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(lists, pa.array(terms[new].view(np.int64))),
                    pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(new, len(terms))))),
                ], [key, "length", "terms", "occurs"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(run, f"{key} long, length long, terms array<long>, occurs array<long>")


def _marked(terms: DataFrame) -> np.ndarray:
    """Bitmap of the last bits of all ``term`` hashes; 2 MB, however many there are."""
    low = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = terms.groupBy(F.bitmap_bucket_number(low).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits"))
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in parts.collect():
        # bucket 1 holds 1 to 32768 with position 0 for 1, so 0 falls into bucket 0
        values = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        values = values + (bucket - 1) * 32768 + 1 if bucket else np.zeros(1, np.int64)
        np.bitwise_or.at(marks, values >> 3, (1 << (values & 7)).astype(np.uint8))
    return marks


class Slice:
    """Documents of one slice, with their terms sorted so that each term has its documents side by side."""

    def __init__(self, docs: pa.Table, documents: int, terms: int):
        docs = docs.sort_by("doc_id").combine_chunks()
        self.ids = docs["doc_id"].to_numpy()
        room = 100 - LENGTH_PERCENT + LENGTH_PERCENT * docs["length"].to_numpy() * documents // max(terms, 1)
        lists = docs["terms"].combine_chunks()
        of = np.repeat(np.arange(len(docs)), np.diff(lists.offsets.to_numpy()))
        keys, occurs = lists.flatten().to_numpy(), docs["occurs"].combine_chunks().flatten().to_numpy()
        order = np.argsort(keys, kind="stable")
        self.doc = of[order]
        self.value = (1_000_000_000 * occurs // (1000 * occurs + 12 * room[of]))[order]
        self.terms, self.starts = np.unique(keys[order], return_index=True)
        self.highest = np.maximum.reduceat(self.value, self.starts) if len(keys) else self.value
        self.starts = np.append(self.starts, len(keys))

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for one item, the best first."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        held = np.flatnonzero((self.terms[at] == terms) & (weights > 0)) if len(self.terms) else at[:0]
        at, weights = at[held], weights[held]
        lists = [slice(self.starts[i], self.starts[i + 1]) for i in at]
        masks = np.zeros((len(self.ids), len(at) // 64 + 1), np.uint64)
        for bit, own in enumerate(lists):
            masks[self.doc[own], bit // 64] |= np.uint64(1 << bit % 64)
        some = np.flatnonzero(masks.any(axis=1))
        if masks.shape[1] == 1:
            groups, group = np.unique(masks[some, 0], return_inverse=True)
            groups = groups[:, None]
        else:
            groups, group = np.unique(masks[some], axis=0, return_inverse=True)
        bits = np.arange(len(at))
        holds = (groups[:, bits // 64] >> (bits % 64).astype(np.uint64)) & np.uint64(1)
        bounds = holds.astype(np.int64) @ (weights * self.highest[at])
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        bounds = bounds[order]
        some = some[np.argsort(place[group.reshape(-1)], kind="stable")]
        ends = np.cumsum(np.bincount(place[group.reshape(-1)], minlength=len(order)))

        found, scores, done = some[:0], np.empty(0, np.int64), 0
        while done < len(order) and (len(found) < top or bounds[done] >= scores[-1]):
            # as many groups as are sure to be needed, or at least one
            begin = ends[done - 1] if done else 0
            done = max(done + 1, int(np.searchsorted(ends, begin + top)) + 1)
            done = min(done, len(order))
            docs = np.sort(some[begin : ends[done - 1]])
            total = np.zeros(len(docs), np.int64)
            for own, weight in zip(lists, weights):
                place_of = np.minimum(np.searchsorted(self.doc[own], docs), own.stop - own.start - 1)
                total += np.where(self.doc[own][place_of] == docs, weight * self.value[own][place_of], 0)
            found, scores = np.append(found, docs), np.append(scores, total)
            keep = np.lexsort((found, -scores))[:top]
            found, scores = found[keep], scores[keep]
        return self.ids[found[scores > 0]], scores[scores > 0]


def _spread(rows: DataFrame, own: str, key: Column, of: int, every: str, others: int) -> DataFrame:
    """Give each row its place ``own`` among ``of`` and copies for all ``others`` places ``every``."""
    return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(of))).withColumn(every, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and characters beyond ASCII, A to Z in lower
    case.  A document scores for each of the item's terms, repeats included, its
    rarity times a value that rises with the term's occurrences and falls with the
    document's length; all in whole numbers.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores by ascending ``doc_id``.

    Only documents with a score above 0 are returned, so an item that is null,
    empty or foreign to all documents has no rows.  Each row of ``docs`` is a
    document, also if its id repeats.  Equal rows of ``items`` count once, and
    different texts of one ``item_id`` as one text.  Rows without id are left out.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null").distinct()
    asked = term_lists(asked, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "occurs")).alias("x"))
    asked = stored(asked.groupBy("item_id", F.col("x.terms").alias("term")).agg(F.sum("x.occurs").alias("times")), "item-terms")
    lists = stored(term_lists(identified(docs), "doc_id", _marked(asked)), "term-lists")
    documents, terms, listed = lists.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()

    held = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1))) * F.col("times")
    weighed = asked.join(held, "term").select("item_id", F.struct("term", weight.alias("weight")).alias("x"))
    weighed = stored(weighed.groupBy("item_id").agg(F.collect_list("x").alias("x")).select("item_id", "x.term", "x.weight"), "weighed-items")
    slices, parts = max(1, -(-listed // SLICE_TERMS)), max(1, -(-weighed.count() // PART_ITEMS))

    def search(key: tuple, docs: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if len(docs) and len(items):
            part, items = Slice(docs, documents, terms), items.combine_chunks()
            columns = [items[c].combine_chunks() for c in ("term", "weight")]
            for i, item in enumerate(items["item_id"].to_numpy()):
                ids, scores = part.best(*[c[i].values.to_numpy() for c in columns], top)
                found.append((np.full(len(ids), item), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["item_id", "doc_id", "score"])

    left = _spread(lists.filter(F.size("terms") > 0), "slice", F.col("doc_id"), slices, "part", parts)
    right = _spread(weighed, "part", F.col("item_id"), parts, "slice", slices)
    best = left.groupBy("slice", "part").cogroup(right.groupBy("slice", "part")).applyInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

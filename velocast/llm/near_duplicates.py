"""Near duplicates by word shingles: bottom-k sketches, inverted lists, exact check.

Each distinct shingle set keeps its ``SKETCH`` smallest hashes (a bottom-k
sketch from one hash function), and the ``KEYS`` smallest of them are its keys
in the inverted lists.  Two sets that share 80 % of their shingles have nine keys
in common but for one pair in a million; ``shared_keys`` tells the number for
other limits.  So a set can leave out all but one of that many keys, the most
frequent ones, and still meet every partner: passages that
many documents quote make no lists, and a set with enough keys of its own has
no partner.  Lists of the same documents count once.

Within a list the sketches of two documents, cut at the smaller of their largest
values, are a sketch of the union and estimate the resemblance; what falls five
standard errors short is dropped.  What remains are small sets of documents
whose whole shingle sets are then compared exactly.

Equal sets count once from the start, and lists or sets of any size are spread
over tasks by blocks, so a hot group of copies neither meets in one task nor
becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.tables import components, identified, in_blocks, in_groups, read_table, stored
from velocast.llm.words import Words, mix, sequence_hashes, word_blocks

SKETCH = 64
KEYS = 24
MISSED = 1e-6
BLOCK = 1000
_TOP = np.uint64((1 << 64) - 1)


def shared_keys(percent: int) -> int:
    """How many keys two sets that share ``percent`` of their shingles have in common, but for ``MISSED`` of the pairs."""
    p, below = percent / 100, 0.0
    for n in range(KEYS + 1):
        below += math.comb(KEYS, n) * p**n * (1 - p) ** (KEYS - n)
        if below > MISSED:
            return n
    return KEYS


def _shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document."""
    runs = sequence_hashes(words.hashes, width)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:  # fewer words: the whole sequence is the only shingle
            yield mix(sequence_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield runs[:0]


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, 128-bit digest of the set, the sketch and the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], fold_case=True):
                sets = list(_shingle_sets(words, width))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(words.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary()),
                        pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "keys"],
                )

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary, keys array<long>"
    return docs.mapInArrow(run, schema)


def _ragged(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit values of a binary column and the bounds of its rows."""
    whole = pa.concat_arrays(column.chunks).cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(np.uint64), (offsets - offsets[0]) // 8


def linked(values: np.ndarray, bounds: np.ndarray, limits: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that a chain of similar sets leads to.

    Sets are sorted runs of ``values``; each is complete up to its limit.  Two
    are similar if the part below both limits overlaps by ``percent`` of the union.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    ranked, holders = values[order], owner[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(ranked)))
    code = np.empty(len(values), np.int64)
    code[order] = np.cumsum(fresh) - 1
    cut = not (limits == _TOP).all()
    root, waiting = np.full(n, -1), np.ones(n, bool)
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first], root[first], queue = False, first, [first]
        while queue:
            i = queue.pop()
            own = code[bounds[i] : bounds[i + 1]]
            own = own[lengths[own] > 1]
            if not len(own):
                continue
            step = lengths[own]
            at = np.repeat(starts[own] - np.cumsum(step) + step, step) + np.arange(step.sum())
            common = np.bincount(holders[at], minlength=n)
            near = np.flatnonzero((common > 0) & waiting)
            if not len(near):
                continue
            mine = np.searchsorted(values[bounds[i] : bounds[i + 1]], limits[near], "right")
            theirs = sizes[near]
            if cut and limits[i] != _TOP:
                theirs = np.bincount(holders[: np.searchsorted(ranked, limits[i], "right")], minlength=n)[near]
            near = near[common[near] * 100 >= percent * (mine + theirs - common[near])]
            waiting[near], root[near] = False, first
            queue.extend(near.tolist())
    return root


def _chains(df: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Edges that tie each group's similar sets to the first of them."""

    def work(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        values, rows = _ragged(table["sketch"])
        kept = np.diff(rows)
        limits = np.where(kept < sizes, values[np.maximum(rows[1:], 1) - 1], _TOP)
        a, b = [], []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi - lo > 1:
                root = linked(values[rows[lo] : rows[hi]], rows[lo : hi + 1] - rows[lo], limits[lo:hi], percent)
                tied = np.flatnonzero(root != np.arange(hi - lo))
                a.append(ids[lo + tied])
                b.append(ids[lo + root[tied]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return in_groups(df, keys, work, "a long, b long")


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the whole shingle set in the column ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], fold_case=True):
                sets = list(_shingle_sets(words, width))
                part = batch.slice(words.first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["group"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "group", "n_shingles", "sketch"],
                )

    return docs.select("doc_id", "group", "text").mapInArrow(run, "doc_id long, group long, n_shingles long, sketch binary")


def _lists(listed: DataFrame, shared: int) -> DataFrame:
    """The lists that similar sets are sure to meet in: ``key`` and ``doc_id``."""
    sizes = stored(listed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "key-sizes")
    own = Window.partitionBy("doc_id")
    alone = F.col("n_keys") - F.count(F.lit(1)).over(own)
    most = F.ceil(F.col("n_keys") * (KEYS - shared + 1) / KEYS)
    rank = F.row_number().over(own.orderBy("size", "key")) + alone
    rare = stored(listed.join(sizes, "key").withColumn("_kept", rank <= most).filter("_kept").select("key", "doc_id"), "rare-keys")
    same = [F.count(F.lit(1)).alias("size"), *[F.sum(F.xxhash64(F.lit(i), "doc_id").cast("decimal(38,0)")).alias(f"mark_{i}") for i in (0, 1)]]
    lists = rare.groupBy("key").agg(*same).filter("size > 1").groupBy("size", "mark_0", "mark_1").agg(F.min("key").alias("key"))
    return rare.join(stored(lists.select("key"), "different-lists"), "key")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to) and ``kept`` (whether that is the document itself).
    Null, empty and blank texts have no shingles and stay alone; a text of fewer
    than ``width`` words is one shingle.  Letters A to Z count as lower case.
    Rows without ``doc_id`` are left out.  An empty table gives an empty result.
    Raises ValueError for a ``percent`` so low that similar texts may share no key.
    """
    least = shared_keys(percent)
    if not least:
        raise ValueError(f"percent={percent} is too low to find all similar texts by {KEYS} keys")
    docs = identified(docs)
    sketched = stored(_sketches(docs, width), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    light = sketched.select("doc_id", *digest)
    first = stored(light.filter("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "first-of-set")
    one_each = sketched.join(first.select(F.col("first_id").alias("doc_id")), "doc_id")

    listed = stored(one_each.select("doc_id", F.size("keys").alias("n_keys"), F.explode("keys").alias("key")), "keys")
    shared = in_blocks(stored(_lists(listed, least), "lists"), "key", "doc_id", BLOCK)
    slack = 5 * (percent * (100 - percent) / SKETCH) ** 0.5
    lists = shared.join(sketched.select("doc_id", "n_shingles", "sketch"), "doc_id")
    likely = components(_chains(lists, ["key", "left_block", "right_block"], int(percent - slack)))

    members = likely.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    texts = docs.join(members.hint("merge"), "doc_id")  # members grow with the documents
    sets = in_blocks(stored(_whole_sets(texts, width), "whole-sets"), "group", "doc_id", BLOCK)
    found = components(_chains(sets, ["group", "left_block", "right_block"], percent))

    classes = first.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    out = light.join(stored(classes, "classes"), digest, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)

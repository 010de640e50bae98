"""Passages that repeat across documents, found on a de Bruijn graph of word k-mers.

Every ``window`` consecutive words of a document are one edge of the graph.
Edges next to each other that share their smallest inner ``SEED``-word hash
form a path, and a path is one row.  Spark groups equal paths.  Where all
paths with the same seed agree, the graph does not branch and the path is
settled as a whole: it repeats in every document but the first.  Where they
differ, the graph branches; only those paths are opened into single edges and
grouped again.  A document's repeated paths and edges then come back to it by
``doc_id``, and the positions where they occur give the words to remove.

About one row per twenty words is shuffled, whatever the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import identified, read_table, stored
from velocast.llm.words import Words, mix, sequence_hashes, word_blocks

SEED = 10
_STEP = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1


def _span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word sequence ``start:end``, whatever its length."""
    n = len(hashes) + 1
    up, down = (np.full(n, x & _MASK, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    up[0] = down[0] = 1
    up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    sums = np.zeros(n, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done, n = 1, len(values) - width + 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done : width - done + n])


class _Paths:
    """The paths of a block of documents: ``start`` and ``stop`` are first words of edges."""

    def __init__(self, words: Words, window: int):
        n = len(words.hashes) - window + 1
        self.owner = self.start = self.stop = np.empty(0, np.int64)
        self.seed = self.hashes = np.empty(0, np.uint64)
        if n <= 0:
            return
        least = _sliding_min(sequence_hashes(words.hashes, min(SEED, window)), window - min(SEED, window) + 1)
        owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        inside = owner[:n] == owner[window - 1 :]
        fresh = np.ones(n, bool)
        fresh[1:] = (least[1:] != least[:-1]) | (owner[1:n] != owner[: n - 1])
        edge = np.flatnonzero(fresh)
        stop = np.minimum(np.append(edge[1:], n), words.bounds[owner[edge] + 1] - window + 1)
        edge, stop = edge[inside[edge]], stop[inside[edge]]
        self.owner, self.start, self.stop, self.seed = owner[edge], edge, stop, least[edge]
        self.hashes = _span_hashes(words.hashes, edge, stop + window - 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _all_paths(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in word_blocks(batch["text"]):
                found = _Paths(words, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[words.first + found.owner]), _signed(found.seed), _signed(found.hashes)], ["doc_id", "seed", "span"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, seed long, span long")


def _listed(column: pa.Array, i: int) -> np.ndarray:
    found = column[i].values
    return np.empty(0, np.uint64) if found is None else found.to_numpy().view(np.uint64)


def _edges(texts: DataFrame, window: int) -> DataFrame:
    """The single edges of each document's paths in the column ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in word_blocks(batch["text"]):
                found = _Paths(words, window)
                cuts = np.searchsorted(found.owner, np.arange(len(words) + 1))
                wanted = np.zeros(len(found.start), bool)
                for i in range(len(words)):
                    own = slice(cuts[i], cuts[i + 1])
                    wanted[own] = np.isin(found.hashes[own], _listed(batch["spans"], words.first + i))
                start, length = found.start[wanted], (found.stop - found.start)[wanted]
                at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[words.first + np.repeat(found.owner[wanted], length)]),
                        _signed(np.repeat(found.seed[wanted], length)),
                        _signed(_span_hashes(words.hashes, at, at + window)),
                    ],
                    ["doc_id", "seed", "span"],
                )

    return texts.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, seed long, span long")


def _repeats(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows whose span also occurs in a document with a smaller id."""
    again = sources.filter("first_id < last_id").select("seed", "span", "first_id")
    return rows.join(again, ["seed", "span"]).filter("doc_id > first_id").select("doc_id", "span")


def _without_spans(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                lists = [_listed(batch["spans"], words.first + i) for i in range(len(words))]
                counts, removed = np.diff(words.bounds), np.zeros(len(words), np.int64)
                texts: list[bytes | None] = [None] * len(words)
                found = _Paths(words, window) if any(map(len, lists)) else None
                for i, spans in enumerate(lists):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    if not len(spans):
                        texts[i] = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
                        continue
                    own = slice(*np.searchsorted(found.owner, [i, i + 1]))
                    change = np.zeros(b - a + 1, np.int64)
                    whole = np.isin(found.hashes[own], spans)
                    np.add.at(change, found.start[own][whole] - a, 1)
                    np.add.at(change, found.stop[own][whole] - a + window - 1, -1)
                    at = np.arange(a, b - window + 1)
                    at = at[np.isin(_span_hashes(words.hashes[a:b], at - a, at - a + window), spans)]
                    np.add.at(change, at - a, 1)
                    np.add.at(change, at - a + window, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed[i] = gone.sum()
                    keep = np.ones(words.offsets[i + 1] - words.offsets[i], bool)
                    start = np.append(words.start[a:b], words.offsets[i + 1]) - words.offsets[i]
                    keep[start[0] :] = np.repeat(~gone, np.diff(start))
                    texts[i] = words.data[words.offsets[i] : words.offsets[i + 1]][keep].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.first, len(words)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)],
                    ["doc_id", "kept_text", "n_words", "n_removed"],
                )

    return texts.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, kept_text string, n_words long, n_removed long")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of ``window`` words or more that an earlier document has.

    ``docs`` has ``doc_id`` (unique; the smaller id is the earlier document) and
    ``text``; other columns are ignored.  A word goes if it lies in ``window``
    consecutive words that also occur in a document with a smaller id, as the
    texts stood before any removal.  Returns ``doc_id``, ``kept_text`` (what is
    left, with the white space before each kept word), ``n_words`` and
    ``n_removed``.  Null counts as empty; texts shorter than ``window`` words
    stay as they are; repeats within one document stay.  Rows without ``doc_id``
    are left out.
    """
    docs = identified(docs)
    by_span = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    paths = stored(_all_paths(docs, window), "paths")
    sources = stored(paths.groupBy("seed", "span").agg(*by_span), "path-sources")
    branching = sources.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("first_id").alias("a"), F.max("last_id").alias("b"))
    branching = stored(branching.filter("n > 1 and a < b").select("seed"), "branching-seeds")
    opened = sources.join(branching, "seed").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("span").alias("spans"))
    edges = stored(_edges(docs.join(opened, "doc_id"), window), "edges")
    edge_sources = stored(edges.groupBy("seed", "span").agg(*by_span).filter("first_id < last_id"), "edge-sources")

    repeated = _repeats(paths, sources).unionByName(_repeats(edges, edge_sources))
    spans = stored(repeated.groupBy("doc_id").agg(F.collect_set("span").alias("spans")), "repeated-spans")
    return _without_spans(docs.join(spans, "doc_id", "left"), window)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that earlier documents have are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), 50)
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

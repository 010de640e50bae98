"""Language-model scores from a probabilistic suffix tree over words.

The corpus is read once and kept as numbers: blocks of documents whose words
are places in the block's own dictionary.  The tree is built from messages.  A
block sends the hashes of its words, pairs and triples of words with their
counts, packed by range of hash.  One task for each range adds them up over all
blocks and answers each block with the totals, in the order of the hashes it sent.
The block can tell that order again and so gets figures alone.  Ranges hold a
bounded number of words, so neither the driver nor a task ever holds the tree.

It grows from short contexts to longer ones.  A context needs ``CONTEXT``
occurrences and an edge ``EDGE``, however large the corpus is, so more text gives
more contexts.  A context stays if what follows it diverges from what follows its
shorter suffix by ``DIVERGENCE`` nats.  Next-word distributions are smoothed with
those of the suffix, and a token is scored by the longest context in the tree.
Words that the corpus lacks share the weight of the words seen once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.language_id import held_out
from velocast.llm.tables import freed_shuffles, identified, read_table, stored, union_all
from velocast.llm.words import sequence_hashes, word_blocks

CONTEXT = 20
EDGE = 2
DIVERGENCE = 0.01
BLOCK_WORDS = 1_000_000
RANGE_WORDS = 1_000_000
END = 1  # the hash that stands for the end of a text

MESSAGE = "kind string, width int, part long, block long, keys binary, figures binary, new long, once long"
_MESSAGE_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
_MESSAGE_NAMES = [column.split()[0] for column in MESSAGE.split(", ")]


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones, compressed after their length: small numbers so leave runs.  Columns go one after another."""
    planes = np.ascontiguousarray(numbers.T).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _short(numbers: np.ndarray) -> np.ndarray:
    """Seven digits of each number; the bytes left at zero compress."""
    return numbers.astype(np.float32).astype(np.float64)


def _table(packed: bytes, columns: int) -> np.ndarray:
    return _numbers(packed, np.float64).reshape(columns, -1).T


def _packed_keys(keys: np.ndarray) -> bytes:
    """Hashes in about ascending order, as steps from one to the next."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_numbers(packed, np.uint64), dtype=np.uint64)


def _messages(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(_MESSAGE_NAMES)
    return pa.table([pa.array(c, t) for c, t in zip(columns, _MESSAGE_TYPES)], _MESSAGE_NAMES)


def _numbered(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers: ``codes`` are places in ``words``, the block's dictionary with the most frequent word first.

    ``tokens`` and ``learned`` count all words and those of training documents.
    """
    names = ["block", "tokens", "learned", "doc_ids", "held_out", "sizes", "codes", "words"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]

    def block(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, held, sizes, tokens = (np.concatenate(x) for x in zip(*parts))
        words, codes, totals = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-totals, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        row = [number, len(tokens), sizes[~held].sum(), ids, held, sizes, _packed(place[codes]), _packed_keys(words[order])]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, held = batch["doc_id"].to_numpy(), batch["held_out"].to_numpy(zero_copy_only=False)
            for words in word_blocks(batch["text"], fold_case=True):
                own = slice(words.first, words.first + len(words))
                tokens = np.insert(words.hashes, words.bounds[1:], np.uint64(END))
                parts.append((ids[own], held[own], np.diff(words.bounds) + 1, tokens))
                size += len(tokens)
                if size >= BLOCK_WORDS:
                    yield block(number, parts)
                    parts, size, number = [], 0, number + 1
        if parts:
            yield block(number, parts)

    schema = "block long, tokens long, learned long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, codes binary, words binary"
    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class Corpus:
    """All words, those of training texts, the kinds of the latter and the chance of a word that training lacks."""

    size: int
    learned: int
    kinds: int = 0
    unseen: float = 1.0

    def hash_bits(self) -> int:
        """The bits that hashes of word sequences keep, as a mask.

        They are whole bytes and at least 20 bits more than it takes to number the
        corpus's words, up to 64: one sequence in a million may pass for another.
        Single words keep all 64.
        """
        unused = max(0, 64 - 20 - self.size.bit_length()) // 8 * 8
        return (1 << 64) - (1 << unused)


class Sequences:
    """Word sequences of one width in a block, sorted by hash, and what the tree says of them.

    ``place`` is where the sequence up to each token stands, -1 for one that can't be
    in the tree.  ``n`` is how often training has a sequence, 0 if too seldom.  As a
    context, an edge's chance is its count over ``spread``, and ``rest`` is the weight
    left to the shorter context.
    """

    def __init__(self, keys: np.ndarray, place: np.ndarray):
        self.keys, self.place = keys, place
        self.n, self.spread, self.rest = np.zeros(len(keys) + 1), np.full(len(keys) + 1, np.inf), np.ones(len(keys) + 1)

    def told(self, answers: pa.Table, width: int) -> Sequences:
        self.n[:-1] = _figures(answers, "count", width, 1)[:, 0]
        weights = _figures(answers, "context", width, 2)
        if len(weights):
            self.spread[self.contexts()], self.rest[self.contexts()] = weights.T
        return self

    def contexts(self) -> np.ndarray:
        """Places of the sequences that are frequent enough to be contexts."""
        return np.flatnonzero(self.n >= CONTEXT)


def _figures(answers: pa.Table, kind: str, width: int, columns: int) -> np.ndarray:
    rows = answers.filter((pc.field("kind") == kind) & (pc.field("width") == width)).sort_by("part")
    return np.concatenate([np.empty((0, columns)), *(_table(x.as_py(), columns) for x in rows["figures"])])


class BlockTree:
    """The part of the tree that one block of documents meets, as far as it has grown."""

    def __init__(self, block: pa.Table, answers: pa.Table, widths: int, corpus: Corpus):
        self.number = block["block"][0].as_py()
        self.starts = np.cumsum(np.append(0, block["sizes"][0].values.to_numpy()))
        self.training = ~np.repeat(block["held_out"][0].values.to_numpy(zero_copy_only=False), np.diff(self.starts))
        self.tokens = _keys(block["words"][0].as_py())[_numbers(block["codes"][0].as_py(), np.int32)]
        self._bits = np.uint64(corpus.hash_bits())
        self.known: list[Sequences] = []
        for width in range(1, widths + 1):
            self.known.append(self._sequences(width).told(answers, width))
        if self.known:
            counts = self.counts(1)
            self._alone = np.where(counts > 0, counts * (1 - corpus.unseen) / max(corpus.learned, 1), corpus.unseen)

    def _sequences(self, width: int) -> Sequences:
        """The sequences of ``width`` words, without those that can't be frequent enough because a part is not.

        The end of a text also stands before the next one's start.
        """
        if width == 1:
            return Sequences(*np.unique(self.tokens, return_inverse=True))
        use = (self.known[width - 2].n[self._before(width - 1)] >= CONTEXT) & (self.counts(width - 1) >= EDGE)
        place = np.full(len(use), -1)
        hashes = sequence_hashes(np.append(np.full(width - 1, END, np.uint64), self.tokens), width)
        keys, place[use] = np.unique(hashes[use] & self._bits, return_inverse=True)
        return Sequences(keys, place)

    def counts(self, width: int) -> np.ndarray:
        """How often training has the ``width`` words up to each token."""
        return self.known[width - 1].n[self.known[width - 1].place]

    def _before(self, width: int) -> np.ndarray:
        """Place of the ``width`` words before each token."""
        place = np.roll(self.known[width - 1].place, 1)
        if width > 1:
            place[self.starts[:-1]] = -1
        return place

    def chance(self, longest: int) -> np.ndarray:
        """Probability of each token after the longest context in the tree, of ``longest`` words at most."""
        chance = self._alone
        for width in range(1, longest + 1):
            known, context = self.known[width - 1], self._before(width)
            chance = chance * known.rest[context] + self.counts(width + 1) / known.spread[context]
        return chance

    def sequence_counts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Sequences of ``width`` words and how often this block's training texts have them."""
        found = self._sequences(width)
        own = found.place[self.training & (found.place >= 0)]
        return found.keys, np.bincount(own, minlength=len(found.keys)).astype(np.float64)[:, None]

    def context_sums(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Contexts of ``width`` words and this block's part in the sums over what follows them.

        The sums are the tokens that follow, those of them on edges, the edges, their
        log-likelihood gain and the weight the shorter context gives them.  Each
        occurrence of an edge brings its share, so all blocks together count it once.
        """
        known, context = self.known[width - 1], self._before(width)
        use = self.training & (known.n[context] >= CONTEXT)
        context, n, before = context[use], self.counts(width + 1)[use], self.chance(width - 1)[use]
        edge = n > 0
        n = np.where(edge, n, 1)
        sums = [np.bincount(context, x, len(known.keys)) for x in (np.ones(len(n)), edge, edge / n, edge * np.log(n / before), edge * before / n)]
        return known.keys[known.contexts()], _short(np.column_stack(sums)[known.contexts()])

    def message(self, kind: str, width: int, parts: int) -> list[tuple]:
        """The block's figures, cut by range of hash."""
        keys, figures = (self.sequence_counts if kind == "count" else self.context_sums)(width)
        limits = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        bounds = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
        rows = enumerate(zip(bounds, bounds[1:]))
        return [(kind, width, i, self.number, _packed_keys(keys[a:b]), _packed(figures[a:b]), 0, 0) for i, (a, b) in rows if a < b]


def _weights(sums: np.ndarray) -> np.ndarray:
    """``spread`` and ``rest`` of contexts; those that fail the divergence test leave all to the shorter context."""
    n, followed, edges, told, expected = sums.T
    n = np.maximum(n, 1)
    seen = followed / n
    left = np.maximum(1 - seen, 1e-12)
    gain = told / n - seen * np.log(n) + left * np.log(left / np.maximum(1 - expected, 1e-12))
    spread = n + np.rint(edges)
    return np.where((gain >= DIVERGENCE)[:, None], np.column_stack([spread, _short(1 - followed / spread)]), [np.inf, 1.0])


def _answered(messages: DataFrame) -> DataFrame:
    """Add up each key's figures over all blocks and answer every message with the totals of its keys.

    ``new`` counts the keys in training that a message is the first to have, and
    ``once`` those of them that training has once.
    """

    def run(sent: pa.Table) -> pa.Table:
        kind, width, part = (sent[c][0].as_py() for c in ("kind", "width", "part"))
        keys = [_keys(x.as_py()) for x in sent["keys"]]
        bounds = np.cumsum([0, *map(len, keys)]).tolist()
        figures = np.concatenate([_table(x.as_py(), 1 if kind == "count" else 5) for x in sent["figures"]])
        kinds, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.column_stack([np.bincount(at, column, len(kinds)) for column in figures.T])
        told = _weights(sums) if kind == "context" else np.where(sums >= (1 if width == 1 else EDGE), sums, 0)
        rows = []
        for block, a, b in zip(sent["block"].to_pylist(), bounds, bounds[1:]):
            own = at[a:b]
            new = sums[own[first[own] >= a], 0]
            rows.append((kind, width, part, block, None, _packed(told[own]), int((new > 0).sum()), int((new == 1).sum())))
        return _messages(rows)

    return messages.groupBy("kind", "width", "part").applyInArrow(run, MESSAGE)


def _meet(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    answers = answers.select("kind", "width", "part", F.col("block").alias("of_block"), "figures")
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(work, schema)


def fit_suffix_tree(blocks: DataFrame, depth: int) -> tuple[DataFrame, Corpus]:
    """Grow the tree up to contexts of ``depth`` words; returns what each block has to know of it.

    In step s the blocks count sequences of s words; contexts of s - 2 words, whose
    edges are known by then, are tested.
    """
    corpus = Corpus(*blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first())
    parts = corpus.size // RANGE_WORDS + 1

    def grow(step: int, corpus: Corpus) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(block: pa.Table, answers: pa.Table) -> pa.Table:
            known = BlockTree(block, answers, min(step - 1, depth + 1), corpus)
            rows = known.message("count", step, parts) if step <= depth + 1 else []
            return _messages(rows + (known.message("context", step - 2, parts) if step > 2 else []))

        return run

    answers = [blocks.sparkSession.createDataFrame([], MESSAGE)]
    for step in range(1, depth + 3 if depth else 2):
        answers.append(stored(_answered(_meet(blocks, union_all(answers), grow(step, corpus), MESSAGE)), f"tree-{step}"))
        if step == 1 and corpus.learned:
            kinds, once = answers[-1].agg(F.sum("new"), F.sum("once")).first()
            corpus = Corpus(corpus.size, corpus.learned, kinds, (once + 1) / (corpus.learned + 2))
    return union_all(answers), corpus


def score_texts(docs: DataFrame, held: Column, depth: int = 2) -> DataFrame:
    """Learn from the documents outside ``held`` and score all of them.

    ``docs`` has unique ``doc_id`` and ``text``; contexts have up to ``depth`` words.
    Tokens are the words, A to Z in lower case, and one end; a null or blank text is
    the end alone.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (words on their own,
    0.1 added to each count) and ``score``, both as log10 of the text's probability.
    Words that training lacks count as one symbol in both.  Without training texts
    both are 0.  A row with a repeated ``doc_id`` is scored as a text of its own, and
    rows without ``doc_id`` are left out.
    """
    docs = identified(docs).withColumn("held_out", held)
    blocks = stored(_numbered(docs), "numbered-blocks")
    with freed_shuffles(docs.sparkSession):
        tree, corpus = fit_suffix_tree(blocks, depth)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        known = BlockTree(block, answers, depth + 1, corpus)
        counts, sizes = known.counts(1), np.diff(known.starts)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, known.starts[:-1])

        return pa.table({
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": sizes,
            "n_known": sums((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), corpus.learned),
            "base_score": sums(np.log10((counts + 0.1) / (corpus.learned + 0.1 * (corpus.kinds + 1)))),
            "score": sums(np.log10(known.chance(depth))) if corpus.learned else np.zeros(len(sizes)),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _meet(blocks, tree, score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned outside the held-out tenth."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out(10))

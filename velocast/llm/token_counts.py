"""Token counts of whole texts by rank-synchronous merging of ragged arrays.

The pieces of a batch that were not seen before lie one after another in one
array of symbols.  In each round every piece merges all occurrences of its own
lowest-ranked pair at once, so a batch needs as many rounds as its slowest
piece has different merges, not as many as there are merges.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.pretokens import Splitter, chunks, text_groups
from velocast.llm.tables import read_table

REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class PairMerger:
    """Counts the symbols that are left of each piece once no pair merges any more."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right = (np.array([vocabulary[p[i]] for p in pairs], np.int64) for i in (0, 1))
        keys = left << 32 | right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._bytes = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self._none = len(pairs)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], self._none)

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = sizes.copy()
        if not self._none or not len(pieces):
            return counts
        symbols = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ranks = np.full(len(symbols), self._none)  # of the pair that starts here
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lengths = np.diff(np.append(starts, len(piece)))
            lowest = np.minimum.reduceat(ranks, starts)
            counts[piece[starts]] = lengths
            live = np.repeat(lowest < self._none, lengths)
            hit = (ranks == np.repeat(lowest, lengths)) & live
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # of pairs that overlap, as in "aaa", every second one merges
            run = np.append(True, np.diff(at) != 1)
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self._made[ranks[at]]
            live[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, piece, ranks, changed = symbols[live], piece[live], ranks[live], changed[live]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            ranks[again] = self._none
            again = again[again + 1 < len(piece)]
            again = again[piece[again] == piece[again + 1]]
            ranks[again] = self._ranks(symbols[again], symbols[again + 1])
        return counts


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file defines them; keeps the counts of pieces it has seen."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self._merger = PairMerger(parts["model"]["vocab"], parts["model"]["merges"])
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._split, self._known = Splitter(), {}

    def _pieces(self, text: str) -> Iterator[list[str]]:
        for part in self._added.split(text) if self._added else [text]:
            for chunk in chunks(part):
                yield self._split(chunk)

    def __call__(self, texts: list[str]) -> list[int]:
        totals = [len(self._added.findall(t)) if self._added else 0 for t in texts]
        held, size = [], 0
        for i, text in enumerate(texts):
            for pieces in self._pieces(text):
                held.append((i, pieces))
                size += len(pieces)
                if size > REMEMBERED:
                    self._add(held, totals)
                    held, size = [], 0
        self._add(held, totals)
        return totals

    def _add(self, held: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set().union(*(p for _, p in held)).difference(self._known))
        self._known.update(zip(new, self._merger.counts([p.encode() for p in new]).tolist()))
        for i, pieces in held:
            totals[i] += sum(map(self._known.__getitem__, pieces))


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a worker process, with what it remembers."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole ``text``, to ``doc_id`` and ``n_bytes``.

    ``tokenizer_file`` is a byte-level BPE definition in JSON.  Its added tokens
    count as one where a text contains them; no begin or end token is added and
    nothing is truncated.  Null counts as an empty text, which has no tokens.
    Rows are independent: repeated rows stay, other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], pa.array(count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), "text", size.alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > 1024)

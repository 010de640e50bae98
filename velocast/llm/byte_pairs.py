"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

A rank file names the tokens; every way to join two tokens into a third becomes
a merge of that token's rank.  Bytes travel as the characters that stand for
them, and token offsets are mapped back to characters of the text.  Each piece
of the split pattern is encoded once per task while it is remembered.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from velocast.llm.pretokens import PATTERN, Splitter, chunks, text_groups
from velocast.llm.tables import read_table
from velocast.llm.token_counts import byte_characters

REMEMBERED = 300_000


def read_ranks(path: str) -> bytes:
    """A rank file as it is: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges, within one piece, the pair whose joined token ranks lowest."""
    characters = byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Encoder:
    """Token ids of texts, and where in the text each token starts and ends."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer, self._split = tokenizer_of(ranks), Splitter(pattern)
        self._ids: dict[str, bytes] = {}  # of each piece, as 32-bit numbers

    def _learn(self, pieces: list[str]) -> None:
        new = list(set(pieces).difference(self._ids))
        if len(self._ids) + len(new) > REMEMBERED:
            self._ids.clear()
            new = list(set(pieces))
        for piece, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._ids[piece] = array("i", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            parts = []
            for chunk in chunks(text):
                pieces = self._split(chunk)
                self._learn(pieces)
                parts.append(b"".join(map(self._ids.__getitem__, pieces)))
            out.append(np.frombuffer(b"".join(parts), np.int32))
        return out

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each token in characters; tokens that share a character share its place."""
        at, out = 0, []
        for piece in self._split(text):
            out += [(at + a, at + b) for a, b in self._tokenizer.encode(piece, add_special_tokens=False).offsets]
            at += len(piece)
        return out


@functools.lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a worker process, with what it remembers."""
    return Encoder(parse_ranks(ranks))


@functools.lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> np.ndarray:
    """The bytes of each token at its id; None where an id is free."""
    found = parse_ranks(ranks)
    table = np.full(max(found.values()) + 1, None, object)
    for token, rank in found.items():
        table[rank] = token
    return table


def encode_texts(docs: DataFrame, ranks: bytes, with_offsets: bool = False, keep_text: bool = False) -> DataFrame:
    """Add ``ids`` and, if asked, ``offsets`` to ``doc_id`` and, if asked, ``text``.

    Each match of the split pattern is encoded separately; special strings are
    ordinary text.  Null counts as an empty text, which has no ids.  Repeated
    rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                ids = encoder.encode(texts)
                bounds = np.cumsum([0, *map(len, ids)])
                values = pa.array(np.concatenate(ids))
                columns = {"doc_id": batch["doc_id"].slice(first, len(texts)), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)}
                if keep_text:
                    columns["text"] = batch["text"].slice(first, len(texts))
                if with_offsets:
                    places = [[{"start": a, "end": b} for a, b in encoder.offsets(t)] for t in texts]
                    columns["offsets"] = pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", text string" * keep_text + ", offsets array<struct<start:int,end:int>>" * with_offsets
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for.

    Bytes of all tokens are joined before anyone reads them as text, so
    characters that were split over tokens come back whole.  Null ids give null;
    an id without a token is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks)
        for batch in batches:
            texts = [None if not x.is_valid else b"".join(tokens[x.values.to_numpy()]) for x in batch["ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

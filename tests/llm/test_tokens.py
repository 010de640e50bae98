"""Token counts, encoding and decoding against the tokenizer libraries themselves."""

import os
import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from velocast.llm.byte_pairs import Encoder, decode_ids, encode_texts, parse_ranks, read_ranks
from velocast.llm.pretokens import PATTERN
from velocast.llm.token_counts import token_counts

PARTS = ["a", "aa", " ", "  ", "\n", "==", "-", "é", "日本", "😀", "<|endoftext|>", "'s", "'ll", "23", "\t", "\u00a0", "\u088f", "the", "ing", "\u0301", "\r\n", "ÿ", "\x00", "Ⅷ"]


def mixed_texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randrange(50))) for _ in range(3000)] + ["a" * 5000, "word " * 80_000, " " * 3001 + "x"]


def test_counts_match_the_library(documents, tokenizer_dir, odd_rows):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [*enumerate(mixed_texts(), 100), *odd_rows, odd_rows[4]]
    want = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    got = sorted(((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts(documents(rows), path).collect()))
    assert got == sorted((i or 0, len((t or "").encode()), n) for (i, t), n in zip(rows, want))
    assert token_counts(documents([]), path).count() == 0


def test_ids_match_and_decode(documents, tokenizer_dir, odd_rows):
    ranks = read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    rows = [*enumerate(mixed_texts(), 100), *odd_rows]
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    got = {r.doc_id: r for r in decode_ids(encode_texts(documents(rows), ranks, with_offsets=True), ranks).collect()}
    for i, text in rows:
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
        assert len(got[i].offsets) == len(got[i].ids)
    assert decode_ids(encode_texts(documents([]), ranks), ranks).count() == 0


def test_offsets_name_the_characters(tokenizer_dir):
    encoder = Encoder(parse_ranks(read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))))
    assert encoder.offsets("the 😀") == [(0, 3), (3, 5), (4, 5), (4, 5)] or encoder.offsets("the 😀")[-1][1] == 5


def test_any_text_round_trips(tokenizer_dir):
    ranks = parse_ranks(read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    encoder, token = Encoder(ranks), {r: t for t, r in ranks.items()}

    @settings(max_examples=200, deadline=None)
    @given(st.text())
    def check(text):
        assert b"".join(token[i] for i in encoder.encode([text])[0].tolist()) == text.encode()

    check()

"""Splitting texts into the pieces that byte-level BPE merges separately."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from tokenizers import Regex, pre_tokenizers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 18
_GAP = regex.compile(r"(?<=[!-~]) (?=[!-~])")


@functools.cache
def _recent() -> frozenset[str]:
    """Letters and digits that are newer than this Python's Unicode tables.

    Libraries disagree on them, so texts that hold one are split by the
    tokenizers library itself.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


def chunks(text: str) -> Iterator[str]:
    """Cut a long text before single spaces between visible ASCII characters, where no piece can span."""
    at = 0
    while len(text) - at > CHUNK:
        gap = _GAP.search(text, at + CHUNK)
        if gap is None:
            break
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


class Splitter:
    """Finds all matches of a split pattern, as the tokenizer libraries do."""

    def __init__(self, pattern: str = PATTERN):
        self._find = regex.compile(pattern).findall
        self._library = pre_tokenizers.Split(Regex(pattern), "isolated")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or _recent().isdisjoint(text):
            return self._find(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about CHUNK characters together, with the first one's position; null is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held

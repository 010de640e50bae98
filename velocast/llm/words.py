"""Words and word-sequence hashes of Arrow text columns, computed with NumPy.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Nothing here makes a Python string per word: a batch is one
byte array, a word is a start and an end in it, and its hash comes from prefix
sums of a polynomial modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 19
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, SEGMENT_BYTES + 1)
_DOWN = _powers(_BASE_INVERSE, SEGMENT_BYTES + 1)


@dataclass
class Words:
    """Words of consecutive documents.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``first + i``;
    ``start`` and ``end`` are byte positions in ``data``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a text column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _segment(data: np.ndarray, breaks: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends and hashes; ``breaks`` are positions where a document starts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    breaks = breaks[breaks < len(data)]
    starts[breaks] = inside[1:][breaks]
    start = np.flatnonzero(starts)
    stops = np.empty(len(data), bool)
    stops[:-1] = inside[1:-1] & (~inside[2:] | starts[1:])
    if len(data):
        stops[-1] = inside[-1]
    end = np.flatnonzero(stops) + 1
    hashes = np.empty(len(start), np.uint64)
    if len(data) <= SEGMENT_BYTES:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[fold_case][data] * _UP[: len(data)], out=sums[1:])
        hashes[:] = (sums[end] - sums[start]) * _DOWN[start]
    else:  # one word longer than a segment
        for i, (a, b) in enumerate(zip(start, end)):
            total, lift = 0, 1
            for at in range(a, b, SEGMENT_BYTES):
                part = _VALUES[fold_case][data[at : min(b, at + SEGMENT_BYTES)]]
                total += int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * lift
                lift = lift * pow(_BASE, len(part), 1 << 64) & _MASK
            hashes[i] = total & _MASK
    return start, end, mix(hashes)


def _segments(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into pieces of at most SEGMENT_BYTES that end after white space, if there is any."""
    at = 0
    while at < len(data):
        stop = min(len(data), at + SEGMENT_BYTES)
        if stop < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:stop]])
            while not len(gaps) and stop < len(data):
                more = np.flatnonzero(_SPACE[data[stop : stop + SEGMENT_BYTES]])
                gaps = more + (stop - at) if len(more) else more
                stop = min(len(data), stop + SEGMENT_BYTES)
            stop = at + int(gaps[0 if stop - at > SEGMENT_BYTES else -1]) + 1 if len(gaps) else len(data)
        yield at, stop
        at = stop


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of up to SEGMENT_BYTES together, or one longer text: first row, bytes, offsets.

    Memory so follows the longest text and not the batch.
    """
    data, offsets = _flat(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SEGMENT_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """The words of a text column, block by block; with ``fold_case`` A to Z hash as a to z."""
    for first, part, own in text_blocks(texts):
        found = [
            tuple(x + (at if i < 2 else np.uint64(0)) for i, x in enumerate(_segment(part[at:stop], own[(own >= at) & (own < stop)] - at, fold_case)))
            for at, stop in _segments(part)
        ]
        start, end, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        yield Words(first, part, own, np.searchsorted(start, own), start, end, hashes)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; element i starts at i."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    done, total = 1, hashes * _STEP
    parts, at = None, 0
    left = width
    while left:  # doubling: runs of 1, 2, 4, ... words, joined by the bits of the width
        if left & 1:
            piece = total[at : at + n]
            parts = piece.copy() if parts is None else parts * np.uint64(pow(int(_STEP), done, 1 << 64)) + piece
            at += done
        left >>= 1
        if left:
            total = total[:-done] * np.uint64(pow(int(_STEP), done, 1 << 64)) + total[done:]
            done *= 2
    return mix(parts)

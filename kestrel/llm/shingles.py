"""Word shingles of whole texts as 64-bit hashes, computed over Arrow batches.

The bytes of many texts are hashed together with numpy, so the cost per
document is small and a text of any length is read to its end. Words are runs
of characters other than the six ASCII white-space ones, with A-Z lower-cased;
a shingle is five words in a row, and a text of one to four words is one
shingle. A text that is null or has no word has no shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd factor has an inverse modulo 2^64, so prefix sums give every word's own hash.
_FACTOR = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Texts are hashed together up to this many bytes, which bounds a task's memory.
_BLOCK_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start byte of each word of ``data``."""
    raw = np.frombuffer(data.translate(_LOWER), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_powers_of(_FACTOR, len(raw)) * (raw + np.uint64(1)), out=sums[1:])
    values = (sums[ends] - sums[starts]) * _powers_of(pow(_FACTOR, -1, 1 << 64), len(raw))[starts]
    return mix(values + (ends - starts).astype(np.uint64) * _STEP), starts


def _block_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    # Joined by a line feed, which no word crosses.
    words, starts = word_hashes(b"\n".join(texts))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, bounds)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + words[i : i + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for word in words[a:b]:
                whole = whole * _STEP + word
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow string array, in order."""
    block, size = [], 0
    for text in texts:
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        if block and size + len(data) > _BLOCK_BYTES:
            yield from _block_sets(block)
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield from _block_sets(block)

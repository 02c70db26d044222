"""Hashed word shingles of many texts at once, with numpy over the raw UTF-8 bytes.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, after lower-casing A-Z.  A text's shingles
are its runs of ``width`` consecutive words; a text with fewer words has one
shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: What each byte adds to the hash of its word.
_VALUE = _LOWER.astype(np.uint64) + np.uint64(1)

#: Texts are hashed in slices of about this many bytes, so the work arrays stay in the processor's cache.
SLICE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_PRIME, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


def word_hashes(data: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word in a byte buffer, in order; ``between`` marks the bytes outside words."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.take(~between[_LOWER], data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _slice_powers() if n <= 2 * SLICE_BYTES else (_powers(_PRIME, n), _powers(_INVERSE, n))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * powers[:n], out=total[1:])
    value = (total[ends] - total[starts]) * inverses[starts]
    return mix(value + (ends - starts).astype(np.uint64)), starts


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def _joined(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of texts as one byte buffer each, with a space between texts, and where every text begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, np.uint8)
    for first, last in _slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        inner = offsets[first + 1:last] - low
        joined = np.insert(data[low:high], inner, 32)
        yield joined, np.concatenate(([0], inner + np.arange(1, last - first), [len(joined) + 1]))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; ``np.unique`` hashes integers, which takes several times as long as sorting them."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; a null text has none."""
    return (one for _, one in counted_shingle_sets(texts, width))


def counted_shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each text, in order, with its sorted distinct shingle hashes."""
    factors = _powers(np.uint64(0xD6E8FEB86659FD93), width + 1)[1:]
    for data, begins in _joined(texts):
        words, starts = word_hashes(data)
        bounds = np.searchsorted(starts, begins)
        rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            rolled += words[k:k + len(rolled)] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield b - a, _distinct(rolled[a:b - width + 1])
            elif b > a:
                short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield b - a, mix(np.array([short], dtype=np.uint64))
            else:
                yield 0, np.empty(0, np.uint64)


# Bytes of characters beyond ASCII belong to words; ASCII punctuation and control characters do not.
_BETWEEN = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of several texts in a row, and where each text's words begin and the last one's end.

    Words are runs of letters and digits.
    """
    for data, begins in _joined(texts):
        words, starts = word_hashes(data, _BETWEEN)
        yield words, np.searchsorted(starts, begins)

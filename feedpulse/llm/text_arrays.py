"""Vectorized access to the words of whole text columns inside Arrow tasks.

A text column arrives as one byte buffer with offsets. Splitting into words
and hashing them works on that buffer directly, so no Python object is made
per word. Texts are handled in slices of bounded size; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(texts, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; a null counts as empty.

    A run holds at most ``max_bytes`` unless a single text is longer.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64,
                            count=len(texts) + 1, offset=8 * texts.offset)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes anywhere."""
    size = SLICE_BYTES
    while size < len(data) + 1:
        size *= 2
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def is_space(data: np.ndarray) -> np.ndarray:
    """The six ASCII white-space bytes, none of which occurs inside a character."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and each text's range in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return span_hashes(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, and their ranges.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a text without words has none.
    """
    hashes, ranges = word_hashes(data, offsets)
    counts = np.diff(ranges)
    rolled = hashes.copy()
    weight = 1
    for k in range(1, words):
        weight = weight * _BASE & (1 << 64) - 1
        rolled[:len(hashes) - k] += hashes[k:] * np.uint64(weight) if k < len(hashes) else 0
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for row in range(len(counts)):
        n, at = counts[row], ranges[row]
        if n >= words:
            own = np.sort(mix(rolled[at:at + n - words + 1]))
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            own = mix(mix(hashes[at:at + n] + np.arange(n, dtype=np.uint64)).sum(keepdims=True)
                      + np.uint64(n))
        else:
            continue
        parts.append(own)
        sizes[row] = len(own)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return flat, np.concatenate(([0], np.cumsum(sizes)))

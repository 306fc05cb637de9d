"""Word and shingle hashes of whole Arrow string columns, computed with numpy inside a task.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
Word hashes come from one polynomial prefix sum over the bytes, so a batch of
texts costs a few array passes and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive documents: ``first[d]:first[d + 1]`` are those of document ``d`` of the slice."""

    rows: slice
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: np.uint64, name: str, size: int) -> np.ndarray:
    table = _POWERS.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 2 * SLICE_BYTES:
            _POWERS[name] = table
    return table


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(byte offsets of length n + 1, bytes) of a string array; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_slices(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE) -> Iterator[Words]:
    """Words of ``texts`` in slices of whole documents, a fraction of a megabyte each unless one document is longer.

    ``lower`` reads A-Z as a-z; ``breaks`` marks the byte values between words.
    """
    if not len(texts):
        return
    offsets, data = utf8_parts(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        bounds = (offsets[row : stop + 1] - offsets[row]).astype(np.int64)
        part = data[offsets[row] : offsets[stop]]
        yield Words(slice(row, stop), *_hash_words(_LOWER[part] if lower else part, bounds, breaks))
        row = stop


def _hash_words(part: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
    size = len(part)
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = ~breaks[part]
    begins = inside[:size].copy()
    begins[1:] &= ~inside[: size - 1] if size else True
    cuts = bounds[1:-1][bounds[1:-1] < size]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = inside[:size] & ~inside[1:]
    inner = cuts[cuts > 0] - 1
    stops[inner] = inside[inner]
    ends = np.flatnonzero(stops) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[part] * _powers(_BASE, "up", size)[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, "down", size + 1)[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by first word; shorter than the input by ``length - 1``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total *= _BASE
        total += hashes[k : k + count]
    return mix(total)


def whole(hashes: np.ndarray) -> np.uint64:
    """Hash of one word sequence of any length, distinct from those of longer or shorter ones."""
    return runs(hashes, len(hashes))[0] ^ np.uint64(len(hashes))

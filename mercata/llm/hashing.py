"""Hashes of the words of many texts at once, for use inside Arrow tasks.

A text's UTF-8 bytes are read straight from the Arrow buffer.  Separators are
ASCII bytes, so no multi-byte character is ever cut, and A-Z is folded to a-z
while other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words end at these bytes: white space alone, or every ASCII byte that is no letter or digit.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, up to ``n``."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 19), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def word_hashes(
    texts: pa.Array, separators: np.ndarray, fold: bool = True, chunk_bytes: int = 1 << 18
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, hashes, bounds) for runs of rows of bounded size.

    Row ``first + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.  Null
    texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        raw = data[offsets[first] : offsets[end]]
        limits = offsets[first : end + 1] - offsets[first]
        word = np.zeros(len(raw) + 1, bool)
        word[:-1] = ~separators[raw]
        before = np.empty_like(word)
        before[0], before[1:] = False, word[:-1]
        cut = np.zeros_like(word)
        cut[limits] = True
        starts = np.flatnonzero(word & (~before | cut))
        ends = np.flatnonzero(before & (~word | cut))
        up, down = _powers(len(raw) + 1)
        letters = (_FOLD[raw] if fold else raw.astype(np.uint64)) + np.uint64(1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(letters * up[: len(raw)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield first, end, hashes, np.searchsorted(starts, limits)
        first = end


def runs(hashes: np.ndarray, bounds: np.ndarray, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at ``offsets`` from each position, where all lie in one row.

    Returns the hashes and their own bounds.
    """
    width = offsets[-1]
    counts = np.maximum(np.diff(bounds) - width, 0)
    size = max(len(hashes) - width, 0)
    out = np.full(size, 2 * (len(offsets) + 31 * width) + 1, np.uint64)
    for k in offsets:
        out += hashes[k : k + size] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    if width:
        inside = np.ones(len(hashes), bool)
        for k in range(1, width + 1):
            last = bounds[1:] - k
            inside[last[last >= bounds[:-1]]] = False
        out = out[inside[:size]]
    return out, np.concatenate([[0], np.cumsum(counts)])

"""Whole texts as NumPy arrays: words, lines and content hashes without Python strings.

Texts lie end to end in one byte array; ``offsets[i]:offsets[i + 1]`` are the
UTF-8 bytes of text ``i``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: blank and 0x09 to 0x0D.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Odd constants; the first is the base of the rolling hash.
BASE, LENGTH, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first and last row, bytes, offsets.

    Null texts count as empty.  A text longer than ``size`` comes alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes each text has."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each maximal run of flagged bytes; runs never cross texts."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    starts[bounds] = inside[bounds]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    bounds = offsets[1:][np.diff(offsets) > 0] - 1
    ends[bounds] = inside[bounds]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def not_space(data: np.ndarray) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    return table[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """64-bit hashes of any ranges of ``data``, equal for equal content.

    The bytes are the digits of a number in base ``BASE`` modulo 2**64, so
    that the hash of a range follows from two running sums.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + lengths * np.uint64(LENGTH))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring values."""
    n = max(0, len(items) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(STEP) + items[k:k + n]
    return mix(out)

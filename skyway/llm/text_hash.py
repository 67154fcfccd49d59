"""Polynomial hashes of parts of a byte buffer, computed for whole buffers at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
#: A random number for each byte value.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)
#: 1 for the six white-space bytes (space, tab to carriage return).
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of about ``size`` bytes together as UTF-8, and the number of the first; a longer text comes alone."""
    upto, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + size, side="right")))
        yield first, texts.slice(first, last - first).cast(pa.binary()).to_pylist()
        first = last


_POWERS = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    known = _POWERS[base]
    if len(known) < count:
        steps = np.full(max(count, 2 * len(known)), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of all prefixes of ``data`` (uint8), the empty one first."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def sequence_hashes(items: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of a sequence of 64-bit values, the empty one first."""
    out = np.zeros(len(items) + 1, dtype=np.uint64)
    np.cumsum(items * powers(BASE, len(items)), out=out[1:])
    return out


def part_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    return mixed((prefixes[ends] - prefixes[starts]) * powers(INVERSE, len(prefixes))[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are not white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]

"""Numpy helpers for texts in Arrow batches: words, rolling hashes, minima."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)


def return_memory() -> None:
    """Lets the process give large arrays back to the system as soon as they are freed, so that idle workers hold little.

    Only the GNU allocator needs telling; others are left as they are.
    """
    with contextlib.suppress(AttributeError, OSError):
        ctypes.CDLL(None).mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD


def trim_memory() -> None:
    """Gives what the process has freed back to the system, after work that took much memory once."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):
        ctypes.CDLL(None).malloc_trim(0)


@contextlib.contextmanager
def reused_memory() -> Iterator[None]:
    """Large arrays take the memory of those freed before, and all that is free at the end goes back to the system.

    Memory that comes fresh from the system is cleared first, which for short-lived
    arrays can take as long as the work on them. Only the GNU allocator needs telling.
    """
    with contextlib.suppress(AttributeError, OSError):
        ctypes.CDLL(None).mallopt(-3, 1 << 25)  # M_MMAP_THRESHOLD
        ctypes.CDLL(None).mallopt(-1, 1 << 30)  # M_TRIM_THRESHOLD
    try:
        yield
    finally:
        with contextlib.suppress(AttributeError, OSError):
            ctypes.CDLL(None).mallopt(-1, 1 << 17)  # as it is at first
        return_memory()
        trim_memory()


def pieces(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch with about ``limit`` bytes of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (one more entry at the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than white space, and each text's first word."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    black = np.zeros(len(data) + 2, bool)
    black[1:-1] = ~SPACES[data]
    starts = np.flatnonzero(black[1:] & (~black[:-1] | cut))
    ends = np.flatnonzero(black[:-1] & (~black[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        grown = np.full(max(n, 2 * len(_POWERS)), _BASE, np.uint64)
        grown[0] = 1
        _POWERS = np.cumprod(grown, dtype=np.uint64)
    return _POWERS[:n]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each 64-bit value scrambled, so that any of its bits may choose a bucket."""
    x = values + np.uint64(seed * _BASE % 2**64)
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 7)


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each slice of 64-bit values."""
    n = len(values)
    power = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * power[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * power[n - starts] * np.uint64(pow(_BASE, -n, 2**64))
    return mixed(hashes + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 21) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken in blocks so that memory stays small for long texts."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block)))
        a = starts[i]
        out[i:j] = slice_hashes(BYTE_VALUES[data[a:ends[j - 1]]], starts[i:j] - a, ends[i:j] - a)
        i = j
    return out


def sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def grouped(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, ascending, all items by their keys, and each key's first index and number among them.

    Neither keys nor items are negative. Where both fit into one number, those numbers
    are sorted, which is several times as fast as sorting the items by their keys.
    """
    if len(keys) and int(keys.max()).bit_length() + (bits := int(items.max()).bit_length()) < 64:
        both = keys.astype(np.int64) << bits
        both |= items
        both.sort()
        items = both & ((1 << bits) - 1)
        both >>= bits
    else:
        order = np.argsort(keys, kind="stable")
        both, items = keys[order], items[order]
    first, length = runs(np.append(True, both[1:] != both[:-1])[:len(both)])
    return both[first], items, first, length


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run, where ``breaks`` marks the items that begin one."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))

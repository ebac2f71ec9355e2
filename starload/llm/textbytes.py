"""Whole columns of text as byte arrays, for hashing in numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of rows; null texts are empty.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    values = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def batch_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``block_bytes`` together."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + block_bytes, "right")))
        yield batch.slice(row, end - row)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit number per byte; with ``lower``, A-Z get those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_powers: list[np.ndarray] = []


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 to at least ``n``."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        found = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            found.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * BLOCK_BYTES:  # one very long text: not worth keeping
            return tuple(found)
        _powers[:] = found
    return _powers[0], _powers[1]


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self.inverse = _base_powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(lower)[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows, and each row's first word (with
    the total at the end). Words are runs of other bytes than ASCII white space."""
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # texts of neighbouring rows never join into one word
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sum_by_row(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` per row, given each row's first value and the total."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[firsts[1:]] - total[firsts[:-1]]

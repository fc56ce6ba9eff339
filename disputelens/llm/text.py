"""Word positions and span hashes over Arrow text columns, in numpy.

Tasks receive text as Arrow batches. ``chunks`` cuts a batch into runs of
whole texts of about a megabyte, so the arrays below stay small whatever the
batch size; a longer text is a chunk of its own. ``Chunk.words`` finds the
words of all its texts at once, and ``SpanHashes`` gives the hash of any run
of words (or bytes) in constant time from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for every byte value inside one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=None)
def _base(seed: int) -> int:
    return (0x9E3779B97F4A7C15 * (2 * seed + 3)) % (1 << 64) | 5


@lru_cache(maxsize=8)
def _powers(seed: int, inverse: bool, bits: int) -> np.ndarray:
    """The first 2**bits powers of the seed's odd multiplier, or of its inverse."""
    step = pow(_base(seed), -1 if inverse else 1, 1 << 64)
    powers = np.full(1 << bits, step, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=None)
def byte_values(seed: int) -> np.ndarray:
    return mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_base(seed + 17))))


class SpanHashes:
    """64-bit hashes of any span of a sequence; equal spans hash alike wherever they start."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        self.bits = max(20, int(len(values)).bit_length())
        self.seed = seed
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(seed, False, self.bits)[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers(self.seed, True, self.bits)[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` values, by their first position."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _powers(self.seed, True, self.bits)[:n])


class Chunk:
    """Some consecutive texts of a batch as one byte array; nulls are empty texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: slice):
        self.data, self.offsets, self.rows = data, offsets, rows

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
        return Words(LOWER_CASE[self.data] if lower else self.data, self.offsets, separators)


class Words:
    """First and last byte of every word, and the range of words of every text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.ones(len(data) + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(separators[data], out=inside[1:-1])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # a text ends its last word and begins a new one, even without white space between texts
        cut = offsets[inside[offsets] & inside[offsets + 1]]
        begins[cut] = ends[cut] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """The position in the chunk of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0, prefix: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return SpanHashes(byte_values(seed)[self.data], seed).of(self.start, end)

    def within(self, width: int) -> np.ndarray:
        """First words of all runs of ``width`` words that lie in one text."""
        if len(self) < width:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[: len(self) - width + 1] == self.text[width - 1 :])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Chunk(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], slice(row, last))
        row = last


def sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``width`` consecutive values, and its leftmost position."""
    low, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        if len(low) <= step:
            return low[:0], at[:0]
        right = low[step:] < low[:-step]
        low = np.where(right, low[step:], low[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return low, at


def covered(starts: np.ndarray, width: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span of ``width`` from one of the starts."""
    edges = np.bincount(starts, minlength=total + 1)[: total + 1]
    edges = edges - np.bincount(starts + width, minlength=total + 1)[: total + 1]
    return np.cumsum(edges[:total]) > 0

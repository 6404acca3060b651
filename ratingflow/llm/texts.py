"""Vectorised word and window hashes over batches of texts.

Texts arrive as Arrow string columns. Words are maximal runs of characters other than
space, tab, newline, vertical tab, form feed and carriage return; all of these are single
UTF-8 bytes, so words are found on the bytes without decoding. Hashes are 64-bit
polynomials taken from prefix sums, so any word, window or substring costs O(1).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters between words, as a Java regular expression class.
SPACE_CLASS = r"[ \t-\r]"

# Texts are hashed in slices of about this many bytes, so working arrays, which take some
# hundred bytes per byte of text, stay small however large a batch is. A single longer text forms a slice of its own.
SLICE_BYTES = 512 << 10

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2^64
_BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """Polynomial hashes of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        _POWERS.grow(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS.up[: len(values)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``[start, end)``; spans with equal values have equal hashes."""
        return (self.sums[ends] - self.sums[starts]) * _POWERS.down[starts]


@dataclass
class Texts:
    """A slice of texts: their UTF-8 bytes end to end and where each begins."""

    data: np.ndarray
    bounds: np.ndarray  # n + 1 byte positions

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def byte_hash(self) -> PrefixHash:
        return PrefixHash(_BYTE_VALUE[self.data])

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where each word starts and ends."""
        n = len(self.data)
        gap = np.ones(n + 2, bool)
        gap[1:-1] = _IS_SPACE[self.data]
        word = ~gap[1:-1]
        begins = self.bounds[:-1][np.diff(self.bounds) > 0]
        before = gap[:-2].copy()
        before[begins] = True
        after = gap[2:].copy()
        after[begins[begins > 0] - 1] = True
        return np.flatnonzero(word & before), np.flatnonzero(word & after) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; n + 1 entries."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        starts, ends = self.word_spans
        return mix(self.byte_hash(starts, ends) + (ends - starts).astype(np.uint64))

    def word_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every window of ``size`` words inside one text: index of its first word, and hash."""
        first = self.first_word
        last = np.repeat(first[1:], np.diff(first))
        at = np.flatnonzero(np.arange(size, len(last) + size) <= last)
        return at, mix(PrefixHash(self.word_hashes)(at, at + size))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts, null as empty, in consecutive slices of about ``limit`` bytes."""
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(array):
            continue
        array = pc.fill_null(array.cast(pa.large_string()), "")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        at = 0
        while at < len(array):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            bounds = offsets[at : to + 1]
            yield Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            at = to


def plain_words(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in lower case with ASCII punctuation turned into spaces."""
    for texts in slices(pc.utf8_lower(column), limit):
        yield Texts(_PLAIN[texts.data], texts.bounds)


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow strings from bytes that lie end to end."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    array = pa.LargeStringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(np.ascontiguousarray(data)))
    return array.cast(pa.string())

"""Words and rolling hashes of whole text columns, computed in NumPy.

An Arrow string column holds the UTF-8 bytes of all its texts in one buffer.
The functions here find and hash the words of many texts at once in slices of
that buffer, so a task needs memory for one slice (or one longer text) only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LONG_WORD_BYTES = 256

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass(frozen=True)
class TextSlice:
    """Consecutive texts of a column: row numbers from ``first``, their bytes and byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a longer text is a slice of its own.

    Null texts count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE):
    """Byte starts and ends of every word, and per text the number of its first word.

    A word is a longest run of bytes for which ``separator`` (a table of 256
    flags) is false; it never spans two texts.
    """
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes any span of a sequence from one pass of prefix sums.

    The hash of items a0..an is mix(a0 + a1*B + ... + an*B^n) modulo 2^64, so
    it does not depend on where the span starts.
    """

    def __init__(self, base: int):
        self.base = base | 3
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))

    def prefix(self, items: np.ndarray) -> np.ndarray:
        self._grow(len(items) + 1)
        sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * self.up[:len(items)], out=sums[1:], dtype=np.uint64)
        return sums

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.down[starts])


BYTES = SpanHasher(0x9E3779B97F4A7C15)
WORDS = SpanHasher(0xD6E8FEB86659FD93)
WORDS_2 = SpanHasher(0xA0761D6478BD642F)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span. Spans over 256 bytes get a cryptographic one."""
    hashes = BYTES.spans(BYTES.prefix(data.astype(np.uint64) + np.uint64(1)), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD_BYTES):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def window_starts(first_word: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the words at which a window of ``length`` words of one text starts."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    total = int(counts.sum())
    shift = np.repeat(first_word[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(total) + shift


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of length ``n`` for the positions inside any of the given spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0

"""Hashed words of many texts at once, straight from Arrow buffers.

A word's hash is a polynomial over random values of its bytes, taken as the
difference of two running sums, so a batch of texts is hashed in a few numpy
passes with no Python object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 6364136223846793005
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of text handled at a time. A longer text is handled alone.
CHUNK_BYTES = 1 << 20


def byte_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """The value of each byte in a word's hash: 0 for separators, and a-z's for A-Z if ``fold_case``."""
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words between white space.
SPACED = byte_values(bytes([32, *range(9, 14)]))
#: The same, with A-Z apart from a-z.
SPACED_CASED = byte_values(bytes([32, *range(9, 14)]), fold_case=False)
#: Words of digits, ASCII letters and characters beyond ASCII.
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all its bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class _Powers:
    """Powers of the base and of its inverse, as far as they have been needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, CHUNK_BYTES)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of consecutive texts: a hash for each, and each text's range of words."""

    hashes: np.ndarray
    first: np.ndarray  # text k has words first[k] to first[k + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``size`` words within a text, and its first word's place among all words."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        up, down = _POWERS.upto(n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * up[:n])])
        owners = self.owners
        at = np.flatnonzero(owners[: n - size + 1] == owners[size - 1 :])
        return mixed((sums[at + size] - sums[at]) * down[at]), at


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins; null is empty."""
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    begins = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold at most ``most`` bytes of text, or a single longer text."""
    _, begins = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(begins, begins[start] + most, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def words(column: pa.Array, values: np.ndarray) -> Words:
    """The hashed words of each text. ``values`` says which bytes separate words."""
    data, begins = text_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(begins), np.int64))
    each = values[data]
    inside = each != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = begins[(begins > 0) & (begins < len(data))]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    at, to = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _POWERS.upto(len(data))
    each *= up[: len(data)]
    sums = np.cumsum(each)
    hashes = sums[to] - sums[at] + each[at]
    return Words(mixed(hashes * down[at]), np.searchsorted(at, begins))


def word_hash(word: str, values: np.ndarray) -> int:
    """The hash of a single word."""
    return int(words(pa.array([word]), values).hashes[0])

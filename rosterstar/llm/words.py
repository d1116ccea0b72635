"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, computed with numpy.

Texts stay in Arrow's own buffer: a block of rows is one byte array, and every step below is one
pass over it. A word's hash depends on its bytes alone, so equal words have equal hashes in every
block, partition and run. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and whether A-Z equal a-z."""

    separators: tuple[int, ...] = SPACE_BYTES
    lower_case: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.ones(256, bool)
        inside[list(self.separators)] = False
        values = _BYTE_VALUES.copy()
        if self.lower_case:
            values[0x41:0x5B] = values[0x61:0x7B]
        return inside, values


#: Words are runs of anything but ASCII white space.
SPACED = WordRule()
SPACED_LOWER = WordRule(lower_case=True)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC_LOWER = WordRule(
    separators=(*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)), lower_case=True)


@dataclass
class Block:
    """Consecutive rows of a text column and their words, in order."""

    first_row: int
    data: np.ndarray      # the rows' UTF-8 bytes
    offsets: np.ndarray   # where each row's bytes start; one more than rows
    inside: np.ndarray    # whether a byte belongs to a word
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # each word's hash
    bounds: np.ndarray    # where each row's words start; one more than rows
    total: np.ndarray     # running polynomial hash of the bytes
    inverse: np.ndarray   # what moves a span's hash to position 0

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words inside one row."""
        last = np.repeat(self.bounds[1:], self.counts) - n
        first = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        total = self.hashes[first]
        for k in range(1, n):
            total = total * np.uint64(_BASE) + self.hashes[first + k]
        return first, mix(total) if n > 1 else total

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start up to its end; a word's span gives the word's hash."""
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each row."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def characters(self) -> np.ndarray:
        """Whether a byte starts a code point."""
        return (self.data & 0xC0) != 0x80


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:size], _powers[1][:size]


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("") if len(column) else pa.array([], pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def text_blocks(column: pa.Array, rule: WordRule, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of about block_bytes (one longer text is a block of its own).

    A null counts as an empty text.
    """
    offsets, data = _text_buffers(column)
    inside_of, value_of = rule.tables()
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield _block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], inside_of, value_of)
        row = stop


def _block(first_row: int, data: np.ndarray, offsets: np.ndarray, inside_of: np.ndarray, value_of: np.ndarray) -> Block:
    inside = inside_of[data]
    size = len(data)
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    power, inverse = _power_tables(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(value_of[data] * power[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Block(first_row, data, offsets, inside, starts, ends, hashes, np.searchsorted(starts, offsets), total, inverse)


def repeated_in_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values with their rows: whether a value occurs twice or more in its row, and whether it is not the first there."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][equal]] = True
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return twice, again

"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

Texts stay UTF-8 bytes: a word is a run of bytes that a 256-entry table marks as
word bytes, so no Python string is made per word.  Work goes through slices of
half a megabyte, which bounds memory whatever the batch or text length; only a
single text longer than a slice is handled at its own size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_AS_WRITTEN = _BYTE_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and their inverses, modulo 2**64.

    With them, the hash of any run of values comes from two running sums and
    does not depend on where the run stands.
    """
    out = np.stack([np.full(n, _BASE), np.full(n, _BASE_INVERSE)])
    out[:, :1] = 1
    return tuple(np.multiply.accumulate(out, axis=1))


def byte_table(separators: list[int]) -> np.ndarray:
    """Which bytes belong to words: all but ``separators``."""
    table = np.ones(256, bool)
    table[separators] = False
    return table


# Words between blanks: everything but space, tab, line breaks and form feeds.
BLANK_SEPARATED = byte_table([0x20, *range(0x09, 0x0E)])
# Letters, digits and every character beyond ASCII.
ALPHANUMERIC = byte_table(
    [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
)


# Letters and every character beyond ASCII.
LETTERS = ALPHANUMERIC & byte_table([*range(0x30, 0x3A)])


class Words(NamedTuple):
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    row: int
    data: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray
    backward: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def beginnings(self, word: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A hash of the first ``size`` bytes of each given word, equal to ``hashes`` for all its bytes."""
        start = self.start[word]
        return mix((self.sums[start + size] - self.sums[start]) * self.backward[start])

    def text(self, word: int) -> bytes:
        """The bytes of one word, as written."""
        return self.data[self.start[word] : self.end[word]].tobytes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of a 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting, which is fast for large arrays of hashes."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts holding about ``most`` bytes; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        part = offsets[row : last + 1]
        yield row, data[part[0] : part[-1]], part - part[0]
        row = last


def words(texts: pa.Array, table: np.ndarray, as_written: bool = False) -> Iterator[Words]:
    """Hashes and byte positions of every word of every text, slice by slice.

    Words that differ only in the case of A-Z have one hash, unless ``as_written``.
    """
    values = _AS_WRITTEN if as_written else _BYTE_VALUE
    forward = backward = np.empty(0, np.uint64)
    for row, data, offsets in slices(texts):
        if len(data) >= len(forward):
            forward, backward = powers(len(data) + 1)
        inside = table[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        ends[lasts] = inside[lasts]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * forward[: len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * backward[start])
        yield Words(row, data, np.searchsorted(start, offsets), hashes, start, end, sums, backward)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _STEP + hashes[k : k + n]
    return mix(out + np.uint64(length))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Which positions of :func:`runs` lie within one text, as indices."""
    starts = np.arange(first[-1])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return starts[starts + length <= first[1:][text]]

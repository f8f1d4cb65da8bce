"""Hashing the words of many texts at once, straight from Arrow string columns.

Texts are taken in slices of a bounded number of bytes. Within a slice every
step works on whole NumPy arrays, so Python never loops over words. Words are
runs of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 18

_SPACES = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_BASE = np.uint64(0x2545F4914F6CDD1D)


def powers(count: int) -> np.ndarray:
    """Powers 0 to count-1 of the hash base, modulo 2**64."""
    out = np.full(count, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(4096)


def is_word(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return _IS_WORD[data]


@dataclass
class Words:
    """The words of some consecutive texts."""

    first_row: int
    data: np.ndarray  # the bytes of the texts
    text_at: np.ndarray  # where each text starts in data, and the end
    hashes: np.ndarray  # one 64-bit hash for each word
    starts: np.ndarray  # where each word starts in data
    at: np.ndarray  # where the words of each text start in hashes, and the end

    def __len__(self) -> int:
        return len(self.at) - 1


def words(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Hash the words of a string column, slice by slice; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield _hash_words(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _hash_words(first_row: int, data: np.ndarray, text_at: np.ndarray) -> Words:
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = text_at[:-1][text_at[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if len(starts):
        length = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
        power = _POWERS if length.max() <= len(_POWERS) else powers(int(length.max()))
        hashes = mix(np.add.reduceat(_VALUES[data[starts[0] :]] * power[place], starts - starts[0]))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(first_row, data, text_at, hashes, starts, np.searchsorted(starts, text_at))


def windows(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each start i, one hash over the words i + offset; the last starts have none."""
    count = max(0, len(hashes) - offsets[-1])
    weights = powers(len(offsets) + 2)[2:]
    total = np.zeros(count, dtype=np.uint64)
    for weight, offset in zip(weights, offsets):
        total += hashes[offset : offset + count] * weight
    return mix(total)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    every = windows(found.hashes, tuple(range(size)))
    for begin, end in zip(found.at[:-1].tolist(), found.at[1:].tolist()):
        if end - begin >= size:
            own = np.sort(every[begin : end - size + 1])
            if len(own) > 1:
                keep = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                own = own[keep]
            yield own
        elif end > begin:
            yield windows(found.hashes[begin:end], tuple(range(end - begin))) + np.uint64(end - begin)
        else:
            yield np.zeros(0, dtype=np.uint64)

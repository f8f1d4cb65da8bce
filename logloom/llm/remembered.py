"""Token ids of distinct pieces of text, kept in one array of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa

#: What a piece takes besides its bytes and ids: its key, its number and its places in the tables.
OVERHEAD = 180


def as_list(pieces: pa.LargeBinaryArray) -> list[bytes]:
    """The values of an array without NULLs; several times as fast as ``to_pylist`` for short ones."""
    _, offsets, data = pieces.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[pieces.offset : pieces.offset + len(pieces) + 1].tolist()
    data = data.to_pybytes() if data else b""
    return [data[begin:end] for begin, end in zip(at, at[1:])]


def _with_room(array: np.ndarray, used: int, more: int) -> np.ndarray:
    """The array itself, or a copy with space for ``more`` values after the used ones."""
    if used + more <= len(array):
        return array
    out = np.zeros(max(2 * len(array), used + more), dtype=array.dtype)
    out[:used] = array[:used]
    return out


class Remembered:
    """Numbers pieces of text and holds the token ids of each, until ``most`` bytes are in use."""

    def __init__(self, most: int):
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 12, dtype=np.uint32)
        self.at = np.zeros(1 << 10, dtype=np.int64)  # where the ids of each piece begin, and the end
        self.uses = np.zeros(1 << 10, dtype=np.int32)  # in how many calls each piece was asked for
        self.held = 0

    def keep_common(self) -> None:
        """Forget the pieces that were asked for once; all of them where the others take over half of the space."""
        uses, known, ids = self.uses[: len(self.number)], self.number, self.ids
        kept = np.flatnonzero(uses > 1)
        pieces = list(compress(known, (uses > 1).tolist()))
        begin, end = self.at[kept], self.at[kept + 1]
        self.forget()
        held = sum(map(len, pieces)) + 4 * int((end - begin).sum()) + OVERHEAD * len(pieces)
        if held > self.most // 2:
            return
        at = np.concatenate([[0], np.cumsum(end - begin)])
        self.ids = ids[np.arange(at[-1]) + np.repeat(begin - at[:-1], end - begin)]
        self.at, self.uses, self.held = at, np.zeros(len(kept), dtype=np.int32), held
        self.number = dict(zip(pieces, range(len(pieces))))

    def numbers(self, pieces: list[bytes], learn: Callable[[list[int]], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The numbers of distinct pieces.

        ``learn`` gets the places of those not known yet, and returns how many
        ids each of them has, and the ids in a row.
        """
        if self.held > self.most:
            self.keep_common()
        new = [place for place, piece in enumerate(pieces) if piece not in self.number]
        if new:
            counts, ids = learn(new)
            known, end = len(self.number), int(self.at[len(self.number)])
            self.ids = _with_room(self.ids, end, len(ids))
            self.ids[end : end + len(ids)] = ids
            self.at = _with_room(self.at, known + 1, len(new))
            self.at[known + 1 : known + 1 + len(new)] = end + np.cumsum(counts)
            self.uses = _with_room(self.uses, known, len(new))
            for number, place in enumerate(new, known):
                self.number[pieces[place]] = number
            self.held += sum(len(pieces[place]) for place in new) + 4 * len(ids) + OVERHEAD * len(new)
        numbers = np.fromiter(map(self.number.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        self.uses[numbers] += 1
        return numbers

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces in a row, and where those of each piece begin, with the end."""
        begin = self.at[numbers]
        counts = self.at[numbers + 1] - begin
        at = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.arange(at[-1]) + np.repeat(begin - at[:-1], counts)], at

"""Helpers that read texts inside tasks: column access, word tables and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once by vectorised code, so that its arrays stay small.
SLICE_BYTES = 4 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and everything else as it is."""
    return text.translate(_LOWER)


def encoded(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8; null reads as empty."""
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in batch.column(column).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


class Memo(dict):
    """Values computed once per key. :meth:`trim` bounds the keys remembered, so memory stays flat."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


class WordRows:
    """Rows of a float matrix by word: given rows for known words, computed rows for all others.

    ``rows(words)`` gives row numbers into :attr:`matrix`; words seen for the
    first time get a row from ``unseen(word)``. :meth:`trim`, called between
    texts, forgets the computed rows once there are ``limit`` of them.
    """

    def __init__(self, known: dict[bytes, int], matrix: np.ndarray, unseen: Callable, limit: int = 200_000):
        self.known, self.base, self.limit = known, len(matrix), limit
        self.matrix = np.concatenate([matrix, np.zeros((1024, matrix.shape[1]))])
        self.size, self.unseen = self.base, unseen
        self.memo = Memo(self._row)

    def _row(self, word) -> int:
        if (row := self.known.get(word)) is not None:
            return row
        if self.size == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.matrix[self.size] = self.unseen(word)
        self.size += 1
        return self.size - 1

    def rows(self, words: Iterable) -> list[int]:
        return list(map(self.memo.__getitem__, words))

    def trim(self) -> None:
        if self.size - self.base > self.limit:
            self.memo.clear()
            self.size = self.base


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
        if n > 4 * SLICE_BYTES:  # tables for one very long text are not kept
            return _powers.pop("up"), _powers.pop("down")
    return _powers["up"], _powers["down"]


def word_hashes(texts: list[bytes], separators: bytes = b" \t\n\v\f\r") -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words begin and end.

    A word's hash is a polynomial in its bytes, taken from prefix sums, so all
    words are hashed in a few array operations. The second array has
    ``len(texts) + 1`` offsets into the first.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = np.zeros(256, dtype=bool)
    gap[list(separators)] = True
    inside = np.concatenate([[False], ~gap[data]]).view(np.int8)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    borders = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, borders)

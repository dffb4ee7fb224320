"""Word hashes as NumPy arrays, for operators that scan whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

MEMO_WORDS = 300_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``MEMO_WORDS`` words at a time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Windows:
    """Hashes of any run of consecutive words of one text, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers[:n], out=self.sums[1:])
        self.inverses = np.full(n + 1, INVERSE, np.uint64)
        self.inverses[0] = 1
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def hash(self, start: np.ndarray, length) -> np.ndarray:
        """Hashes of the runs of ``length`` words from each ``start``."""
        runs = (self.sums[start + length] - self.sums[start]) * self.inverses[start]
        return mixed(runs + np.asarray(length).astype(np.uint64))


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = np.array([len(x) for x in texts_of(batch.column(text))], np.int64)
        group = (np.cumsum(sizes) - sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed 64-bit integers."""
    return np.ascontiguousarray(x).view(np.int64)

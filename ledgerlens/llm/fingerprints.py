"""Numpy fingerprints of word and byte sequences, used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: ASCII punctuation that may stand at the ends of a word.
PUNCTUATION = b".,;:!?\"'()[]{}*_-"
#: An odd multiplier, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word."""

    LIMIT = 500_000

    def __init__(self, strip: bytes | None = None) -> None:
        """``strip``: characters to leave out at both ends of a word."""
        self._strip = strip

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        bare = word.strip(self._strip) if self._strip else word
        self[word] = value = xxhash.xxh3_64_intdigest(bare)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Powers:
    """Powers of the multiplier and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (BASE, _INVERSE))
        return self.up[:n], self.down[:n]


class Rolling:
    """Hashes of any sub-sequence of ``values`` in constant time each."""

    def __init__(self, values: np.ndarray, powers: Powers) -> None:
        up, self._down = powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order (sorts in place)."""
    values.sort()
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Mask of the values that occur in ``ordered``, a sorted array that is not empty."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; NULL is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions that any of the half-open ranges covers."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


def record_batches(columns: dict[str, np.ndarray], schema: pa.Schema,
                   rows: int = 100_000) -> Iterable[pa.RecordBatch]:
    """Arrow batches of at most ``rows`` rows from equally long arrays."""
    size = len(next(iter(columns.values())))
    for at in range(0, size, rows):
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name][at:at + rows], f.type) for f in schema], schema=schema)


def lower_ascii_words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    return text.lower().split()


class Shingles:
    """The distinct runs of ``size`` consecutive words of a text, as sorted 64-bit hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    With ``bare``, punctuation at the ends of words does not count.
    """

    def __init__(self, size: int, bare: bool = False) -> None:
        self._size, self._powers = size, Powers()
        self._table = WordHashes(PUNCTUATION if bare else None)

    def in_order(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.uint64)
        at = np.arange(max(1, len(words) - self._size + 1))
        end = np.minimum(at + self._size, len(words))
        return mix(Rolling(self._table.of(words), self._powers).of(at, end))

    def of(self, words: list[bytes]) -> np.ndarray:
        return distinct(self.in_order(words))

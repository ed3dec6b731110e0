"""Vectorised word and n-gram hashing over Arrow text columns.

Texts of one Arrow batch lie back to back in one byte buffer, so words are found and
hashed for many documents at once with NumPy.  A chunk holds about ``CHUNK_BYTES`` of
text, which bounds the working memory; a single longer text forms its own chunk and is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 16
LONG_WORD = 64

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_GRAM = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def blank_separated() -> np.ndarray:
    """Byte table of words parted by space, tab, line feed, vertical tab, form feed, return."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that their order is random."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=4)
def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(seed).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive documents.

    ``row_start`` and ``offset`` tell where each document begins, in bytes of ``data`` and
    in words; both have one entry more than there are documents.
    """

    first_row: int
    data: np.ndarray
    row_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offset: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.offset) - 1

    def row_of_word(self) -> np.ndarray:
        """Index of its document within the chunk, for every word."""
        return np.repeat(np.arange(self.docs), np.diff(self.offset))

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of k words that lies within one document."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        last = np.repeat(self.offset[1:], np.diff(self.offset))
        at = np.flatnonzero(np.arange(n) + k <= last[:n])
        return at, gram_hashes(self.hash, k)[at]


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of k consecutive word hashes, from each position."""
    n = len(hashes) - k + 1
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        total *= U64(_GRAM)
        total += hashes[j:j + n]
    return mix(total)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte buffer of a string column and the offsets of its rows (null rows are empty)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole rows of about CHUNK_BYTES."""
    if not len(texts):
        return
    data, offsets = text_buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), row + CHUNK_ROWS, len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False,
                seed: int = 1) -> Iterator[Words]:
    """Words of every text, in chunks of whole documents.

    ``word_bytes`` tells for each byte whether it belongs to a word.  With ``fold_case``
    the hashes treat A-Z as a-z.  Sums of powers modulo 2**64 are equal for some different
    words of regular structure, so words of more than ``LONG_WORD`` bytes get a digest.
    """
    for row, data, offsets in text_chunks(texts):
        inside = word_bytes[data]
        if not len(data) or not inside.any():
            none = np.empty(0, np.int64)
            yield Words(row, data, offsets, none, none, np.empty(0, np.uint64),
                        np.zeros(len(offsets), np.int64))
            continue
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power_tables(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(seed, fold_case)[data] * up[:len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start])
        for i in np.flatnonzero(end - start > LONG_WORD):
            word = data[start[i]:end[i]].tobytes()
            hashes[i] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
        yield Words(row, data, offsets, start, end, hashes, np.searchsorted(start, offsets))

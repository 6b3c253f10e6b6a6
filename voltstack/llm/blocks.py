"""Text columns as numpy arrays: bounded blocks, word boundaries and hashes.

Tasks receive Arrow batches of documents. These helpers cut them into blocks of
a few megabytes, so the arrays derived from the text stay small whatever the
batch holds, and find and hash all words of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
HASHED_BYTES = 512 << 10  # hashing takes some thirty bytes for each byte of text

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# An odd multiplier of 64 random bits and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut ``texts`` into runs of rows holding up to ``limit`` text bytes, one row at least.

    Yields the rows' places, their UTF-8 bytes end to end, and the offset where
    each row's text starts, with the total length last. A null text has no bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        rows = offsets[first:last + 1]
        yield slice(first, last), data[rows[0]:rows[-1]], rows - rows[0]
        first = last


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """:func:`blocks` of a column of ``batches``, each with its rows."""
    for batch in batches:
        for rows, data, offsets in blocks(batch.column(column), limit):
            yield batch.slice(rows.start, rows.stop - rows.start), data, offsets


def byte_class(characters: str, others: bool = False) -> np.ndarray:
    """Table of 256 flags: true for ASCII ``characters``, or for all bytes but those if ``others``."""
    table = np.full(256, others)
    table[np.frombuffer(characters.encode("ascii"), np.uint8)] = not others
    return table


# Bytes of words that are runs of ASCII letters, digits and any character beyond ASCII.
LETTERS = byte_class("".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])), others=True)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true flags that stay within one row.

    Returns their starts, their ends, and per row the number of its first run,
    with the total count last.
    """
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    begins[edges[edges < len(inside)]] = inside[edges[edges < len(inside)]]
    closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit ``values`` over all bits, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


class ByteHashes:
    """64-bit hashes of any byte ranges of ``data``, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTE_VALUES[data], up[:len(data)], out=self._sums[1:])
        np.cumsum(self._sums[1:], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of the ranges of ``length`` bytes from each place on."""
        sums = self._sums[length:] - self._sums[:-length]
        return mixed(sums * self._down[:len(sums)])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive word hashes, by first word; different ``n`` hash apart."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total *= np.uint64(_BASE)
        total += words[i:len(words) - n + 1 + i]
    return mixed(total)


def word_hashes(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each block of ``texts``: its rows, the hash of each lower-cased word, and the word's row in the block."""
    for rows, data, offsets in blocks(texts, HASHED_BYTES):
        data = LOWER[data]
        starts, ends, firsts = spans(LETTERS[data], offsets)
        yield rows, ByteHashes(data).of(starts, ends), owners(firsts)


def owners(firsts: np.ndarray) -> np.ndarray:
    """Row number of each item, from the number of each row's first item and the total."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))

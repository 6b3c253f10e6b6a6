"""Membership filters of a fixed size, built by Spark from any number of keys.

A filter holds one bit for each cell of the key space. A clear bit proves that
a key is absent; a set one leaves the answer to the join that follows. The size
never depends on the data, so every task can hold a filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**23 cells, one megabyte; bitmap_construct_agg fills 2**15 of them at a time.
CELL_BITS = 23
_PART_BITS = 15

# Values that occur more than once are told by 2**32 cells in 64 parts, and passed on as 2**26 bits.
_SEEN_BITS, _SEEN_PARTS, _SHARED_BITS = 32, 64, 26


def key_filter(keys: DataFrame, key: str, cell_bits: int = CELL_BITS) -> np.ndarray:
    """Filter of 2**``cell_bits`` cells over the bigint column ``key``; nulls are left out."""
    cell = F.shiftrightunsigned(F.col(key), 64 - cell_bits)
    parts = (keys.where(F.col(key).isNotNull())
             .groupBy(F.shiftright(cell, _PART_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(cell.bitwiseAND(F.lit((1 << _PART_BITS) - 1).cast("long"))).alias("bits")))
    bitmap = np.zeros((1 << cell_bits) // 8, np.uint8)
    width = (1 << _PART_BITS) // 8
    for part, bits in parts.collect():
        bitmap[part * width:(part + 1) * width] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where unsigned 64-bit ``keys`` are certainly not in the filter, which has a power of two of cells."""
    cells = keys >> np.uint64(64 - (len(bitmap) * 8 - 1).bit_length())
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def values_of(lists: pa.Array) -> np.ndarray:
    """The unsigned values of an array of bigint lists, end to end."""
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _seen_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of all values, four bytes each, by part."""
    for batch in batches:
        cells = np.sort((values_of(batch.column(0)) >> np.uint64(64 - _SEEN_BITS)).astype(np.uint32))
        parts = np.split(cells, np.searchsorted(cells, np.arange(1, _SEEN_PARTS) << (_SEEN_BITS - 6)))
        yield pa.RecordBatch.from_arrays([pa.array(range(_SEEN_PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "cells"])


def _shared_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, the bits of the cells that were seen more than once."""
    width = 1 << (_SEEN_BITS - 6)
    seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            once, again = seen.setdefault(part, (np.zeros(width // 8, np.uint8), np.zeros(1 << (_SHARED_BITS - 6), bool)))
            cells, counts = np.unique(np.frombuffer(cells, np.uint32) & np.uint32(width - 1), return_counts=True)
            bit = np.uint8(1) << (cells & 7).astype(np.uint8)
            again[cells[(counts > 1) | (once[cells >> 3] & bit > 0)] >> (_SEEN_BITS - _SHARED_BITS)] = True
            np.bitwise_or.at(once, cells >> 3, bit)
    yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), pa.array([np.packbits(x[1], bitorder="little").tobytes() for x in seen.values()], pa.binary())],
                                     ["part", "bits"])


def shared_filter(values: DataFrame) -> np.ndarray:
    """Filter of a fixed size over the 64-bit values that occur more than once in the bigint lists of the only column."""
    cells = values.mapInArrow(_seen_cells, "part int, cells binary").repartition(_SEEN_PARTS, "part")
    bitmap = np.zeros((_SEEN_PARTS, (1 << _SHARED_BITS) // 8 // _SEEN_PARTS), np.uint8)
    for part, bits in cells.mapInArrow(_shared_cells, "part int, bits binary").collect():
        bitmap[part] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap.ravel()

"""Whitening of embeddings: directions of equal spread, from exact sums and blockwise QR.

Vectors are rounded down to multiples of 1/256, so their sums are exact whatever
order Spark adds them in. Each distinct vector counts once. Every task reduces
its centred rows to a triangle by QR, triangles are stacked and reduced again,
and the last one, of the size of one vector squared, gives the leading
directions (:mod:`voltstack.llm.singular`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.llm.frames import saved
from voltstack.llm.singular import leading_directions

STEPS = 256  # to a unit
# Tasks whose triangles are stacked before the last reduction, which the driver does.
TRIANGLES = 32
# Directions that spread less than this share of the vectors' mean square hold nothing but rounding.
_FLAT = 1e-24


def fixed_point(vectors: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Places of the vectors without null or non-finite entries, and those vectors in steps, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = np.array([0 if n is None else n for n in vectors.value_lengths().to_pylist()], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])[ends]
    rows = np.flatnonzero((np.diff(bad) == 0) & vectors.is_valid().to_numpy(zero_copy_only=False))
    steps = np.clip(np.floor(np.where(np.isfinite(values), values, 0) * STEPS), -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    return rows, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(steps)).take(pa.array(rows))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _in_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([fixed_point(batch.column(0))[1]], ["x"])


def _sums(parts: DataFrame) -> list[int]:
    """Exact sum of each place over arrays of whole numbers, held as ``high`` (units of 2**32) and ``low``."""
    pairs = parts.select(F.posexplode(F.arrays_zip("high", "low")).alias("place", "part"))
    sums = pairs.groupBy("place").agg(*(F.sum(F.col(f"part.{c}").cast("decimal(38,0)")).alias(c) for c in ("high", "low"))).collect()
    return [(int(r.high) << 32) + int(r.low) for r in sorted(sums)]


@dataclass
class Whitening:
    """What whitens a vector: ``count`` distinct vectors with these ``sums`` in steps, and unit directions with their variances.

    ``spread`` is the sum of all variances. ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors misses the identity.
    """

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    spread: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.mean) @ self.directions.T / np.sqrt(self.variances)

    def apply(self, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
        """(id, ``deviation``, ``whitened``) for each usable row of ``vectors``.

        ``whitened`` has a double for each direction. ``deviation`` is the exact sum
        over all entries of (count * x - sum)**2, or null where that exceeds a bigint.
        """
        size, sums = len(self.sums), np.array([total % 2 ** 64 for total in self.sums], np.uint64).view(np.int64)

        def applied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, steps = fixed_point(batch.column("vector"))
                kept = steps.value_lengths().to_numpy() == size
                steps = _matrix(steps.filter(pa.array(kept)), size)
                # Whole numbers wrap around, which leaves every sum right that fits in the end.
                exact = ((steps * np.int64(self.count) - sums) ** 2).sum(1)
                large = (((steps - self.mean) * self.count) ** 2).sum(1) >= 2.0 ** 63
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows[kept])), pa.array(exact, mask=large),
                                                  pa.array(list(self.whitened(steps)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

        ids = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
        schema = f"id {ids.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
        return ids.mapInArrow(applied, schema).withColumnRenamed("id", id_column)


def fit_whitening(vectors: DataFrame, components: int, vector_column: str = "embedding") -> Whitening:
    """Whitening of all ``vectors`` along the ``components`` directions in which they spread most.

    Null vectors and ones with null or non-finite entries are left out, as are ones
    of another length than most. Repeated vectors count once. There are fewer
    directions if the vectors spread in fewer, and none if there are no vectors.
    """
    distinct = saved(vectors.select(vector_column).mapInArrow(_in_steps, "x array<long>").distinct())
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None or not usual["size"]:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size, distinct = usual["size"], distinct.where(F.size("x") == usual["size"])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array([(steps >> 32).sum(0)]), pa.array([(steps & 0xFFFFFFFF).sum(0)])], ["high", "low"])

    plain = Whitening(usual["count"], _sums(distinct.mapInArrow(summed, "high array<long>, low array<long>")), np.zeros((0, size)), np.zeros(0), 0.0)
    mean = plain.mean

    def triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            r = np.linalg.qr(np.vstack([r, rows - mean if rows.dtype == np.int64 else rows]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["x"])

    stacked = distinct.mapInArrow(triangles, "x array<double>").repartition(TRIANGLES).mapInArrow(triangles, "x array<double>").collect()
    r = np.linalg.qr(np.vstack([np.array([row.x for row in stacked]), np.zeros((size, size))]), mode="r")
    squares, directions = leading_directions(r, components)
    spread = float((r ** 2).sum()) / plain.count
    wide = squares / plain.count > _FLAT * (spread + float(mean @ mean))
    found = Whitening(plain.count, plain.sums, directions[wide], squares[wide] / plain.count, spread)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = found.whitened(_matrix(batch.column(0), size))
            yield pa.RecordBatch.from_arrays([pa.array([(w.T @ w).ravel()])], ["products"])

    if len(found.variances):
        sums = distinct.mapInArrow(products, "products array<double>").select(F.posexplode("products")).groupBy("pos").agg(F.sum("col")).collect()
        covariance = np.array([total for _, total in sorted(sums)]) / found.count
        found.identity_error = float(np.abs(covariance - np.eye(len(found.variances)).ravel()).max())
    return found

"""Quality classifier: gradient-boosted trees over statistics of a document.

The statistics are shares of character classes and measures of repetition, taken
from the bytes of many documents at once. Trees are grown on histograms of up to
32 bins for each statistic, and kept as flat arrays, so that all documents of a
block step through a tree together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.blocks import LETTERS, LOWER, ByteHashes, blocks, byte_class, owners, spans

_CLASSES = [byte_class(c) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:", "!?", "#*$%&|<>{}[]=_~^\\/@+")]
_CLASSES.append(np.arange(256) >= 0x80)
N_FEATURES = len(_CLASSES) + 7


def statistics(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """For each block of texts: its rows and a row of statistics for each. Null and empty texts have only zeros."""
    for rows, data, offsets in blocks(texts):
        size, n = np.maximum(np.diff(offsets), 1), len(offsets) - 1
        sums = [np.concatenate([[0], np.cumsum(table[data])]) for table in _CLASSES]
        shares = [(total[offsets[1:]] - total[offsets[:-1]]) / size for total in sums]
        starts, ends, firsts = spans(LETTERS[data], offsets)
        words, row = ByteHashes(LOWER[data]).of(starts, ends), owners(firsts)
        count = np.maximum(np.diff(firsts), 1)
        order = np.lexsort((words, row))
        ordered, owner = words[order], row[order]
        again = (ordered[1:] == ordered[:-1]) & (owner[1:] == owner[:-1])
        follows = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        pairs = words[:-1] * np.uint64(3) + words[1:]
        pair_order = np.lexsort((pairs, row[:-1]))
        pair, pair_row = pairs[pair_order], row[:-1][pair_order]
        pair_again = (pair[1:] == pair[:-1]) & (pair_row[1:] == pair_row[:-1])

        def share(flags: np.ndarray, owner: np.ndarray) -> np.ndarray:
            return np.bincount(owner[:len(flags)][flags], minlength=n) / count

        yield rows, np.column_stack([*shares, share(again, owner), share(follows, row), share(pair_again, pair_row),
                                     np.bincount(row, ends - starts, n) / count, np.log1p(np.diff(firsts)), np.log1p(np.diff(offsets)), np.diff(firsts) / size])


@dataclass
class Trees:
    """Full binary trees of one depth. Inner nodes of tree t are at [t, 0], [t, 1] and [t, 2] for its two children, and so on."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def odds(self, values: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(values), self.base), np.arange(len(values))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(values), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (values[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that ``text`` is of good quality."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            odds = np.zeros(len(texts))
            for rows, values in statistics(texts):
                odds[rows] = self.odds(values)
            return pa.array(1 / (1 + np.exp(-odds)))

        return scored.asNondeterministic()(text)  # stops the optimizer from copying the call into later filters


def grow_trees(values: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 32, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Boost the log-loss of ``label`` (0 or 1). Each split maximises the gain over the histogram of a statistic."""
    n, width = values.shape
    limits = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if n else np.zeros((bins - 1, width))
    binned = np.column_stack([np.searchsorted(limits[:, j], values[:, j]) for j in range(width)]) if n else np.zeros((0, width), int)
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log((label.sum() + 0.5) / (n - label.sum() + 0.5))))
    odds, rows = np.full(n, model.base), np.arange(n)
    for t in range(trees if n else 0):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend, node = label - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            first = 2 ** level - 1
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (2 ** level, width, bins)
            left_slope, left_bend = (np.bincount(cell.ravel(), np.repeat(x, width), np.prod(shape)).reshape(shape).cumsum(2) for x in (slope, bend))
            all_slope, all_bend = left_slope[:, :, -1:], left_bend[:, :, -1:]
            gain = left_slope ** 2 / (left_bend + ridge) + (all_slope - left_slope) ** 2 / (all_bend - left_bend + ridge) - all_slope ** 2 / (all_bend + ridge)
            best = gain[:, :, :-1].reshape(2 ** level, -1).argmax(1)
            own = slice(first, 2 * first + 1)
            model.feature[t, own], cut = np.divmod(best, bins - 1)
            model.limit[t, own] = limits[cut, model.feature[t, own]]
            node = 2 * node + 1 + (values[rows, model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += model.leaf[t][leaf]
    return model


def fit_quality(texts: DataFrame) -> Trees:
    """Fit to ``texts`` (text, label: 1 good, 0 bad), a bounded sample whose statistics fit on the driver."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in statistics(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("label")[rows.start:rows.stop], pa.array(list(values), pa.list_(pa.float64()))], ["label", "values"])

    sample = texts.where(F.col("label").isNotNull()).select("text", F.col("label").cast("double").alias("label")).mapInArrow(measured, "label double, values array<double>").collect()
    return grow_trees(np.array([r["values"] for r in sample]).reshape(-1, N_FEATURES), np.array([r.label for r in sample]))

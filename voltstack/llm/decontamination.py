"""Benchmark decontamination by winnowed fingerprints.

A window is 13 consecutive words of a benchmark item, or the whole item when it
has fewer. Documents and items keep the smallest 5-gram hash of every window
(winnowing), so two texts that share a window share a kept hash. Only hashes
that may occur in the benchmark leave the scan of the documents; they are joined
with the items' hashes, and each hit is extended word by word to prove that
whole windows agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.bitmaps import key_filter, maybe_in
from voltstack.llm.blocks import LETTERS, LOWER, ByteHashes, ngram_hashes, owners, spans, text_blocks
from voltstack.llm.frames import row_key

WINDOW = 13
GRAM = 5

_COLUMNS = ["row", "n_words", "fingerprint", "at", "before", "after"]
_SCHEMA = "n_words long, fingerprint long, at long, before array<string>, after array<string>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def winnowed(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the 5-grams that are smallest in some window of 13 words."""
    span = WINDOW - GRAM + 1
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = ngram_hashes(words, GRAM)
    least = _sliding(grams, span, np.minimum)
    row = owners(firsts)
    least[row[:len(least)] != row[WINDOW - 1:]] = 0  # windows across two texts choose nothing
    around = np.zeros(len(least) + 2 * (span - 1), np.uint64)
    around[span - 1:span - 1 + len(least)] = least
    kept = np.flatnonzero(_sliding(around, span, np.maximum) == grams)
    return kept, grams[kept]


def _fingerprints(batches: Iterable[pa.RecordBatch], short: list[int], known: np.ndarray | None,
                  items: bool) -> Iterator[pa.RecordBatch]:
    """A row for each fingerprint with its neighbouring words, and one without for each text that has none.

    ``short``: the item lengths below a whole window. Items are fingerprinted at
    their own length, documents at all of these. ``known`` drops fingerprints
    that no item has.
    """
    for rows, data, offsets in text_blocks(batches):
        data = LOWER[data]
        starts, ends, firsts = spans(LETTERS[data], offsets)
        words = ByteHashes(data).of(starts, ends)
        row = owners(firsts)
        found = [winnowed(words, firsts)]
        for n in short:
            grams = ngram_hashes(words, n)
            at = np.flatnonzero(row[:len(grams)] == row[n - 1:])
            if items:
                at = at[np.diff(firsts)[row[at]] == n]
            found.append((at, grams[at]))
        at, keys = (np.concatenate(x) for x in zip(*found))
        if known is not None:
            at, keys = (x[maybe_in(known, keys)] for x in (at, keys))
        low, high = firsts[row[at]], firsts[row[at] + 1]
        text = data.tobytes()

        def near(places: range) -> list[str]:
            return [text[starts[i]:ends[i]].decode() for i in places]

        before = [near(range(p - 1, max(a, p - WINDOW + GRAM) - 1, -1)) for p, a in zip(at.tolist(), low.tolist())]
        after = [near(range(p, min(b, p + WINDOW))) for p, b in zip(at.tolist(), high.tolist())]
        bare = np.setdiff1d(np.arange(len(offsets) - 1), row[at])
        owner, none = np.concatenate([row[at], bare]), [None] * len(bare)
        yield pa.RecordBatch.from_arrays([
            rows.column("row").take(pa.array(owner)), pa.array(np.diff(firsts)[owner], pa.int64()),
            pa.array([*keys.view(np.int64).tolist(), *none], pa.int64()), pa.array([*(at - low).tolist(), *none], pa.int64()),
            pa.array([*before, *none], pa.list_(pa.string())), pa.array([*after, *none], pa.list_(pa.string()))], _COLUMNS)


def _agreeing(left: Column, right: Column) -> Column:
    """Number of leading elements that two arrays share."""
    same = F.concat(F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), F.array(F.lit(False)))
    return F.array_position(same, False) - 1


def _covered(ranges: Column) -> Column:
    """Number of positions in the union of (first, last) ranges, the last exclusive."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.sort_array(ranges), start, lambda seen, x: F.struct(
        (seen["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], seen["upto"]))).alias("n"),
        F.greatest(seen["upto"], x["last"]).alias("upto")), lambda seen: seen["n"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                      text_column: str = "text") -> DataFrame:
    """How much of each document occurs in ``benchmark``.

    Returns a row for each row of ``documents``: its id, ``row_key``, ``n_words``, ``n_hit``
    (words inside any occurrence of an item's window) and ``item_ids`` (items
    with such windows, sorted as strings). Null and empty texts have no words
    and no hits; empty items have no windows; repeated rows are judged alike,
    each on its own; an item without id counts for ``n_hit`` only. Columns other
    than those named are ignored.
    """
    number = F.monotonically_increasing_id().alias("number")
    text = F.col(text_column).alias("text")
    items = benchmark.select(F.struct(number, F.col(item_column).cast("string").alias("id")).alias("row"), text)
    texts = documents.select(F.struct(number, F.col(id_column).alias("id"), row_key(id_column, text_column).alias("key")).alias("row"), text)

    def scan(rows: DataFrame, **options) -> DataFrame:
        schema = f"row {rows.schema['row'].dataType.simpleString()}, {_SCHEMA}"
        return rows.mapInArrow(partial(_fingerprints, **options), schema)

    windows = (scan(items, short=list(range(1, WINDOW)), known=None, items=True).where(F.col("fingerprint").isNotNull())
               .select(F.col("fingerprint").alias("key"), F.col("row.id").alias("item"), F.col("before").alias("item_before"),
                       F.col("after").alias("item_after"), F.least("n_words", F.lit(WINDOW)).alias("needed")))
    short = [n for n, in windows.where(F.col("needed") < WINDOW).select(F.col("needed").cast("int")).distinct().collect()]
    found = scan(texts, short=sorted(short), known=key_filter(windows, "key"), items=False)

    # Texts without fingerprints keep a key of their own, so that they spread over the join's tasks.
    matched = found.withColumn("key", F.coalesce("fingerprint", F.xxhash64("row"))).join(windows, "key", "left")
    back, ahead = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    hit = back + ahead >= F.col("needed")
    ranges = F.collect_set(F.when(hit, F.struct((F.col("at") - back).alias("first"), (F.col("at") + ahead).alias("last"))))
    return (matched.groupBy("row", "n_words").agg(_covered(ranges).alias("n_hit"), F.array_sort(F.collect_set(F.when(hit, F.col("item")))).alias("item_ids"))
            .select(F.col("row.id").alias(id_column), F.col("row.key").alias("row_key"), "n_words", "n_hit", "item_ids"))


def contaminated() -> Column:
    """Whether a document of :func:`benchmark_overlap` counts as contaminated: a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

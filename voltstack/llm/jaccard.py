"""Exact groups of near-duplicate documents by a metric-space join.

Documents are sets of word 5-grams under the Jaccard distance, and link within
a distance of 0.2. Equal sets are one point. Far from its copies, a document is
at distance 1 from almost any pivot, so pivots are taken locally: two points
that link must share one of their rarest shingles, and each shingle's points
form a region around the pivot that is most typical of them. A point belongs to
the regions of all its rare shingles, which replicates it wherever a partner may
be, and is compared with the most typical of their pivots. Points near a pivot
are linked through it. Regions that still hold several
groups are joined again around further pivots, for as long as that spares many
comparisons, and at last pair by pair. For that they are divided by set size and by
the rank of the shingle, which bounds the size of a partner, and the largest group
of a region is not compared with itself.

Two bounds spare most comparisons of whole sets. The rarest shingle that two
sets share stands at some rank in each, and they can have no more in common than
what follows it. And each set carries 1024 parities, one for each class of
shingles: sets differ by at least as many shingles as parities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.bitmaps import key_filter, maybe_in, shared_filter, values_of
from voltstack.llm.blocks import LOWER, ByteHashes, byte_class, mixed, ngram_hashes, spans, text_blocks
from voltstack.llm.frames import discard, row_key, short_batches, stored
from voltstack.llm.graph import components

SHINGLE = 5
# Links need this share of common shingles, in percent.
SIMILARITY = 80
PIVOT_ROUNDS = 2
# Text bytes that a task turns into shingles at once.
BLOCK = 512 << 10
# Further pivots are tried while a point meets more others than this and the last ones at least halved the pairs.
MEETINGS = 64
_BANDS = 16  # size bands from one power of two to the next

_NOT_SPACE = byte_class("\t\n\v\f\r ", others=True)

# How often shingles occur is counted in 2**19 cells, sent as 16 parts.
_CELL_BITS = 19
_PARTS = 16


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """For each block of rows, the distinct shingle hashes of every row in ascending order."""
    for rows, data, offsets in text_blocks(batches, limit=BLOCK):
        data = LOWER[data]
        starts, ends, firsts = spans(_NOT_SPACE[data], offsets)
        words = ByteHashes(data).of(starts, ends)
        grams = ngram_hashes(words, SHINGLE)
        yield rows, [np.unique(grams[a:b - SHINGLE + 1]) if b - a >= SHINGLE else ngram_hashes(words[a:b], b - a)[:b - a]
                     for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]


def _cells(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - _CELL_BITS)


def _count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for _, sets in _shingle_sets(batches):
        counts += np.bincount(_cells(np.concatenate(sets)).astype(np.int64), minlength=len(counts))
    yield _cell_parts(counts.reshape(_PARTS, -1), range(_PARTS))


def _cell_parts(counts: Iterable[np.ndarray], parts: Iterable[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([x.astype(np.int64).tobytes() for x in counts], pa.binary())],
                                      ["part", "counts"])


def _add_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield _cell_parts(sums.values(), list(sums))


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """For each cell of the hash space a level from 0 to 255: how crowded it is, against a typical cell.

    The levels only decide which shingles count as rare. Any levels give the same links.
    """
    parts = texts.select("text").mapInArrow(_count_cells, "part int, counts binary").repartition(_PARTS, "part")
    counts = np.zeros(1 << _CELL_BITS, np.int64).reshape(_PARTS, -1)
    for part, sums in parts.mapInArrow(_add_parts, "part int, counts binary").collect():
        counts[part] = np.frombuffer(bytes(sums), np.int64)
    return np.minimum(counts.ravel() * 4 // max(1, int(np.median(counts))), 255).astype(np.uint8)


def _points(batches: Iterable[pa.RecordBatch], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each row's set: a hash of it, its size, its parities, and its rarest shingles, one of which any linked set shares."""
    for rows, sets in _shingle_sets(batches):
        rare = [x[np.argsort(levels[_cells(x)], kind="stable")[:len(x) - -(-len(x) * SIMILARITY // 100) + 1]] if len(x) else x for x in sets]
        classes = np.repeat(np.arange(len(sets)) * 1024, [len(x) for x in sets]) + (np.concatenate(sets) & np.uint64(1023)).astype(np.int64)
        odd = np.packbits(np.bincount(classes, minlength=len(sets) * 1024).astype(np.uint8) & 1).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            rows.column("row"), pa.array([len(x) for x in sets], pa.int64()), pa.array(_set_hashes(sets), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * 16, pa.int32()), pa.array(odd)), _lists(rare)],
            ["row", "size", "point", "parities", "rare"])


def _lists(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))


def _set_hashes(sets: list[np.ndarray]) -> list[int | None]:
    return [int(mixed(mixed(x + np.uint64(len(x))).sum(keepdims=True)).view(np.int64)[0]) if len(x) else None for x in sets]


def _maybe_shared(batches: Iterable[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each set and rare shingle that another set may have too."""
    for batch in batches:
        rare = batch.column("rare")
        shingles, owner = values_of(rare), np.repeat(np.arange(len(rare)), rare.value_lengths().to_numpy())
        lengths = rare.value_lengths().to_numpy()
        rank = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = maybe_in(shared, shingles)
        owner = pa.array(owner[kept])
        yield pa.RecordBatch.from_arrays([batch.column("point").take(owner), batch.column("size").take(owner), pa.array(rank[kept]), pa.array(shingles[kept].view(np.int64))],
                                         ["point", "size", "rank", "shingle"])


def _members(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The whole sets of the rows whose key may be ``wanted``."""
    kept = (b.filter(pa.array(maybe_in(wanted, b.column("key").to_numpy().view(np.uint64)))) for b in batches)
    for _, sets in _shingle_sets(kept):
        yield pa.RecordBatch.from_arrays([
            pa.array(_set_hashes(sets), pa.int64()), _lists(sets)], ["point", "shingles"])


def _fits(size1: Column, rank1: Column, size2: Column, rank2: Column) -> Column:
    """Whether sets can be similar enough if their rarest common shingle has these ranks.

    At similarity s, they share at least s / (1 + s) of their summed sizes.
    """
    return (100 + SIMILARITY) * F.least(size1 - rank1, size2 - rank2) >= SIMILARITY * (size1 + size2)


def sides(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smaller and the larger sets of the pairs that may link, which meet where ``shingle``, ``band`` and ``side`` are equal.

    A set's size and the rank of its rarest common shingle bound the size of its
    partner. Sets whose bound is below their own size are never the smaller one,
    so sets that share only what is common to a whole region do not meet.
    """
    def band(size: Column) -> Column:
        return F.floor(_BANDS * F.log2(size)).cast("int")

    groups = regions.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("largest"))
    marked = regions.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest.component"))
    most = F.floor(((100 + SIMILARITY) * (F.col("size") - F.col("rank")) - SIMILARITY * F.col("size")) / SIMILARITY)
    smaller = (marked.withColumn("most", most).where("most >= size")
               .select("shingle", F.explode(F.sequence(band(F.col("size")), band(F.col("most")))).alias("band"), F.col("inside").alias("side"), "point", "size", "rank", "component"))
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = marked.select("shingle", band(F.col("size")).alias("band"), F.explode(meets).alias("side"), *(F.col(c).alias(f"{c}2") for c in ("point", "size", "rank", "component")))
    return smaller, larger


def _meetings(regions: DataFrame) -> float:
    """How many pairs of ``regions`` meet, for each of their rows."""
    keys = ["shingle", "band", "side"]
    smaller, larger = (side.groupBy(*keys).agg(F.count("*").cast("double").alias(n)) for side, n in zip(sides(regions), ("n1", "n2")))
    pairs = smaller.join(larger, keys).agg(F.sum(F.col("n1") * F.col("n2"))).first()[0]
    return (pairs or 0.0) / max(1, regions.count())


def _close(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The ``pairs`` (``point``, ``pivot``) whose parities allow a link.

    At similarity s, sets differ by at most (1 - s) / (1 + s) of their summed sizes.
    """
    one = points.select("point", F.col("size").alias("size1"), F.col("parities").alias("odd1"))
    other = points.select(F.col("point").alias("pivot"), F.col("size").alias("size2"), F.col("parities").alias("odd2"))
    differ = sum((F.bit_count(F.col("odd1")[i].bitwiseXOR(F.col("odd2")[i])) for i in range(16)), F.lit(0))
    both = pairs.join(one, "point").join(other, "pivot").withColumn("differ", differ)
    return both.where((100 + SIMILARITY) * F.col("differ") <= (100 - SIMILARITY) * (F.col("size1") + F.col("size2"))).select("point", "pivot")


def _linked(pairs: DataFrame, texts: DataFrame, points: DataFrame) -> DataFrame:
    """The stored ``pairs`` that link, as edges (``a``, ``b``), from the whole sets of their points. The pairs are discarded."""
    ends = pairs.select("point").unionByName(pairs.select(F.col("pivot").alias("point"))).distinct()
    wanted = key_filter(ends.join(points, "point").select("row.key"), "key")
    sets = stored(texts.select("text", "row.key").mapInArrow(partial(_members, wanted=wanted), "point long, shingles array<long>").dropDuplicates(["point"]))
    both = pairs.join(sets, "point").join(sets.select(F.col("point").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    common = both.select("point", "pivot", F.size(F.array_intersect("shingles", "others")).alias("common"), (F.size("shingles") + F.size("others")).alias("sizes"))
    links = stored(common.where(100 * F.col("common") >= SIMILARITY * (F.col("sizes") - F.col("common"))).select(F.col("point").alias("a"), F.col("pivot").alias("b")))
    discard(sets, pairs)
    return links


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of each document.

    Returns a row for each row of ``documents``: its id, ``row_key``,
    ``n_shingles``, ``component_id``, the smallest id that links reach from it,
    and ``component``, which tells groups apart even where ids repeat. A text of fewer than five words is one shingle; null, empty and blank
    texts have none and link with nothing. Rows without id join groups but never
    name them. Other columns are ignored. Shingles and sets are told apart by
    64-bit hashes.
    """
    short_batches(documents.sparkSession)
    texts = documents.select(F.struct(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("key")).alias("row"), F.col(text_column).alias("text"))
    schema = f"row {texts.schema['row'].dataType.simpleString()}, size long, point long, parities array<long>, rare array<long>"
    rows = stored(texts.mapInArrow(partial(_points, levels=shingle_levels(texts)), schema))
    sets = rows.where("size > 0")

    points = stored(sets.groupBy("point", "size", "parities").agg(F.min("row").alias("row"), F.count("*").alias("copies")))
    rare = sets.select("point", "size", "rare").mapInArrow(partial(_maybe_shared, shared=shared_filter(sets.select("rare"))), "point long, size long, rank long, shingle long").distinct()
    shared = rare.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    regions = rare.join(shared, "shingle")
    typical = regions.groupBy("point").agg(F.count("*").alias("ties")).join(points.select("point", "copies"), "point")
    regions = stored(regions.join(typical, "point"))

    links, groups = None, None
    open_regions = regions.withColumn("component", F.col("point"))
    rounds, meetings, last = 0, float("inf"), False
    while True:
        if last:
            smaller, larger = sides(open_regions)
            ordered = F.struct("size", "point") < F.struct("size2", "point2")
            pairs = smaller.join(larger, ["shingle", "band", "side"]).where(ordered & (F.col("component") != F.col("component2")) & _fits(F.col("size"), F.col("rank"), F.col("size2"), F.col("rank2")))
            pairs = stored(_close(pairs.select("point", F.col("point2").alias("pivot")).distinct(), points))
        else:
            pivots = open_regions.groupBy("shingle").agg(F.max(F.struct("copies", "ties", "point", "size", "rank", "component")).alias("pivot"))
            pairs = open_regions.join(pivots, "shingle").where((F.col("component") != F.col("pivot.component")) & _fits(F.col("size"), F.col("rank"), F.col("pivot.size"), F.col("pivot.rank")))
            best = pairs.groupBy("point").agg(F.max(F.struct("pivot.copies", "pivot.ties", "pivot.point")).alias("best"))
            pairs = stored(_close(best.select("point", F.col("best.point").alias("pivot")), points))
        found = _linked(pairs, texts, points)
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        if last:
            break
        labelled = (regions.join(groups.withColumnRenamed("node", "point"), "point", "left")
                    .withColumn("component", F.coalesce("component", "point")))
        several = labelled.groupBy("shingle").agg((F.min("component") != F.max("component")).alias("several")).where("several").select("shingle")
        open_regions = stored(labelled.join(several, "shingle"))
        rounds += 1
        if rounds >= PIVOT_ROUNDS:
            before, meetings = meetings, _meetings(open_regions)
            last = meetings <= MEETINGS or 2 * meetings > before

    named = points.join(groups.withColumnRenamed("node", "point"), "point", "left").withColumn("component", F.coalesce("component", "point"))
    names = named.groupBy("component").agg(F.min("row.id").alias("component_id"))
    named = named.join(names, "component").select("point", "component", "component_id")
    # Texts without shingles keep a key of their own, so that they spread over the join's tasks.
    alone = F.col("size") == 0
    return (rows.select("row", "size", F.coalesce("point", "row.key").alias("point")).join(named, "point", "left")
            .select(F.col("row.id").alias(id_column), F.col("row.key").alias("row_key"), F.col("size").alias("n_shingles"),
                    F.when(alone, F.col("row.id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.when(alone, F.col("row.key")).otherwise(F.col("component")).alias("component")))

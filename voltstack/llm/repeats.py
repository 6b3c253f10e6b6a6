"""Removal of long byte strings that occur more than once.

Every string of 400 bytes has an anchor: its smallest 64-byte gram, by hash.
Equal strings have equal anchors at the same place, so the strings that start in
a row and share an anchor form a segment, and only segments with the same anchor
can hold equal strings. Equal segments are counted. Different segments of one
anchor meet in the same shard, where a suffix array, refined by doubling as by
Larsson and Sadakane, sorts them by the first 400 bytes; neighbours with that
long a common prefix are repeats.

A line that many documents hold between different neighbours gives its anchor more
segments than fit a shard. These are cut into pieces of fewer strings, which have
more bytes in common than the anchor. Those bytes are the pieces' new anchor, so
equal strings still meet, and shards stay small whatever the documents share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.llm.bitmaps import key_filter, maybe_in, shared_filter
from voltstack.llm.blocks import ByteHashes, mixed, text_blocks
from voltstack.llm.frames import discard, short_batches, stored

LENGTH = 400
GRAM = 64
SHARD_BYTES = 1 << 20
# Text bytes that a task searches at once.
BLOCK = 512 << 10

# Most strings in a piece, for each time that segments are cut. Pieces of one string are equal if their anchors are.
PIECE_STRINGS = (128, 32, 8, 1)

_PLACE_BITS = 30  # of a gram's place in a block, which breaks ties between equal hashes
_ANCHOR_BITS = 26  # filters of anchors have 2**26 cells
_SENT_ROWS = 4096


class Runs(NamedTuple):
    """Strings that start in a row and share an anchor: first and last start, and the anchor's place and hash."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray

    def where(self, kept: np.ndarray) -> Runs:
        return Runs(*(x[kept] for x in self))


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[Runs, ByteHashes]:
    """The segments of the texts in ``data``."""
    hashes = ByteHashes(data)
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64)), hashes
    grams = hashes.of_length(GRAM)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least, reach, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while reach * 2 <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    anchor = (least & low).astype(np.int64)
    outside = np.zeros(len(anchor) + 1, np.int64)  # strings that would run into the next text
    ends = offsets[1:-1]
    np.add.at(outside, np.clip(np.maximum(ends - LENGTH + 1, offsets[:-2]), 0, len(anchor)), 1)
    np.add.at(outside, np.clip(ends, 0, len(anchor)), -1)
    anchor[np.cumsum(outside[:-1]) > 0] = -1
    edges = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.concatenate([[0], edges]), np.concatenate([edges - 1, [len(anchor) - 1]])
    inside = anchor[first] >= 0
    place = anchor[first[inside]]
    return Runs(first[inside], last[inside], place, grams[place]), hashes


def _cut(runs: Runs, hashes: ByteHashes, strings: int) -> Runs:
    """Cut ``runs`` into pieces of up to ``strings`` strings, by how many bytes before the anchor these start.

    All strings that start ``part * strings`` to ``part * strings + strings - 1``
    bytes before the anchor hold the same bytes around it if they are equal; these
    bytes, with the anchor, are the piece's new anchor.
    """
    low, high = (runs.place - runs.last) // strings, (runs.place - runs.first) // strings
    times = high - low + 1
    whole = runs.where(np.repeat(np.arange(len(times)), times))
    part = np.repeat(high + np.cumsum(times) - times, times) - np.arange(len(whole.first))
    end = whole.place - part * strings
    begin = end - strings + 1
    anchor = mixed(hashes.of(end, begin + LENGTH) + mixed(whole.anchor + part.astype(np.uint64)))
    return Runs(np.maximum(whole.first, begin), np.minimum(whole.last, end), whole.place, anchor)


def _levels(data: np.ndarray, offsets: np.ndarray, shared: np.ndarray, crowded: list[np.ndarray]) -> list[tuple[Runs, np.ndarray]]:
    """The segments whose anchor may occur elsewhere, then their pieces, each with its name, a hash of its bytes.

    Runs whose anchor is in the filter of their level are cut and count for the next level only.
    """
    runs, hashes = _segments(data, offsets)
    runs = runs.where(maybe_in(shared, runs.anchor))
    levels = []
    for many, strings in zip(crowded, PIECE_STRINGS):
        cut = maybe_in(many, runs.anchor)
        levels.append(runs.where(~cut))
        runs = _cut(runs.where(cut), hashes, strings)
    return [(x, hashes.of(x.first, x.last + LENGTH) ^ (x.last - x.first + (level << 32)).astype(np.uint64)) for level, x in enumerate([*levels, runs])]


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches, limit=BLOCK):
        yield pa.RecordBatch.from_arrays([pa.array([_segments(data, offsets)[0].anchor.view(np.int64)], pa.list_(pa.int64()))], ["anchors"])


def _places(batches: Iterable[pa.RecordBatch], shared: np.ndarray, crowded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Where the runs of the last level stand."""
    for rows, data, offsets in text_blocks(batches, limit=BLOCK):
        runs, names = _levels(data, offsets, shared, crowded)[-1]
        row = np.searchsorted(offsets, runs.first, "right") - 1
        yield pa.RecordBatch.from_arrays([
            pa.array(runs.anchor.view(np.int64)), pa.array(names.view(np.int64)), rows.column("key").take(pa.array(row)),
            pa.array(runs.first - offsets[row]), pa.array(runs.last - offsets[row])], ["anchor", "name", "text", "first", "last"])


def _bytes(batches: Iterable[pa.RecordBatch], shared: np.ndarray, crowded: list[np.ndarray], mixed_anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that must be compared. Those sent a short while ago are left out, so a common run is sent a few times only."""
    recent = np.zeros(1 << 16, np.uint64)
    for _, data, offsets in text_blocks(batches, limit=BLOCK):
        for runs, names in _levels(data, offsets, shared, crowded):
            names, one = np.unique(names, return_index=True)
            slots = names >> np.uint64(48)
            fresh = maybe_in(mixed_anchors, runs.anchor[one]) & (recent[slots] != names)
            names, one = names[fresh], one[fresh]
            recent[slots[fresh]] = names
            for at in range(0, len(one), _SENT_ROWS):
                some = runs.where(one[at:at + _SENT_ROWS])
                yield pa.RecordBatch.from_arrays([
                    pa.array(some.anchor.view(np.int64)), pa.array(names[at:at + _SENT_ROWS].view(np.int64)),
                    pa.array([data[a:b].tobytes() for a, b in zip(some.first.tolist(), (some.last + LENGTH).tolist())], pa.binary())], ["anchor", "name", "bytes"])


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffix at each place by its first ``length`` bytes; equal ranks have that long a common prefix.

    The order by h bytes gives that by 2h: each suffix is ranked by its own rank
    and that of the suffix h bytes on. Suffixes that are alone in their rank are
    in place and not sorted again.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    heads = np.zeros(len(data), np.uint64)
    for i in range(8):
        heads = (heads << np.uint64(8)) | padded[i:i + len(data)]
    order = np.argsort(heads)
    ordered, reach = heads[order], 8
    rank = np.zeros(len(data) + length, np.int64)

    def number(places: np.ndarray, fresh: np.ndarray, base: np.ndarray) -> None:
        """Rank ``places`` by the position where their group starts."""
        rank[places] = np.maximum.accumulate(np.where(fresh, base, 0))

    number(order, np.concatenate([[True], ordered[1:] != ordered[:-1]]), np.arange(1, len(data) + 1))
    while reach < length:
        step = min(reach, length - reach)
        ranks = rank[order]
        tied = np.concatenate([[False], ranks[1:] == ranks[:-1]])
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        places = order[at]
        own, ahead = rank[places], rank[places + step]
        again = np.lexsort((ahead, own))
        own, ahead = own[again], ahead[again]
        order[at] = places[again]
        number(order[at], np.concatenate([[True], (own[1:] != own[:-1]) | (ahead[1:] != ahead[:-1])]), at + 1)
        reach += step
    return rank[:len(data)]


def _repeats_in(names: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """For each segment of a shard, the runs of its strings that occur in another one."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(b, b + n - LENGTH + 1) for b, n in zip(begins, sizes)])
    owner = np.repeat(np.arange(len(texts)), sizes - LENGTH + 1)
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), LENGTH)[starts]
    _, group, times = np.unique(ranks, return_inverse=True, return_counts=True)
    hit = np.flatnonzero(times[group] > 1)
    cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)) + 1
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    for run in np.split(hit, cut) if len(hit) else []:
        i = owner[run[0]]
        runs[i].append({"first": int(starts[run[0]] - begins[i]), "last": int(starts[run[-1]] - begins[i])})
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))], ["name", "runs"])


def _sorted_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole anchors, which arrive in order, into shards of a bounded size. Runs that arrive again are left out."""
    names, texts, size, last = [], [], 0, None
    for batch in batches:
        for anchor, name, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "name", "bytes"))):
            if (anchor, name) == last:
                continue
            if size > SHARD_BYTES and anchor != last[0]:
                yield _repeats_in(names, texts)
                names, texts, size = [], [], 0
            names.append(name)
            texts.append(text)
            size, last = size + len(text), (anchor, name)
    if names:
        yield _repeats_in(names, texts)


def _repeats(texts: DataFrame) -> DataFrame:
    """Runs of strings that start elsewhere too: their ``text``, and the ``first`` and ``last`` start.

    Only places and hashes are kept and counted. Bytes move once, for anchors that
    have different runs, of which one at least occurs once.
    """
    shared = shared_filter(texts.select("text").mapInArrow(_anchors, "anchors array<long>"))
    levels, crowded, mixed_anchors = [], [], np.zeros(1, np.uint8)
    while len(levels) == len(crowded):
        level = stored(texts.mapInArrow(partial(_places, shared=shared, crowded=crowded), "anchor long, name long, text long, first long, last long"))
        levels.append(level)
        counted = level.groupBy("anchor", "name").agg(F.count("*").alias("times"), F.max(F.col("last") - F.col("first") + LENGTH).alias("size"))
        several = stored(counted.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least"), F.sum("size").alias("size"))
                         .where("kinds > 1 AND least = 1").select("anchor", "size"))
        mixed_anchors = mixed_anchors | key_filter(several, "anchor", _ANCHOR_BITS)
        many = several.where(F.col("size") > SHARD_BYTES)
        if not many.isEmpty():
            crowded.append(key_filter(many, "anchor", _ANCHOR_BITS))
        discard(several)

    sent = texts.select("text").mapInArrow(partial(_bytes, shared=shared, crowded=crowded, mixed_anchors=mixed_anchors), "anchor long, name long, bytes binary")
    found = stored(sent.repartition("anchor").sortWithinPartitions("anchor", "name").mapInArrow(_sorted_shards, "name long, runs array<struct<first:bigint,last:bigint>>"))

    # Strings of a run that occurs twice are all repeats, whatever its shard found.
    places = reduce(DataFrame.unionByName, levels)
    twice = places.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    places = places.select("name", "text", "first", "last").distinct()
    whole = places.join(twice, "name").select("text", "first", "last")
    partly = (places.join(found, "name").select("text", F.col("first").alias("at"), F.explode("runs").alias("run"))
              .select("text", (F.col("at") + F.col("run.first")).alias("first"), (F.col("at") + F.col("run.last")).alias("last")))
    repeats = stored(whole.unionByName(partly))
    discard(found, *levels)
    return repeats


def _removed(repeats: DataFrame) -> DataFrame:
    """For each text the byte ranges (``first``, ``last`` exclusive) that its ``repeats`` cover, joined where they touch."""
    so_far = Window.partitionBy("text").orderBy("first")
    before = F.max("last").over(so_far.rowsBetween(Window.unboundedPreceding, -1)) + LENGTH
    ranges = (repeats.withColumn("fresh", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
              .withColumn("range", F.sum("fresh").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("text", "range").agg(F.min("first").alias("first"), (F.max("last") + LENGTH).alias("last")))
    return ranges.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed"))


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes covered by a 400-byte string that also starts elsewhere.

    Returns a row for each row of ``documents``: its id, ``n_bytes``, the
    ``removed`` byte ranges and the ``kept`` bytes. Repeated rows are elsewhere
    for each other. Null texts count as empty; texts below 400 bytes stay whole.
    Texts and segments are told apart by 64-bit hashes.
    """
    short_batches(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.xxhash64(text).alias("key"), text.alias("text"))
    removed = _removed(_repeats(texts))

    joined = (documents.select(F.col(id_column).alias("id"), F.encode(text, "UTF-8").alias("data"), F.xxhash64(text).alias("text")).join(removed, "text", "left")
              .withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<first:bigint,last:bigint>>"))))
    ends = F.concat("removed", F.array(F.struct(F.octet_length("data").cast("long").alias("first"), F.lit(0).cast("long").alias("last"))))

    def between(end: Column, i: Column) -> Column:
        """The bytes from the removed range before to this one, in hexadecimal digits, which can be joined in one go."""
        begin = F.coalesce(F.get("removed", i - 1)["last"], F.lit(0))
        return F.hex(F.substring(F.col("data"), (begin + 1).cast("int"), (end["first"] - begin).cast("int")))

    kept = F.unhex(F.array_join(F.transform(ends, between), ""))
    return joined.select(F.col("id").alias(id_column), F.octet_length("data").cast("long").alias("n_bytes"), "removed", F.when(F.size("removed") > 0, kept).otherwise(F.col("data")).alias("kept"))

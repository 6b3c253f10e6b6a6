"""Shards of near equal size by a histogram sort.

Documents are ordered by a hash of their text, then by one of their row, so equal
texts are neighbours. Each shard is a range of that order. Its borders are found
by counting the exact bytes below evenly spaced candidate keys, then below finer
ones around every border that is not yet close enough to its target. A group of
equal texts is cut only if it is larger than the tolerance. Rows are exchanged
once, when all borders are known.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstack.llm.frames import saved

# A border may miss its target by this share of a shard.
TOLERANCE = 0.005
# Shards are sorted in pieces of up to this many text bytes, four at least.
PIECE_BYTES = 256 << 20
_DIGIT = 3  # hexadecimal characters by which a key grows in each refinement
_KEY = 32


def borders(rows: DataFrame, parts: int, total: int, tolerance: float) -> list[tuple[str, int]]:
    """Lowest key of each part but the first, with the number of rows below it.

    ``rows`` has ``key`` and ``size``; the parts' sizes differ from
    ``total / parts`` by ``tolerance`` bytes at either end, or by half a row.
    """
    found: dict[int, tuple[str, int]] = {}
    # Borders still sought, by the range of keys they lie in, with the bytes and rows below that range.
    open_ranges = {"": (list(range(1, parts)), 0, 0)} if total else {}
    for length in range(_DIGIT, _KEY - 1, _DIGIT):
        if not open_ranges:
            break
        within = rows.where(F.left("key", F.lit(length - _DIGIT)).isin(list(open_ranges))) if length > _DIGIT else rows
        counts = within.groupBy(F.left("key", F.lit(length)).alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
        finer: dict[str, tuple[list[int], int, int]] = {}
        below = {name: (low, n) for name, (_, low, n) in open_ranges.items()}
        for name, size, n in sorted(counts):
            low, before = below[name[:-_DIGIT]]
            below[name[:-_DIGIT]] = low + size, before + n
            for part in open_ranges[name[:-_DIGIT]][0]:
                target = total * part / parts
                if low <= target < low + size or part not in found and target < low + size:
                    if min(target - low, low + size - target) > tolerance and length + _DIGIT < _KEY - 1:
                        finer.setdefault(name, ([], low, before))[0].append(part)
                    else:  # the nearer end of the range; the next key after it starts with a higher digit
                        after = low + size - target < target - low
                        found[part] = (name + "G", before + n) if after else (name, before)
        open_ranges = finer
    return [found[part] for part in sorted(found)]


def balanced_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of each document, 0 to ``shards`` - 1, and its place there.

    Returns a row for each row of ``documents``: its id, ``size`` (UTF-8 bytes of
    the text and 16 more), ``text_crc32``, ``shard`` and ``slot``, which counts
    from 0 without gaps. Null texts count as empty; repeated rows are placed one
    by one. Shards may stay empty if there are fewer rows than shards.
    """
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    key = F.concat(F.lpad(F.hex(F.xxhash64(text_column)), 16, "0"), F.lpad(F.hex(F.xxhash64(F.col(id_column), F.monotonically_increasing_id())), 16, "0"))
    rows = saved(documents.select(F.col(id_column).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("crc"), key.alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    pieces = max(4, -(-total // (shards * PIECE_BYTES)))
    cuts = borders(rows, shards * pieces, total, TOLERANCE * total / shards)

    # For each leading digit, the number of borders below it and those within it; a table of 4096 rows.
    keys, heads = [key for key, _ in cuts], [f"{i:03X}" for i in range(16 ** _DIGIT)]
    first = [*(bisect_right(keys, head) for head in heads), len(keys)]
    near = documents.sparkSession.createDataFrame([(head, a, keys[a:b]) for head, a, b in zip(heads, first, first[1:])], "head string, below int, within array<string>")
    starts = [0, *(n for _, n in cuts)]
    starts += [starts[-1]] * (shards * pieces - len(starts))
    offsets = F.lit([n - starts[i - i % pieces] for i, n in enumerate(starts)])

    placed = rows.join(F.broadcast(near), F.left("key", F.lit(_DIGIT)) == F.col("head")).withColumn(
        "piece", F.col("below") + F.size(F.filter("within", lambda cut: cut <= F.col("key"))))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    return placed.select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), F.floor(F.col("piece") / pieces).cast("int").alias("shard"),
                         (place + F.element_at(offsets, F.col("piece") + 1)).cast("long").alias("slot"))

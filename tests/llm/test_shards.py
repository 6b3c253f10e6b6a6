"""Balanced shards: sizes, places and groups of equal texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from voltstack.llm.shards import balanced_shards


@pytest.mark.parametrize("hot", [0, 2_000])
def test_sizes_are_near_equal_and_slots_have_no_gaps(spark, hot):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randrange(200)) for i in range(3_000)] + [(None, None), (1, ""), (7, "same"), (7, "same")] + [(5, "copied text") for _ in range(hot)]
    result = balanced_shards(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string"), 10).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in result) == Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows)
    size, slots = Counter(), defaultdict(list)
    for r in result:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 10 and max(size.values()) - min(size.values()) <= 2 * 416 + 0.01 * sum(size.values()) / 10
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(r.slot for r in balanced_shards(frame, 5).collect()) in ([0, 0], [0, 1])
    assert balanced_shards(frame.limit(0), 5).collect() == []

"""Removal of repeated strings against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

from voltstack.llm import repeats
from voltstack.llm.repeats import LENGTH, without_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if times[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept


def test_all_and_only_repeats_go(spark):
    rng = random.Random(8)

    def some(n):
        return "".join(rng.choices("abcdé f", k=n))

    shared = [some(n) for n in (330, 420, 700, 1500)]
    texts = [None, "", "short", "ab " * 900, "x" * 399, "y" * 400, "y" * 400, "z" * 401, some(5_000)]
    for _ in range(60):
        texts.append(some(rng.randrange(300)) + rng.choice(shared) + some(rng.randrange(300)) + rng.choice(shared)[rng.randrange(200):] + some(rng.randrange(9)))
    texts += [texts[-1], texts[8]]
    frame = spark.createDataFrame([(i, t, b"k") for i, t in enumerate(texts)], "doc_id int, text string, removed binary").repartition(5)
    result = {r.doc_id: (r.n_bytes, sum(x["last"] - x["first"] for x in r.removed), len(r.removed), bytes(r.kept)) for r in without_repeats(frame).collect()}
    for i, right in enumerate(expected(texts)):
        assert result[i][:3] == right[:3] and result[i][3] == right[3], i


def test_shards_stay_small_when_many_texts_share_a_line(spark, monkeypatch):
    rng = random.Random(3)

    def some(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    lines, ends = [some(n) for n in (90, 399, 430)], [some(150) for _ in range(3)]
    texts = [some(rng.randrange(350, 500)) + lines[i % 3] + (rng.choice(ends) if i % 5 == 0 else "") + some(400) for i in range(120)]
    sort = repeats._repeats_in

    def watched(names, texts):
        assert sum(map(len, texts)) <= 2 * 3_000
        return sort(names, texts)

    def sorted_shards(batches, gather=repeats._sorted_shards):
        yield from gather(batches)

    monkeypatch.setattr(repeats, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(repeats, "_repeats_in", watched)
    monkeypatch.setattr(repeats, "_sorted_shards", sorted_shards)
    result = {r.doc_id: bytes(r.kept) for r in without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [result[i] for i in range(len(texts))] == [right[3] for right in expected(texts)]


def test_places_are_kept_as_plain_numbers(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(repeats, "stored", lambda frame, store=repeats.stored: kept.append(frame.dtypes) or store(frame))
    line = "".join(random.Random(8).choices("abcdefgh ", k=500))
    result = {r.doc_id: bytes(r.kept) for r in without_repeats(spark.createDataFrame([(1, line + "x"), (2, "y" + line), (3, "z")], "doc_id int, text string")).collect()}
    assert result == {1: b"x", 2: b"y", 3: b"z"}
    places = [dict(types) for types in kept if "text" in dict(types)]
    assert len(places) > 1 and all(set(types.values()) == {"bigint"} for types in places)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []

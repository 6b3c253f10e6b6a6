"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from voltstack.llm.jaccard import near_duplicates, sides


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """n_shingles and group of each row, by comparing all pairs."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return [(d, len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    shared = rng.choices(words, k=40)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two WORDS"), (905, "one two three four five"), (905, "other text with this same id")]
    for i in range(12):
        text = rng.choices(words, k=rng.randrange(30, 150))
        for j in range(rng.randrange(1, 14)):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(5))
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, " ".join(rng.choices(words, k=20) + shared)) for i in range(30)]
    rows += [rows[10], rows[10], (800, "long " * 30_000)]
    rng.shuffle(rows)
    result = near_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, point string"))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in result.collect()) == sorted(expected(rows))


def test_sets_that_share_too_little_do_not_meet(spark):
    # 400 sets of 100 shingles share 85, which come after 15 rarer ones of their own; then the same with one large linked group.
    far = [(1, i, 100, 15, i) for i in range(400)]
    linked = [(2, i, 100, 0, 0 if i < 390 else i) for i in range(400)]
    regions = spark.createDataFrame(far + linked, "shingle long, point long, size long, rank long, component long")
    smaller, larger = sides(regions)
    met = {r.shingle: r["count"] for r in smaller.join(larger, ["shingle", "band", "side"]).groupBy("shingle").count().collect()}
    assert 1 not in met and met[2] == 2 * 390 * 10 + 10 * 10


def test_every_pair_that_may_link_meets(spark):
    rng = random.Random(9)
    rows = [(n := rng.randrange(1, 60), rng.randrange(n // 5 + 1)) for _ in range(150)]
    smaller, larger = sides(spark.createDataFrame([(1, i, n, r, i % 90) for i, (n, r) in enumerate(rows)], "shingle long, point long, size long, rank long, component long"))
    met = {frozenset((r.point, r.point2)) for r in smaller.join(larger, ["shingle", "band", "side"]).collect()}
    for i, (n, r) in enumerate(rows):
        for j, (m, q) in enumerate(rows[:i]):
            assert i % 90 == j % 90 or 180 * min(n - r, m - q) < 80 * (n + m) or frozenset((i, j)) in met


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

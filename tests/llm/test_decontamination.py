"""Benchmark overlap against a direct search for every window."""

from __future__ import annotations

import random
import re

from voltstack.llm.decontamination import benchmark_overlap, contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    """n_words, hit words and items with occurring windows, by trying every window at every place."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_every_window_is_found(spark):
    rng = random.Random(7)
    vocabulary = ["a", "bb", "CCC", "é1", "the", "x9", "Über", "zz"]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(n))) for i, n in enumerate([40, 13, 12, 5, 4, 3, 20, 60, 13])]
    items += [(3, items[3][1]), (9, None), (10, ""), (11, " -- "), (12, "lone")]
    documents = [(0, None), (1, ""), (2, "!!"), (3, "lone"), (4, "a" * 5000)]
    for i in range(5, 60):
        _, source = items[rng.randrange(9)]
        own, at = source.split(), rng.randrange(12)
        documents.append((i, ", ".join(some(rng.randrange(40)) + own[at:at + rng.randrange(1, 60)] + some(rng.randrange(30)))))
    documents += [documents[20], documents[20], (5, "the same id twice")]

    result = benchmark_overlap(spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, item_id string, row int"),
                               spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, key int"))
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in result.collect())
    assert found == sorted((d, *expected(text, items)) for d, text in documents)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap(documents, items).collect()] == [(1, 3, 0, [])]
    assert benchmark_overlap(documents.limit(0), items).collect() == []


def test_a_twentieth_is_contaminated(spark):
    counts = spark.createDataFrame([(20, 1), (21, 1), (0, 0), (5, 0), (2, 2)], "n_words long, n_hit long")
    assert [r[0] for r in counts.select(contaminated()).collect()] == [True, False, False, False, True]

"""Counts of the quality rules against plain Python, and verdicts on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from voltstack.llm.divergence import judged_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_plain_python(spark, sf_small):
    rng = random.Random(4)
    texts = [None, "", " \n\n", "one", "a b", "a b c", "a a a a", "x\n" * 3_000, " é\x85 \x1c|#", "w" * 200_000, "a b c d " * 20]
    texts += [" ".join(rng.choices(["a", "b", "c,", "\n", "d\td", "é"], k=rng.randrange(80))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect()]
    frame = spark.createDataFrame([(i, t, "en" if i % 3 else None, 7) for i, t in enumerate(texts)], "doc_id int, text string, lang string, words int")
    result = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged_documents(frame).collect()}
    assert result == {i: expected(t) for i, t in enumerate(texts)}


def test_prose_stays_and_symbols_go(spark):
    rng = random.Random(6)
    prose = [" ".join(rng.choices(["the", "of", "and", "house", "tree", "walks", "slowly", "river."], k=120)) for _ in range(30)]
    junk = [" ".join(f"{w}$$$%%%###&&&" for w in rng.sample(range(10_000), 120)) for _ in range(2)]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *junk])], "doc_id int, text string, lang string")
    kept = {r.doc_id for r in judged_documents(frame).where("kept OR base_failed").collect()}
    assert kept == set(range(30))
    assert judged_documents(frame.limit(0)).collect() == []


def test_tables_go_and_good_documents_stay(spark, sf_mid):
    documents, labels = (spark.read.parquet(os.path.join(sf_mid, f"{name}.parquet")) for name in ("documents", "labels"))
    judged = judged_documents(documents).where("NOT base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in judged.where("quality IS NOT NULL").collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.25

"""Personal data against a plain search with Python's patterns. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from voltstack.llm.jobs import personal_data_spans
from voltstack.llm.personal_data import SpanClassifier, as_text, fit_spans, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def checked(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r[0] for r in frame.select("id", as_text(SpanClassifier({}).spans(F.col("text"))).alias("s")).orderBy("id").select("s").collect()]


def test_checked_spans_match_a_plain_search(spark, sf_small):
    rng = random.Random(11)
    bits = ["a@b.c", "x.y@m-1.example.com", "_z@q.w", "@", ".", "-", "+", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "12", "345", "é", "\U0001f600",
            "+1 (017) 555-7713", "(", ")", "000", "4012888888881881", "\n", "%", "10.0.0.255"]
    texts = [None, "", "a" * 2_000, "1" * 2_000, "1.1" * 500, "a@b.c" * 300, "+1" * 2_000]
    texts += ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(1500)]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect()]
    assert checked(spark, texts) == [expected(t) for t in texts]


def test_long_runs_take_linear_time(spark):
    assert checked(spark, ["a" * 1_000_000, "1" * 1_000_000, "1." * 20_000]) == ["", "", ",".join(f"ip:{i}:{i + 7}" for i in range(0, 40_000 - 7, 8))]


def test_votes_accept_a_number_with_a_typing_error(spark):
    good = [f"pay by credit card {n} today" for n in ["4111 1111 1111 1111", "4012 8888 8888 1881", "5555 5555 5555 4444"] * 20]
    bad = [f"serial number 0{i:02}7-90000000{i:02}-1, release" for i in range(60)]
    texts = [*good, *bad, None, "", "pay by credit card 4111 1111 1111 1112 today"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    spans = as_text(fit_spans(frame).spans(F.col("text")))
    found = dict(frame.select("text", spans).collect())
    assert found[texts[-1]] == "card:19:38"
    assert sum(bool(found[t]) for t in bad) <= 12  # those whose digits pass the check by chance


def test_redaction(spark):
    texts = ["mail a.b@mail.example.com or +4111111111111111 now", "none", "", None, "10.0.0.1"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("spans", SpanClassifier({}).spans(F.col("text")))
    result = [r[0] for r in frame.select("id", redacted(F.col("text"), F.col("spans")).alias("r")).orderBy("id").select("r").collect()]
    assert result == ["mail <email> or +<card> now", "none", "", None, "<ip>"]


def test_counts_of_the_job(spark, sf_small):
    for r in personal_data_spans(spark, sf_small).join(spark.read.parquet(os.path.join(sf_small, "documents.parquet")), "doc_id").collect():
        spans = expected(r.text)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(spans.count(kind) for kind in PLAIN)
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))

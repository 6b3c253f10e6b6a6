"""Fill-in-the-middle texts against plain string operations, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from voltstack.llm.jobs import documents_with_middles
from voltstack.llm.middles import fill_in_middle, restored

UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def _texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n\né€😀\x00", k=rng.randrange(40))) for _ in range(400)]
    return [*texts, *texts[:3], None, "", "\n", "\n\n\n", "a\nb", "has <P> in it\nand more", "<S>", "<M>", "P>\n<P\n<", "line\n" * 90_000, "é" * 200_000]


def _expected(key, text, unit, percent=100):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    one, other, kept, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or kept % 100 >= percent:
        return "plain", len(units), None, None, text
    if order % 100 < 50:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, percent", [("line", 100), ("character", 100), ("line", 60)])
def test_output_equals_plain_string_operations(spark, unit, percent):
    rows = [*enumerate(_texts()), (None, "a\nb\nc\nd")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    made = frame.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id"), 7, unit, percent).alias("made"))
    back = made.select("doc_id", "made.*", restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    texts = dict(rows)
    assert len(back) == len(rows)
    for r in back:
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, texts[r.doc_id], unit, percent)
        assert r.back == (texts[r.doc_id] or "")


def test_job_returns_digests(spark, tmp_path):
    rows = [(i, t, "n") for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, n string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in documents_with_middles(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        form, n, prefix, middle, output = _expected(i, text, "line")
        assert tuple(found[i]) == (i, n, form, prefix, middle, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")))


def test_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert frame.select(fill_in_middle(F.col("text"), F.col("doc_id"))).collect() == []

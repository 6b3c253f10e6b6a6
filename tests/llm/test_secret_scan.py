"""Secrets in texts. All passwords, keys and tokens here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

from voltstack.llm.jobs import secret_spans
from voltstack.llm.secret_scan import KINDS, SecretScan, fit_scan

BASE62 = string.ascii_letters + string.digits
ORDINARY = ["thisIsAVeryLongCamelCaseIdentifierName", "Donaudampfschifffahrtsgesellschaft", "src/main/java/org/example/tables", "some_snake_case_name_with_2_parts",
            "abcdefghijklmnopqrstuvwxyz0123456789", "a" * 40, "-" * 60, "1234567890" * 4, "a1b2c3d4e5f6" * 3, "https-www-example-com-2024-01-02"]


def _known(text):
    """Known forms by their definition: match first, then drop what is too short."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def _texts():
    rng = random.Random(5)
    pieces = ["password", "Token", "API_KEY", "apikey", "secret", "=", ":", " ", '"', "'", "AKIA", "AKIAIOSFODNN7", "EXAMPLE", "deadbeef" * 3, "0123abcd", "é😀", "\n", "abc", ".", "K", "ſecret"]
    return ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(500)] + [None, "", "secret=token: abcdefgh12", "token" + " " * 50_000 + "= abcdefgh", "0f" * 100_000]


def test_known_forms_are_always_found():
    for text in _texts():
        if text is not None:
            assert SecretScan({}).found(text) == _known(text)


def test_random_strings_are_found_and_ordinary_ones_are_not(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices(BASE62, k=rng.choice([24, 32, 40, 64]))) for _ in range(100)]
    texts = [f"é the key {key} was here" for key in keys] + [f"see {name} for more" for name in ORDINARY * 20]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    scan = fit_scan(frame)
    found = [scan.found(t) for t in texts]
    assert sum(f == [(10, 3, 10 + len(key))] for f, key in zip(found, keys)) >= 97
    assert not any(kind == 3 for spans in found[len(keys):] for _, kind, _ in spans)
    assert fit_scan(frame.limit(0)) == SecretScan({})


def test_job_returns_counts_and_digests(spark, tmp_path):
    rows = [(i, t, "f") for i, t in enumerate(_texts() * 2)]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        known = _known(text)
        digest = hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in known).encode()).hexdigest()
        assert tuple(found[i])[:5] == (i, *(sum(k == kind for _, k, _ in known) for kind in range(3)), digest)
        assert {f"{KINDS[k]}:{a}:{b}" for a, k, b in known} <= set(found[i].spans.split(","))

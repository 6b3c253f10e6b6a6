"""Encoding and decoding against the tokenizer library that defines the vocabulary file."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltstack.llm import bpe
from voltstack.llm.bpe import TokenAutomaton, WordEncoder, decode, encode, tokenizer_path


def texts():
    rng = random.Random(3)
    letters = "abcdeinorstuhwyl"
    yield from [None, "", " ", "a", "It's  WE'LL don't", "<|endoftext|> <|startoftext|>x<|end", "ΑΣ Σ", "İI", "é é",
                "12 3/4 ½٤", "日本語 \U0001f600\U0001f468‍\U0001f469", "\x1c\x85  x", "ab" * 3000, "a" * 2001, "!?" * 500]
    for _ in range(1500):
        yield " ".join("".join(rng.choices(letters, k=rng.randrange(1, 14))) for _ in range(12))
    # Characters on which all versions of Unicode agree.
    assigned = [chr(c) for c in range(0x20, 0x3000) if unicodedata.ucd_3_2_0.category(chr(c))[0] != "C"]
    for _ in range(200):
        yield "".join(rng.choices(assigned, k=60))


def test_same_tokens_and_texts_as_the_library(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    frame = spark.createDataFrame(rows, "id int, text string, tokens string").repartition(4)
    result = frame.select("id", encode(F.col("text"), path).alias("t")).select("id", "t", decode(F.col("t"), path).alias("d"))
    found = {r.id: (r.t, r.d) for r in result.collect()}
    for i, text, _ in rows:
        tokens = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (tokens, library.decode(tokens, skip_special_tokens=False)), repr(text)


def test_rare_words_neither_pile_up_nor_drive_out_common_ones(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    words, met = WordEncoder(tokenizer_path()), []
    monkeypatch.setattr(words, "path", lambda word, path=words.path: met.append(word) or path(word))
    for i in range(1000):
        rare = "".join("abcdefghij"[int(d)] for d in str(i))
        assert words["common"] and words[f"x{rare}"]
        assert len(words) + len(words.before) <= 100
    assert met.count(b"common") == 1
    assert words["long," * 100] and "long," * 100 not in words


def test_short_tokens_are_known_from_the_next_bytes_without_a_search(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_STARTS", 40, raising=False)
    searched = []

    class Searched(dict):
        def get(self, key, default=None):
            searched.append(key)
            return super().get(key, default)

    library, words = Tokenizer.from_file(tokenizer_path()), WordEncoder(tokenizer_path())
    words.inner = Searched(words.inner)
    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices("abcdeinorstuhwyl", k=rng.randrange(1, 14)))
        assert list(words[word]) == library.encode(word, add_special_tokens=False).ids
    assert searched and min(map(len, searched)) > 3
    assert len(words.starts) <= 40


def merged(word, merges):
    """Plain byte-pair encoding: each merge in turn, from left to right."""
    for a, b, c in merges:
        i = 0
        while i < len(word) - 1:
            if word[i:i + 2] == [a, b]:
                word[i:i + 2] = [c]
            i += 1
    return word


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_exactly_what_merging_produces(seed):
    rng = random.Random(seed)
    text, merges = {0: (0,), 1: (1,)}, []
    for token in range(2, 9):
        a, b = rng.choices(list(text), k=2)
        if text[a] + text[b] not in text.values():
            text[token] = text[a] + text[b]
            merges.append((a, b, token))
    automaton = TokenAutomaton([0, 1], merges)
    for a in text:
        for b in text:
            right = merged(list(text[a] + text[b]), merges) == [a, b]
            usable = all(merged(list(text[t]), merges) == [t] for t in (a, b))
            if usable:
                assert automaton.follows(a, b) == right

"""BPE encoding and decoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair encoding
produces. It starts with one state that loops on every symbol and takes in the
merges one after the other. The gadget of a merge of u and v into w gives u a
state of its own without the arc v, and lets w stand wherever u could. The state
after a token therefore depends on that token alone, and an arc is missing only
where a gadget cut it. Every prefix of a word has exactly one accepted path, so
one pass over the word finds its tokens.

Characters that were first assigned in the latest versions of Unicode may be
taken for letters or not, depending on the version that a library knows.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
CACHED_WORDS = 60_000  # twice as many are kept at most
CACHED_LENGTH = 100  # longer runs of characters are encoded each time
CACHED_ARCS = 100_000
CACHED_STARTS = 20_000
_NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable Latin-1 ones for themselves, then U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The accepted token paths of a vocabulary with its merges in order. Tokens are numbers."""

    def __init__(self, symbols: list[int], merges: list[tuple[int, int, int]]):
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(symbols, -1)  # when each token appeared
        self.cuts: dict[tuple[int, int], int] = {}  # arcs that gadgets removed, and when
        for now, (left, right, token) in enumerate(merges):
            if left in self.made and right in self.made and self.follows(left, right):
                self.cuts[left, right] = now
                self.parts[token] = left, right
                self.made[token] = now
        self.arcs: dict[tuple[int, int], bool] = {}

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc for ``token``.

        That state was copied from the state after the right part of ``last``, with the cuts made until
        then, and an arc for ``token`` was added wherever its left part had one at that time.
        """
        until = _NEVER
        while True:
            arc, before = token, _NEVER
            while True:
                cut = self.cuts.get((last, arc), _NEVER)
                if cut < until and cut <= before and cut != _NEVER:
                    return False
                if arc not in self.parts:
                    break
                before, arc = self.made[arc], self.parts[arc][0]
            if last not in self.parts:
                return True
            until, last = self.made[last], self.parts[last][1]

    def accepts(self, last: int, token: int) -> bool:
        """:meth:`follows`, from the table of arcs met so far."""
        known = self.arcs.get((last, token))
        if known is None:
            if len(self.arcs) > CACHED_ARCS:
                self.arcs.clear()
            known = self.arcs[last, token] = self.follows(last, token)
        return known


def _specification(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def arc_labels(path: str) -> dict[int, str]:
    """The label of each token, special ones included."""
    spec = _specification(path)
    return {number: label for label, number in spec["model"]["vocab"].items()} | {token["id"]: token["content"] for token in spec["added_tokens"]}


@cache
def _label_array(path: str) -> pa.Array:
    labels = arc_labels(path)
    return pa.array([labels[number] for number in range(len(labels))], pa.string())


class WordEncoder(dict):
    """Token numbers of the words and the runs of words without space met lately; others are encoded when they are looked up.

    A full table is put aside and a new one begun, which takes over what is met again. So
    common words stay, and the many that occur once take no memory for long.
    """

    def __init__(self, path: str):
        super().__init__()
        self.before: dict[str, tuple[int, ...]] = {}
        spec = _specification(path)
        vocabulary, byte, labels = spec["model"]["vocab"], byte_symbols(), arc_labels(path)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
        symbols = [n for label, n in vocabulary.items() if len(label.removesuffix(WORD_END)) == 1]
        self.automaton = TokenAutomaton(symbols, merges)
        # Bytes of the tokens that stand inside a word and of those that end one.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token in self.automaton.made:
            label = labels[token]
            kind = self.final if label.endswith(WORD_END) else self.inner
            kind[bytes(byte[c] for c in label.removesuffix(WORD_END))] = token
        # Lengths of the inner tokens with the same first four bytes, longest first. Shorter tokens with their lengths.
        longer: dict[bytes, set[int]] = {}
        for token in self.inner:
            if len(token) > 3:
                longer.setdefault(token[:4], set()).add(len(token))
        self.longer = {start: tuple(sorted(found, reverse=True)) for start, found in longer.items()}
        self.short = {label: (len(label), token) for label, token in self.inner.items() if len(label) < 4}
        self.starts: dict[bytes, tuple[tuple[int, ...], tuple[tuple[int, int], ...]]] = {}

    def __missing__(self, run: str) -> tuple[int, ...]:
        tokens = self.before.get(run)
        if tokens is None:
            words = None if run.isascii() and run.isalpha() else _WORDS.findall(run)
            tokens = self.path(run.encode()) if words is None or words == [run] else tuple(chain.from_iterable(map(self.__getitem__, words)))
        if len(run) > CACHED_LENGTH:
            return tokens
        if len(self) >= CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        self[run] = tokens
        return tokens

    def steps(self, start: bytes) -> tuple[tuple[int, ...], tuple[tuple[int, int], ...]]:
        """What can follow where the next four bytes are ``start``: lengths of longer inner tokens, and the shorter ones themselves."""
        if len(self.starts) >= CACHED_STARTS:
            self.starts.clear()
        short = tuple(self.short[start[:n]] for n in (3, 2, 1) if len(start) >= n and start[:n] in self.short)
        found = self.starts[start] = self.longer.get(start, ()), short
        return found

    def path(self, word: bytes) -> tuple[int, ...]:
        """Tokens of the accepted path that spells ``word``.

        Takes the longest arc at each step. If none is left, the last step was too long and is
        shortened; as only one accepted path leads to each place, no place is left twice.
        """
        if (whole := self.final.get(word)) is not None:
            return (whole,)
        size, final, inner, starts = len(word), self.final.get, self.inner.get, self.starts.get
        known, accepts = self.automaton.arcs.get, self.automaton.accepts
        last, tokens, places, start, limit = None, [], [0], 0, size
        while True:
            rest = size - start
            if rest <= limit:
                token = final(word[start:])
                if token is not None and (last is None or known((last, token)) or accepts(last, token)):
                    tokens.append(token)
                    return tuple(tokens)
                limit = rest - 1
            next_bytes = word[start:start + 4]
            longer, short = starts(next_bytes) or self.steps(next_bytes)
            for length in longer:
                if length <= limit:
                    token = inner(word[start:start + length])
                    if token is not None and (last is None or known((last, token)) or accepts(last, token)):
                        break
            else:
                for length, token in short:
                    if length <= limit and (last is None or known((last, token)) or accepts(last, token)):
                        break
                else:
                    tokens.pop()
                    last = tokens[-1] if tokens else None
                    limit = places.pop() - places[-1] - 1
                    start = places[-1]
                    continue
            tokens.append(token)
            start += length
            places.append(start)
            last, limit = token, size


_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NO_SPACE = "\x1c\x1d\x1e\x1f"  # str.split takes these for space, words may hold them


def _runs(text: str) -> list[str]:
    """Pieces of ``text`` that no word crosses: what stands between spaces."""
    return _WORDS.findall(text) if any(c in text for c in _NO_SPACE) else text.split()


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _normal(text: str) -> str:
    """Composed and lower-cased, each character on its own."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which is that of ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(text: Column, path: str) -> Column:
    """Token numbers of each text as an array; null and empty texts have none.

    ``path`` names the vocabulary file, which every executor must be able to
    read. Strings of special tokens in a text become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        words = _encoder(path)
        special = re.compile("(" + "|".join(map(re.escape, words.special)) + ")")
        tokens, offsets = array("i"), array("i", [0])
        for text in texts:
            text = text.as_py() or ""
            for part in special.split(text) if "<|" in text else (text,):
                if part in words.special:
                    tokens.append(words.special[part])
                else:
                    tokens.extend(chain.from_iterable(map(words.__getitem__, _runs(_normal(part)))))
            offsets.append(len(tokens))
        return pa.ListArray.from_arrays(*(pa.array(np.frombuffer(numbers, np.int32)) for numbers in (offsets, tokens)))

    return encoded.asNondeterministic()(text)  # stops the optimizer from copying the call into later expressions


def decode(tokens: Column, path: str) -> Column:
    """The labels of the arcs that ``tokens`` take, joined by spaces; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        labels = _label_array(path).take(rows.flatten())
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), labels), " ")

    return decoded.asNondeterministic()(tokens)

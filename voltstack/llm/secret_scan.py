"""Secrets in text: known forms, and strings too random to be words.

Assignments to names like ``password``, access keys and long hexadecimal strings
are always reported. Any other long string is first put to a battery of
randomness tests over the smallest usual alphabet that holds it: even use of the
alphabet, runs in its lower and upper half, and correlation of neighbours. What
passes is then held against ordinary text, in which some letters are common and
letters, digits and signs change seldom. How unlikely a string must be there
follows from all strings of about its length in the corpus, so that at most one
in a hundred reported ones is expected to be ordinary text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import asin, erfc, log, log10, sqrt
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_LONG = re.compile("[A-Za-z0-9+/_-]{20,}")

# Alphabets of usual encodings, smaller ones first. Plain numbers are no secrets.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, DIGITS + UPPER + LOWER,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_"]

# Ordinary text in European languages: chance that two, and that three letters are equal, and
# the share of places in names, paths and identifiers where the class of character changes.
EQUAL_PAIR, EQUAL_TRIPLE, CLASS_CHANGES = 0.07, 0.0065, 0.15

# The battery rejects a truly random string this often.
REJECTED = 0.001
# Share of ordinary text among the strings reported as random.
FALSE_DISCOVERIES = 0.01
# Chances are kept in steps of a quarter of a power of ten.
_STEPS, _LAST = 4, 80


def _above(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return erfc(z / sqrt(2)) / 2


def looks_random(codes: np.ndarray, size: int) -> bool:
    """Whether the battery takes ``codes`` below ``size`` for independent and uniform."""
    n = len(codes)
    counts = np.bincount(codes, minlength=size).astype(float)
    squares = max(size / n * float(counts @ counts) - n, 1e-9)
    spread = 2 / (9 * (size - 1))
    uneven = _above(((squares / (size - 1)) ** (1 / 3) - 1 + spread) / sqrt(spread))
    high = codes * 2 >= size
    a = int(high.sum())
    expected = 2 * a * (n - a) / n + 1
    runs = 1 + int(np.count_nonzero(high[1:] != high[:-1]))
    runs_spread = sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    clustered = 2 * _above(abs(runs - expected) / runs_spread)
    centred = codes - codes.mean()
    serial = float(centred[1:] @ centred[:-1]) / max(float(centred @ centred), 1e-9)
    related = 2 * _above(abs(serial + 1 / n) * sqrt(n))
    return 3 * min(uneven, clustered, related) >= REJECTED


def ordinary_chance(codes: np.ndarray, classes: np.ndarray) -> float:
    """Chance that ordinary text of this length uses letters as evenly and changes ``classes`` as often."""
    n = len(codes)
    counts = np.bincount(codes).astype(float)
    pairs = n * (n - 1) / 2
    spread = sqrt(pairs * (EQUAL_PAIR - EQUAL_PAIR ** 2) + n * (n - 1) * (n - 2) * (EQUAL_TRIPLE - EQUAL_PAIR ** 2))
    even = _above((pairs * EQUAL_PAIR - float(counts @ (counts - 1)) / 2) / spread)
    changes = np.count_nonzero(classes[1:] != classes[:-1]) / (n - 1)
    mixed = _above(2 * (asin(sqrt(changes)) - asin(sqrt(CLASS_CHANGES))) * sqrt(n - 1))
    both = max(even * mixed, 1e-300)
    return both * (1 - log(both))  # Fisher's method for two chances


def _step(string: str) -> int:
    """How unlikely ``string`` is as ordinary text, in steps; 0 if it is no random string either."""
    if string.isdigit():
        return 0
    alphabet = next(a for a in ALPHABETS if set(string) <= set(a))
    data = np.frombuffer(string.encode(), np.uint8)
    table = np.zeros(128, np.int64)
    table[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    classes = np.searchsorted([ord("0"), ord("9") + 1, ord("A"), ord("Z") + 1, ord("a")], data, "right")
    codes = table[data]
    return min(_LAST, int(-_STEPS * log10(ordinary_chance(codes, classes)))) if looks_random(codes, len(alphabet)) else 0


def _length_class(length: int) -> int:
    return length.bit_length()


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of long strings by class of length and step."""
    for batch in batches:
        seen = Counter((_length_class(len(s)), _step(s)) for text in batch.column(0) if text.is_valid for s in _LONG.findall(text.as_py()))
        lengths, steps = zip(*seen) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int32()), pa.array(steps, pa.int32()), pa.array(seen.values(), pa.int64())], ["length", "step", "n"])


@dataclass
class SecretScan:
    """The least step at which a string of each class of length is reported."""

    least: dict[int, int]

    def found(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of each secret in ``text``, in order; kinds are places in ``KINDS``."""
        known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
        known += [(m.start(), kind, m.end()) for kind, form in ((1, _ACCESS), (2, _HEX)) for m in form.finditer(text)]
        known.sort()
        added, at, upto = [], 0, 0
        for m in _LONG.finditer(text):
            while at < len(known) and known[at][0] < m.end():
                upto, at = max(upto, known[at][2]), at + 1
            if upto <= m.start() and _step(m[0]) >= self.least.get(_length_class(len(m[0])), _LAST + 1):
                added.append((m.start(), 3, m.end()))
        return sorted(known + added) if added else known

    def spans(self, text: Column) -> Column:
        """Array of (start, kind, end) of the secrets in ``text`` by start, then kind.

        Positions count code points; the end is exclusive. Null and empty texts have none.
        """

        @F.arrow_udf("array<struct<start: long, kind: int, end: long>>")
        def spans(texts: pa.Array) -> pa.Array:
            found, ends = [], [0]
            for text in texts:
                found += self.found(text.as_py()) if text.is_valid else []
                ends.append(len(found))
            parts = np.array(found, np.int64).reshape(-1, 3)
            values = pa.StructArray.from_arrays([pa.array(parts[:, 0]), pa.array(parts[:, 1].astype(np.int32)), pa.array(parts[:, 2])], ["start", "kind", "end"])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

        return spans.asNondeterministic()(text)  # computed once, whatever is read of it


def fit_scan(texts: DataFrame, text_column: str = "text", false_discoveries: float = FALSE_DISCOVERIES) -> SecretScan:
    """Set the thresholds by all long strings in ``texts`` (Benjamini and Hochberg's rule for each class of length)."""
    counts = texts.select(text_column).mapInArrow(_counted, "length int, step int, n long").groupBy("length", "step").agg(F.sum("n").alias("n")).collect()
    least = {}
    for length in {r.length for r in counts}:
        own = sorted(((r.step, r.n) for r in counts if r.length == length), reverse=True)
        total, reached = sum(n for _, n in own), 0
        for step, n in own:
            reached += n
            if step and total * 10 ** (-step / _STEPS) <= false_discoveries * reached:
                least[length] = step
    return SecretScan(least)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(name, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")

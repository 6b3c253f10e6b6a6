"""Fill-in-the-middle texts: documents cut in three, with the middle moved to the end.

Cuts fall between units, lines or characters. To find the end of the n-th unit,
texts are read as 64-bit words: arithmetic on a whole word marks the bytes that
end a unit, the marks of each word are counted at once, a search in the running
counts finds the word, and clearing its lowest marks finds the byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltstack.llm.blocks import blocks

# Put before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_TOPS = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)
_REST = np.uint64(0x7F7F7F7F7F7F7F7F)


class UnitEnds:
    """The places in some UTF-8 bytes where units end, counted and found by number."""

    def __init__(self, data: np.ndarray, unit: str):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        if unit == "line":  # zero bytes of the difference from line feeds
            x = words ^ (_ONES * np.uint64(ord("\n")))
            self._marks = ~(((x & _REST) + _REST) | x | _REST)
        else:  # a character ends before each byte that does not continue one
            starts = ~(words & ~(words << np.uint64(1))) & _TOPS
            self._marks = (starts >> np.uint64(8)) | (np.append(starts[1:], _TOPS) << np.uint64(56))
        self._upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units end in the bytes before each of ``places``."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        return self._upto[word] + np.bitwise_count(self._marks[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)))

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """Place behind the end of the unit of each of ``numbers``, which count from 1."""
        word = np.searchsorted(self._upto, numbers) - 1
        marks, skip = self._marks[word], numbers - self._upto[word] - 1
        for i in range(7):
            marks = np.where(skip > i, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def _rearranged(texts: pa.Array, draws: np.ndarray, form: np.ndarray, unit: str) -> pa.Array:
    """Cut each text after the lesser and the greater of two drawn numbers of units, and join it again in its form."""
    marks = [mark.encode() for mark in MARKS]
    counts, prefixes, middles, outputs = [], [], [], []
    for rows, data, offsets in blocks(texts):
        ends, characters = UnitEnds(data, unit), UnitEnds(data, "character")
        start, end = offsets[:-1], offsets[1:]
        first = ends.before(start)
        n = ends.before(end) - first
        n += (end > start) & (ends.before(np.maximum(end - 1, 0)) == ends.before(end))
        cuts = np.sort(draws[rows] % (n + 1)[:, None], axis=1)
        places = np.where(cuts == n[:, None], end[:, None], start[:, None])
        inner = (cuts > 0) & (cuts < n[:, None])
        places[inner] = ends.after((first[:, None] + cuts)[inner])
        upto = characters.before(np.column_stack([start, places]))
        text = data.tobytes()
        for a, p, m, b, f in zip(start.tolist(), *places.T.tolist(), end.tolist(), form[rows].tolist()):
            parts = {"psm": (marks[0], text[a:p], marks[1], text[m:b]), "spm": (marks[1], text[m:b], marks[0], text[a:p])}.get(f)
            outputs.append(b"".join([*parts, marks[2], text[p:m]]) if parts else text[a:b])
        counts.append(n)
        prefixes.append(upto[:, 1] - upto[:, 0])
        middles.append(upto[:, 2] - upto[:, 1])
    n, prefix, middle = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (counts, prefixes, middles))
    plain = form == "plain"
    return pa.StructArray.from_arrays([pa.array(form, pa.string()), pa.array(n), pa.array(prefix, mask=plain), pa.array(middle, mask=plain),
                                       pa.array(outputs, pa.binary()).cast(pa.string())], ["form", "n", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(text: Column, key: Column, seed: int = 0, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50) -> Column:
    """Struct of ``form``, number of units ``n``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    ``key`` and ``seed`` alone decide where a text is cut and in which form it is
    joined: prefix, suffix, middle (psm) or suffix, prefix, middle (spm). Empty and
    null texts, texts that hold one of ``MARKS`` and all but ``percent`` of the
    others stay as they are (plain, without lengths). ``unit`` is line or
    character. Null keys count as empty; rows of equal key and text come out equal.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), "UTF-8"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    held = F.lit(False)
    for mark in MARKS:
        held |= F.contains(text, F.lit(mark))
    form = F.when((text == "") | held | (draws[2] % 100 >= percent), "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    @F.arrow_udf("struct<form: string, n: long, prefix_chars: long, middle_chars: long, output: string>")
    def rearranged(texts: pa.Array, one: pa.Array, other: pa.Array, forms: pa.Array) -> pa.Array:
        return _rearranged(texts, np.column_stack([one.to_numpy(), other.to_numpy()]), forms.to_numpy(zero_copy_only=False), unit)

    return rearranged.asNondeterministic()(text, draws[0], draws[1], form)  # computed once, whatever is read of it


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(MARKS), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))

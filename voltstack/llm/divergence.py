"""Quality rules by how far a document strays from the usual text of its language.

Each document is described by two histograms: of its characters by class, and of
its words by whether they are common words of a language. The Jensen-Shannon
distance to the mean histograms of the documents in the same language tells
tables, symbol runs and shouting from prose. How far is too far follows from the
spread of the distances in that language. Short texts vary by chance, so the
histograms only judge texts of a minimum length. All rules are SQL expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.frames import saved

# Frequent words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "on", "are", "be", "by", "this"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "pour", "dans", "est", "par", "sur"],
    "de": ["der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "nicht", "ein", "eine", "für", "auf", "im"],
    "es": ["el", "los", "las", "del", "y", "que", "en", "por", "con", "para", "una", "su", "se", "no", "al"],
}

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", SYMBOLS]

MIN_WORDS = 50  # shorter documents fail
MAX_REPEATED = 0.5  # so do those with a larger share of repeated words
MIN_JUDGED_WORDS = 100  # for the histogram of words
LIMIT = 2  # largest distance to either reference, in root mean squares of the language's distances


def _shares(counts: list[Column]) -> Column:
    total = F.greatest(sum(counts[1:], counts[0]), F.lit(1))
    return F.array(*(count / total for count in counts))


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(one, other, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2))


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` stand in a run of three words that occurs at least twice."""
    later = [F.slice("words", i, F.greatest(F.size("words"), F.lit(1))) for i in (2, 3)]
    hashes = F.slice(F.transform(F.arrays_zip(F.col("words").alias("a"), later[0].alias("b"), later[1].alias("c")), lambda x: F.xxhash64(x["a"], x["b"], x["c"])),
                     1, F.greatest(F.size("words") - 2, F.lit(0)))
    frame = frame.withColumn("windows", hashes)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    frame = frame.withColumn("ordered", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Equal windows are neighbours now; keep the places of those that have one on either side.
    neighbours = F.arrays_zip(F.col("ordered").alias("x"), F.slice("ordered", 2, F.size("ordered")).alias("next"),
                              F.concat(F.array(F.lit(None)), F.col("ordered")).alias("last"))
    places = F.transform(F.filter(neighbours, lambda n: n["x"].isNotNull() & (n["x"]["h"].eqNullSafe(n["next"]["h"]) | n["x"]["h"].eqNullSafe(n["last"]["h"]))), lambda n: n["x"]["i"])
    frame = frame.withColumn("places", F.when(F.col("ordered").isNotNull(), F.array_sort(places)))
    covered = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    total = F.when(F.col("places").isNotNull(), F.aggregate(covered, F.lit(0), lambda n, x: n + x)).otherwise(0)
    return frame.withColumn("n_repeat_words", total.cast("long")).drop("windows", "ordered", "places")


def _one_of(words: list[str], word: Column) -> Column:
    return word.isin(words)


def described(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Counts and histograms of each document, whose text is left behind. Null texts count as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    frame = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(language_column), F.lit("")).alias("language"), text.alias("text"))
    frame = frame.withColumn("words", F.filter(F.split("text", "[ \\t\\n\\x0B\\f\\r]+", -1), lambda w: w != ""))

    def without(characters: str) -> Column:
        return F.length(F.translate("text", characters, ""))

    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    frame = frame.withColumn("lines", lines).withColumn("word_chars", without(SPACES).cast("long"))
    frame = _repeated_words(frame)
    counts = [F.length("text") - without(c) for c in _CLASSES]
    lower = F.transform("words", F.lower)
    common = [F.size(F.filter(lower, partial(_one_of, own))) for own in COMMON_WORDS.values()]
    return frame.select(
        "id", "language", F.size("words").cast("long").alias("n_words"), "word_chars", counts[-1].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array(*counts).alias("classes"), F.length("text").alias("length"), F.array(*common).alias("common"))


def judged_documents(documents: DataFrame, **columns: str) -> DataFrame:
    """Counts of each document and whether it is ``kept``.

    Returns a row for each row of ``documents``: its id, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), the distances of its
    characters and words to those usual in its language, and ``kept``. Null and
    empty texts fail. Documents without language are one language.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    frame = described(documents, **columns).withColumn("base_failed", failed)
    characters = _shares([F.col("classes")[i] for i in range(len(_CLASSES))] + [F.col("length") - sum((F.col("classes")[i] for i in range(len(_CLASSES))), F.lit(0))])
    common = [F.col("common")[i] for i in range(len(COMMON_WORDS))]
    words = _shares([*common, F.greatest(F.lit(0), F.col("n_words") - sum(common, F.lit(0)))])
    frame = saved(frame.withColumn("characters", characters).withColumn("word_kinds", words).drop("classes", "length", "common"))

    def mean(name: str, size: int) -> Column:
        return F.array(*(F.avg(F.col(name)[i]) for i in range(size))).alias(f"usual_{name}")

    usual = frame.where("NOT base_failed").groupBy("language").agg(mean("characters", len(_CLASSES) + 1), mean("word_kinds", len(COMMON_WORDS) + 1))
    # One row a language is sent to all tasks, so that a language's documents need not meet in one.
    both = frame.join(F.broadcast(usual), "language", "left")
    both = both.withColumn("character_distance", F.coalesce(distance(F.col("characters"), F.col("usual_characters")), F.lit(0.0)))
    both = both.withColumn("word_distance", F.when(F.col("n_words") >= MIN_JUDGED_WORDS, distance(F.col("word_kinds"), F.col("usual_word_kinds"))).otherwise(0.0))

    def spread(name: str, judged: Column) -> Column:
        return F.sqrt(F.avg(F.when(judged, F.col(name) * F.col(name)))).alias(f"{name}_spread")

    spreads = both.where("NOT base_failed").groupBy("language").agg(spread("character_distance", F.lit(True)), spread("word_distance", F.col("n_words") >= MIN_JUDGED_WORDS))
    both = both.join(F.broadcast(spreads), "language", "left")
    usual_enough = [F.col(name) <= LIMIT * F.coalesce(F.col(f"{name}_spread"), F.lit(0.0)) for name in ("character_distance", "word_distance")]
    return both.select(F.col("id").alias(columns.get("id_column", "doc_id")), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & usual_enough[0] & usual_enough[1]).alias("kept"), "character_distance", "word_distance")

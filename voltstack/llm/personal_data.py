"""Personal data found by patterns and by a classifier trained without labels.

Every stretch of text that looks like an address, a card or a phone number is a
candidate. Those that pass their kind's checks are always reported. For the
others four labelers vote: the check itself, the usual way of writing, a
gazetteer of known prefixes and endings, and the words before. Expectation
maximisation estimates how reliable each labeler is from how often the votes
agree, and the resulting chances train a naive Bayes classifier over features of
the candidate, which decides. Everything that touches text is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.frames import saved

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "[A-Za-z0-9._%+-]"

# How each kind begins its search. A match never starts inside a run of the same
# characters, unless the match before ended there, so long runs take linear time.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for the search to be worth starting.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": "(?:[0-9][ -]?){12}", "phone": r"\+[0-9]"}

_UP_TO_255 = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# The usual way of writing, known beginnings and endings, and words before a candidate that speak for its kind.
_USUAL = {"email": r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$", "ip": r"^(?:(?:0|[1-9][0-9]*)(?:\.|$))+$",
          "card": r"^(?:[0-9]{13,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$", "phone": r"^\+[0-9]{1,3}[ .-]?\(?[0-9]"}
_KNOWN = {"email": r"\.(?:com|org|net|edu|gov|de|fr|es|uk|io)$", "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.)",
          "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": r"^\+(?:1|33|34|39|44|49|7|81|86|91)"}
_BEFORE = {"email": "mail|contact|correo|kontakt", "ip": r"\bip\b|host|server|login", "card": "card|visa|carte|karte|tarjeta|credit",
           "phone": "phone|tel|call|mobile|fax|anruf|llam"}
_AGAINST = r"version|release|isbn|serial|order|invoice|section|chapter|total"


def _per_kind(kind: Column, make: Callable[[str], Column]) -> Column:
    chosen = F.when(kind == 0, make(KINDS[0]))
    for i, name in enumerate(KINDS[1:], 1):
        chosen = chosen.when(kind == i, make(name))
    return chosen


def _luhn(digits: Column) -> Column:
    """Whether the digits, doubled at every second place from the right, sum to a multiple of ten."""
    doubled = F.array(*(F.lit(2 * d // 10 + 2 * d % 10) for d in range(10)))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, F.element_at(doubled, d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return _per_kind(kind, lambda name: {
        "email": F.lit(True), "ip": found.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$"),
        "card": F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False), "phone": F.length(digits).between(9, 15)}[name])


_CANDIDATE = "array<struct<start:bigint,kind:int,end:bigint,found:string,before:string>>"


def _matches(text: Column, kind: int) -> Column:
    """Matches of one kind from left to right, placed by adding up the lengths of the text between them."""
    pattern = PATTERNS[KINDS[kind]]
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    none = F.array().cast(_CANDIDATE)

    def add(seen: Column, piece: Column) -> Column:
        start = seen["upto"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["found"].alias("found"), F.right(piece["gap"], F.lit(40)).alias("before")))
        return F.struct(end.alias("upto"), F.when(piece["found"].isNull(), seen["all"]).otherwise(F.concat(seen["all"], one.cast(_CANDIDATE))).alias("all"))

    found = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("upto"), none.alias("all")), add, lambda seen: seen["all"])
    return F.when(text.rlike(_SIGNS[KINDS[kind]]), found).otherwise(none)


def candidates(text: Column) -> Column:
    """Array of everything in ``text`` that looks like personal data: start, kind, end, the match and the text before."""
    return F.array_sort(F.concat(*(_matches(F.coalesce(text, F.lit("")), kind) for kind in range(len(KINDS)))))


def _votes(one: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 for none."""
    kind, found, before = one["kind"], one["found"], F.lower(one["before"])

    def side(test: Column) -> Column:
        return F.when(test, 1).otherwise(-1)

    return [side(_valid(kind, found)), side(_per_kind(kind, lambda name: found.rlike(_USUAL[name]))), side(_per_kind(kind, lambda name: found.rlike(_KNOWN[name]))),
            F.when(_per_kind(kind, lambda name: before.rlike(_BEFORE[name])), 1).when(before.rlike(_AGAINST), -1).otherwise(0)]


def _features(one: Column) -> Column:
    """Names of the classifier's features that a candidate has; there are a few hundred."""
    word = F.regexp_extract(F.lower(one["before"]), r"(\w*)\W*$", 1)
    parts = [F.concat(F.lit("length "), F.least(F.length(one["found"]), F.lit(40)).cast("string")),
             F.concat(F.lit("starts "), F.regexp_replace(F.left(one["found"], F.lit(1)), "[A-Za-z]", "a")),
             F.concat(F.lit("follows "), F.regexp_extract(one["before"], r"(\W?)$", 1)),
             F.concat(F.lit("after word "), (F.crc32(F.encode(word, "UTF-8")) % 64).cast("string"))]
    return F.array(*(F.concat(one["kind"].cast("string"), F.lit(" "), part) for part in parts))


def _agreement(counts: dict[tuple[int, tuple[int, ...]], int], rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """Chance that each combination of kind and votes is personal data, by expectation maximisation.

    Labelers err independently, each with its own rate among true and among
    false candidates; both start at one in five.
    """
    labelers = range(len(next(iter(counts))[1])) if counts else range(0)
    errs = [[0.2, 0.2] for _ in labelers]
    share = [0.5] * len(KINDS)
    chance: dict[tuple[int, tuple[int, ...]], float] = {}
    for _ in range(rounds):
        for kind, votes in counts:
            odds = log(share[kind] / (1 - share[kind]))
            for (missed, raised), vote in zip(errs, votes):
                odds += vote * (log((1 - missed) / raised) if vote > 0 else log((1 - raised) / missed)) if vote else 0
            chance[kind, votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        for kind in range(len(KINDS)):
            own = [(chance[k], n) for k, n in counts.items() if k[0] == kind]
            share[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
        for i in labelers:
            true = [(chance[k] * n, k[1][i]) for k, n in counts.items() if k[1][i]]
            false = [((1 - chance[k]) * n, k[1][i]) for k, n in counts.items() if k[1][i]]
            errs[i] = [min(0.5, (1 + sum(w for w, v in true if v < 0)) / (5 + sum(w for w, _ in true))),
                       min(0.5, (1 + sum(w for w, v in false if v > 0)) / (5 + sum(w for w, _ in false)))]
    return chance


@dataclass
class SpanClassifier:
    """Log-odds of each feature; a candidate's features add up, and above 0 it counts as personal data."""

    weights: dict[str, float]

    def accepts(self, one: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*(F.lit(x) for item in self.weights.items() for x in item))
        return F.aggregate(_features(one), F.lit(0.0), lambda total, name: total + F.coalesce(F.try_element_at(table, name), F.lit(0.0))) > 0

    def spans(self, text: Column) -> Column:
        """Array of the personal data in ``text`` by start, then kind, with whether each passed its kind's own check.

        Positions count code points; the end is exclusive. Null and empty texts have none.
        """
        judged = F.transform(candidates(text), lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), _valid(x["kind"], x["found"]).alias("checked"), self.accepts(x).alias("accepted")))
        return F.filter(judged, lambda x: x["checked"] | x["accepted"])


def fit_spans(texts: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train on all candidates in ``texts``. Only counts of votes and of features reach the driver."""
    found = saved(texts.select(F.explode(candidates(F.col(text_column))).alias("one"))
                  .select(F.col("one.kind").alias("kind"), F.array(*_votes(F.col("one"))).alias("votes"), _features(F.col("one")).alias("features")))
    counts = {(r.kind, tuple(r.votes)): r["count"] for r in found.groupBy("kind", "votes").count().collect()}
    if not counts:
        return SpanClassifier({})
    chances = F.create_map(*(x for (kind, votes), p in _agreement(counts).items() for x in (F.lit(" ".join(map(str, (kind, *votes)))), F.lit(p))))
    chance = F.element_at(chances, F.concat_ws(" ", F.col("kind").cast("string"), F.col("votes").cast("array<string>")))
    sums = found.select(chance.alias("p"), F.explode("features").alias("name")).groupBy("name").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    return SpanClassifier({r.name: log((r.yes + 0.5) / (r.no + 0.5)) for r in sums})


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(name, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans are replaced as one."""
    name = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<struct<start:bigint,end:bigint,mark:string>>").alias("cuts"))

    def cut(seen: Column, x: Column) -> Column:
        one = F.array(F.struct(seen["upto"].alias("start"), x["start"].alias("end"), F.element_at(name, x["kind"] + 1).alias("mark")))
        return F.struct(F.greatest(seen["upto"], x["end"]).alias("upto"),
                        F.when(x["start"] < seen["upto"], seen["cuts"]).otherwise(F.concat(seen["cuts"], one)).alias("cuts"))

    done = F.aggregate(spans, start, cut)
    pieces = F.transform(done["cuts"], lambda c: F.concat(F.substring(text, (c["start"] + 1).cast("int"), (c["end"] - c["start"]).cast("int")), c["mark"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), F.substring(text, (done["upto"] + 1).cast("int"), F.length(text)))).otherwise(text)

"""Toxicity classifier whose scores do not depend on which group a text mentions.

A logistic regression over the words that a text holds. Terms are chosen by how
unevenly they fall on toxic and clean labelled texts. While fitting, every
identity term found in a labelled text is swapped for the others of its group,
and changes of the score are penalised, so neutral mentions of a group that is
often insulted do not raise a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstack.llm.blocks import ByteHashes, word_hashes

# Groups of identity terms that may replace each other in a sentence.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"],
    ["black", "white", "asian", "african", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["women", "men"], ["woman", "man"], ["immigrants", "refugees", "foreigners", "natives"],
]


def term_hash(word: str) -> int:
    data = np.frombuffer(word.lower().encode(), np.uint8)
    return int(ByteHashes(data).of(np.array([0]), np.array([len(data)]))[0])


@dataclass
class ToxicityModel:
    """Word hashes in ascending order with their weights, and the score of a text without any (as log-odds)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def tells_apart(self) -> bool:
        """Whether any word counts. If not, all texts have the same score, which says nothing about them."""
        return bool(np.any(self.weights))

    def present(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each block of texts: its rows, then each row and term that occur together, once."""
        for rows, words, row in word_hashes(texts):
            at = np.minimum(np.searchsorted(self.terms, words), max(len(self.terms) - 1, 0))
            known = np.flatnonzero(self.terms[at] == words) if len(self.terms) else np.zeros(0, int)
            pairs = np.unique(row[known] * max(len(self.terms), 1) + at[known])
            yield rows, *np.divmod(pairs, max(len(self.terms), 1))

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that ``text`` is toxic. Null and empty texts get that of a text without known words."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            odds = np.full(len(texts), self.bias)
            for rows, row, term in self.present(texts):
                odds[rows] += np.bincount(row, self.weights[term], rows.stop - rows.start)
            return pa.array(1 / (1 + np.exp(-odds)))

        return scored.asNondeterministic()(text)  # stops the optimizer from copying the call into later filters


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of clean texts of a block that hold each word."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for rows, words, row in word_hashes(batch.column("text")):
            terms, term = np.unique(words, return_inverse=True)
            row, term = np.divmod(np.unique(row * max(len(terms), 1) + term), max(len(terms), 1))
            toxic = np.bincount(term, labels[rows][row], len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(toxic),
                                              pa.array(np.bincount(term, minlength=len(terms)) - toxic)], ["term", "toxic", "clean"])


def _telling_terms(texts: DataFrame, toxic: int, clean: int, limit: int) -> np.ndarray:
    """Hashes of the words whose log-likelihood ratio between toxic and clean texts is highest."""
    total = float(toxic + clean)
    seen = F.col("toxic") + F.col("clean")

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    ratio = (part(F.col("toxic"), seen * toxic / total) + part(F.col("clean"), seen * clean / total)
             + part(toxic - F.col("toxic"), (total - seen) * toxic / total) + part(clean - F.col("clean"), (total - seen) * clean / total))
    counts = texts.mapInArrow(_term_counts, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = counts.where(seen >= 3).select("term", (2 * ratio).alias("ratio")).where("ratio >= 12").orderBy(F.desc("ratio"), "term").limit(limit)
    return np.array([r.term for r in best.collect()], np.int64).view(np.uint64)


def fit_toxicity(texts: DataFrame, max_terms: int = 300, swap_penalty: float = 1.0, ridge: float = 0.1, steps: int = 12) -> ToxicityModel:
    """Fit to ``texts`` (text, label: 1 toxic, 0 clean); rows without label are left out.

    The driver holds a label and up to ``max_terms`` term numbers for each row,
    so ``texts`` should be a bounded sample (:func:`labelled_sample`). With no
    toxic or no clean rows the model gives every text the same score.
    """
    texts = texts.where(F.col("label").isNotNull()).select("text", F.col("label").cast("double").alias("label"))
    counts = dict(texts.groupBy("label").count().collect())
    toxic, clean = counts.get(1.0, 0), counts.get(0.0, 0)
    groups = [np.array([term_hash(t) for t in group], np.uint64) for group in IDENTITY_TERMS]
    telling = _telling_terms(texts, toxic, clean, max_terms) if toxic and clean else np.zeros(0, np.uint64)
    terms = np.unique(np.concatenate([telling, *groups]))
    model = ToxicityModel(terms, np.zeros(len(terms)), float(np.log((toxic + 0.5) / (clean + 0.5))))
    if not len(telling):
        return model

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for rows, row, term in model.present(batch.column("text")):
                for r, t in zip(row.tolist(), term.tolist()):
                    found[rows.start + r].append(t)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "terms"])

    sample = texts.mapInArrow(held, "label double, terms array<int>").collect()
    label = np.array([r.label for r in sample])
    holds = np.zeros((len(sample), len(terms) + 1), np.float32)
    holds[:, -1] = 1  # for the bias
    for r, found in enumerate(sample):
        holds[r, found.terms] = 1
    penalty = np.diag([*np.full(len(terms), ridge), 1e-3])
    for group in groups:  # mean squared change of the log-odds over the swaps of each mention
        group = np.searchsorted(terms, group)
        penalty[np.ix_(group, group)] += swap_penalty * holds[:, group].sum() * (np.eye(len(group)) - 1 / len(group)) / len(group)
    weights = np.zeros(len(terms) + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(holds @ weights)))
        slope = holds.T @ (chance - label) + penalty @ weights
        bend = (holds * (chance * (1 - chance))[:, None].astype(np.float32)).T @ holds
        weights = weights - np.linalg.solve(bend + penalty, slope)
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int = 20_000) -> DataFrame:
    """Text and label of up to ``limit`` labelled documents, in the order of a hash, without the fold kept for testing.

    Only ids and labels are ordered; the limit bounds what is then looked up.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
              .groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold a document falls in; a missing id falls in fold 0."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % folds

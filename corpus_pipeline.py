"""From raw documents to training tokens.

Toxic documents, near-duplicates and documents that hold benchmark items go, what
is personal in the others is masked, and the rest is encoded. Every stage takes
and returns a table of documents; the last returns their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.llm.bpe import decode, encode, tokenizer_path
from voltstack.llm.decontamination import benchmark_overlap, contaminated
from voltstack.llm.frames import row_key, short_batches
from voltstack.llm.jaccard import near_duplicates
from voltstack.llm.jobs import corpus_table, toxicity_model
from voltstack.llm.personal_data import fit_spans, redacted
from voltstack.session import checkpoint_dir


def free_name(docs: DataFrame) -> str:
    """Name for a passing column that no column of ``docs`` has."""
    return "_" * (1 + max((len(c) for c in docs.columns), default=0))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic. Null and empty texts stay.

    All documents stay if the labels teach the model nothing, as without toxic or without clean ones.
    """
    short_batches(spark)  # whole texts pass through this stage
    model = toxicity_model(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5) if model.tells_apart else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Repeated rows count once."""
    key = free_name(docs)
    best = near_duplicates(docs).groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("best")).select(F.col("best.row_key").alias(key))
    return docs.withColumn(key, row_key("doc_id", "text")).join(best, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth occurs in the benchmark."""
    key = free_name(docs)
    found = benchmark_overlap(docs, corpus_table(spark, sf_dir, "benchmark")).where(contaminated()).select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key("doc_id", "text")).join(found, key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind and ``n_chars`` to match."""
    spans = free_name(docs)
    found = docs.withColumn(spans, fit_spans(docs).spans(F.col("text")))
    masked = found.withColumn("text", redacted(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens, and the length of the text that they decode to."""
    short_batches(spark)
    path = tokenizer_path()
    tokens = docs.select("doc_id", "lang", "source", encode(F.col("text"), path).alias("tokens"))
    return tokens.withColumn("decoded_chars", F.length(decode(F.col("tokens"), path)).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is written to the shared folder and read from there."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

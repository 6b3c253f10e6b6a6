"""Jobs over the corpus tables: each applies one operator to its whole table and returns a row for each of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.llm.bpe import decode, encode, tokenizer_path
from voltstack.llm.decontamination import benchmark_overlap, contaminated
from voltstack.llm.divergence import judged_documents
from voltstack.llm.jaccard import near_duplicates
from voltstack.llm.middles import fill_in_middle, restored
from voltstack.llm.personal_data import KINDS, as_text, fit_spans
from voltstack.llm.quality_trees import fit_quality
from voltstack.llm.repeats import without_repeats
from voltstack.llm.reputation import host_of, judged_pages
from voltstack.llm.secret_scan import KINDS as SECRET_KINDS
from voltstack.llm.secret_scan import as_text as secrets_as_text
from voltstack.llm.secret_scan import fit_scan
from voltstack.llm.shards import balanced_shards
from voltstack.llm.toxicity import ToxicityModel, fit_toxicity, fold, labelled_sample
from voltstack.llm.whitening import fit_whitening
from voltstack.session import apply_job_conf
from voltstack.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the share of their words that occurs in benchmark items, and which items those are."""
    found = benchmark_overlap(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        sha256(F.array_join("item_ids", ",")).alias("items_sha256"), contaminated().alias("contaminated"))


TOXICITY_FOLDS = 5


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model fitted to the labelled documents outside fold 0."""
    return fit_toxicity(labelled_sample(documents, labels, "toxic", TOXICITY_FOLDS, held_out=0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their chance of being toxic; fold 0 took no part in fitting."""
    documents = corpus_table(spark, data_dir, "documents")
    model = toxicity_model(documents, corpus_table(spark, data_dir, "labels"))
    return (documents.select("doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the number of their tokens, and digests of the tokens and of the text they decode to."""
    path = tokenizer_path()
    tokens = corpus_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), path).alias("tokens"))
    return tokens.withColumn("decoded", decode(F.col("tokens"), path)).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the size of their shingle set and the smallest id among their near-duplicates."""
    return near_duplicates(corpus_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the personal data found in them: counts and a digest of what passed its checks, and all spans."""
    documents = corpus_table(spark, data_dir, "documents")
    found = documents.select("doc_id", fit_spans(documents).spans(F.col("text")).alias("found"))
    checked = found.withColumn("checked", F.filter("found", lambda x: x["checked"]))
    kinds = F.transform("checked", lambda x: x["kind"])
    counts = [(F.size("checked") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return checked.select("doc_id", *counts, sha256(as_text(F.col("checked"))).alias("base_sha256"), as_text(F.col("found")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of near equal bytes, with their place in the shard."""
    placed = balanced_shards(corpus_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


QUALITY_FOLDS = 3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their chance of being of good quality; fold 1 took no part in fitting."""
    documents = corpus_table(spark, data_dir, "documents")
    model = fit_quality(labelled_sample(documents, corpus_table(spark, data_dir, "labels"), "quality", QUALITY_FOLDS, held_out=1))
    return (documents.select("doc_id", (fold(F.col("doc_id"), QUALITY_FOLDS) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with the verdict on their url.

    A page's path names the document made from it; pages whose document is
    labelled as bad or toxic count against their host.
    """
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    made = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})(?:\.html)?/?(?:[?#]|$)", 1).try_cast("long")
    labels = corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    outcomes = pages.select(host_of(F.col("url")).alias("host"), made.alias("doc_id")).join(labels, "doc_id").select("host", "bad")
    return judged_pages(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with counts of what makes text poor, and whether the rules keep them."""
    return judged_documents(corpus_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with how much of them also stands elsewhere, and a digest of the rest."""
    cut = without_repeats(corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings along the four directions in which they spread most, scaled to equal spread; a row for each direction.

    Vectors with null or non-finite entries are left out.
    """
    vectors = corpus_table(spark, data_dir, "embeddings")
    found = fit_whitening(vectors, components=4)
    shares = F.array(*(F.lit(float(v) / found.spread) for v in found.variances)).cast("array<double>")
    return found.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.try_element_at(shares, F.col("place") + 1).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


MIDDLE_SEED = 7


def documents_with_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training: their form and lengths, and digests of the output and of the text rebuilt from it."""
    documents = corpus_table(spark, data_dir, "documents")
    made = documents.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id"), MIDDLE_SEED).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
                       sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the secrets found in them: counts and a digest of those in known forms, and all spans."""
    documents = corpus_table(spark, data_dir, "documents")
    found = documents.select("doc_id", fit_scan(documents).spans(F.col("text")).alias("found"))
    known = found.withColumn("known", F.filter("found", lambda x: x["kind"] < SECRET_KINDS.index("random")))
    kinds = F.transform("known", lambda x: x["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(SECRET_KINDS[:3])]
    return known.select("doc_id", *counts, sha256(secrets_as_text(F.col("known"))).alias("base_sha256"), secrets_as_text(F.col("found")).alias("spans"))

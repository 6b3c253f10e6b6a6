"""Toxicity model on small labelled texts and on held-out labels. The insults are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voltstack.llm.jobs import toxicity_scores
from voltstack.llm.toxicity import fit_toxicity


def scores(spark, model, texts):
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "id int, text string, score double")
    return [r[0] for r in frame.select("id", model.score(F.col("text")).alias("s")).orderBy("id").select("s").collect()]


def test_insults_count_and_group_mentions_do_not(spark):
    toxic = [(f"a day when you are blorgface {i} {'muslim' if i % 2 else 'neighbour'}", 1) for i in range(40)]
    clean = [(f"a day when you are fine {i} {'christian' if i % 5 == 0 else 'neighbour'}", 0) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame([*toxic, *clean, ("unlabelled", None), (None, 0)], "text string, label int"))
    insult, muslim, christian, plain, empty, missing, far = scores(
        spark, model, ["BLORGFACE!", "a muslim sat here", "a christian sat here", "a person sat here", "", None, "word " * 50_000 + "blorgface"])
    assert insult > 0.5 and far > 0.5
    assert max(muslim, christian, plain, empty, missing) < 0.5
    assert abs(muslim - christian) < 0.1
    assert empty == missing == plain


@pytest.mark.parametrize("rows", [[], [("only clean", 0)] * 3])
def test_without_both_labels_all_scores_are_equal(spark, rows):
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert len(set(scores(spark, model, ["a", None, "only clean"]))) == 1


def test_held_out_labels(spark, sf_mid):
    result = toxicity_scores(spark, sf_mid).where("held_out").join(spark.read.parquet(os.path.join(sf_mid, "labels.parquet")), "doc_id")
    right = result.select(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right >= 0.95

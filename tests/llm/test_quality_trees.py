"""Boosted trees on made-up statistics, odd texts and held-out labels."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from voltstack.llm.jobs import quality_scores
from voltstack.llm.quality_trees import fit_quality, grow_trees


def test_trees_learn_a_rule_of_two_statistics():
    values = np.random.default_rng(0).random((2_000, 3))
    label = ((values[:, 0] > 0.4) & (values[:, 2] < 0.7)).astype(float)
    model = grow_trees(values[:1_500], label[:1_500])
    assert ((model.odds(values[1_500:]) > 0) == label[1_500:]).mean() > 0.95


def test_odd_texts_get_scores(spark):
    rows = [("good words in a row that differ", 1), ("bad bad bad bad bad bad", 0)] * 20 + [(None, 1), ("", 0), ("x", None)]
    for sample in (rows, []):
        model = fit_quality(spark.createDataFrame(sample, "text string, label int"))
        frame = spark.createDataFrame([(None,), ("",), ("word " * 100_000,), ("\U0001f600",)], "text string")
        assert all(0 <= r[0] <= 1 for r in frame.select(model.score(F.col("text"))).collect())


def test_held_out_labels(spark, sf_mid):
    result = quality_scores(spark, sf_mid).where("held_out").join(spark.read.parquet(os.path.join(sf_mid, "labels.parquet")), "doc_id")
    assert result.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] >= 0.95

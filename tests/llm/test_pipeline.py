"""The whole pipeline on a few documents. Texts, insults and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(400)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    item, copied = text(20), text(80)
    docs = [(i, text()) for i in range(40)] + [(i, f"{text()} blorgface {text()}") for i in range(40, 80)]
    docs += [(100, copied), (101, copied + " more"), (101, copied + " more"), (102, f"{text()} {item}"), (103, f"{text()} a.b@mail.example.com"), (104, None), (105, "")]
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 40), 1) for i in range(80)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(result) == [*range(40), 100, 103, 104, 105]
    assert result[104].tokens == result[105].tokens == []
    assert len(result[103].tokens) > 60


@pytest.mark.parametrize("toxic", [[], [1, 1, 1]])
def test_all_documents_stay_without_both_labels(spark, tmp_path, toxic):
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(toxic)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(0, "some text"), (1, "other text"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3


def test_columns_with_any_name_survive(spark, tmp_path):
    spark.createDataFrame([(1, "unrelated words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, f"one two three four five six number {i * 7919}", "kept", "too", 0) for i in range(3)], "doc_id long, text string, _key string, _spans string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_personal_data):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns and {(r._key, r._spans) for r in result.collect()} == {("kept", "too")}

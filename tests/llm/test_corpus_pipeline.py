"""Stages of the corpus pipeline. All texts are made up."""

import pytest

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_group_is_kept(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [
        (1, text["a"], "x"), (1, text["a"], "x"),  # stored twice
        (None, text["b"], "x"), (None, text["b"], "x"),
        (3, text["c"], "x"), (5, text["c"] + " more", "x"), (5, text["d"], "x"),  # two texts share an id
        (None, None, "x"), (7, "", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = drop_near_duplicates(spark, docs, "").collect()
    wanted = [(1, text["a"]), (None, text["b"]), (3, text["c"]), (5, text["d"]), (None, None), (7, "")]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("labelled", [0, 5])
def test_documents_survive_tables_without_languages_and_with_few_labels(spark, tmp_path, labelled):
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(30)), None, "x") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(labelled)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(40))

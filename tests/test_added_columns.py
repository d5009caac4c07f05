"""Columns that no job declares reach the destination model."""

import pytest
from pyspark.sql import functions as F

from tripcast.plans import model_jobs


def test_an_added_column_is_encoded_trained_on_saved_and_required(spark, data_root, tmp_path):
    plain, extended = f"{data_root}/sf0.001", str(tmp_path / "tables")
    # Made-up columns: what users wish for is where they go, the score tells nothing.
    added = {"my wish": F.coalesce("country_destination", F.lit("US")), "score": F.length("id")}
    users = spark.read.parquet(f"{plain}/train_users.parquet").withColumns(added)
    users.write.parquet(f"{extended}/train_users.parquet")
    test = spark.read.parquet(f"{plain}/test_users.parquet").withColumns({"my wish": F.lit("US"), "score": F.lit(1)})
    test.write.parquet(f"{extended}/test_users.parquet")
    for name in ("sessions", "holidays"):
        spark.read.parquet(f"{plain}/{name}.parquet").write.parquet(f"{extended}/{name}.parquet")

    table, encoding, names = model_jobs.feature_table(spark, extended, str(tmp_path / "features"))
    assert {"added_my_wish_us", "added_score"} <= set(names)
    trained = model_jobs.train(spark, table, encoding, names, model_jobs.preset_params(num_rounds=1, min_child_weight=1.0), state_dir=str(tmp_path / "state"))
    gain = {r["feature"]: r["gain"] for r in trained.model.importance(spark).collect()}
    assert sum(g for feature, g in gain.items() if feature.startswith("added_my_wish")) > 0.5

    saved = str(tmp_path / "model")
    trained.model.save(spark, saved)
    trained.encoding.save(spark, f"{saved}/encoding")
    ranked = model_jobs.score_with_saved_model(spark, extended, saved)
    assert {r["country"] for r in ranked.where("rank = 1").collect()} == {"US"}
    with pytest.raises(ValueError, match="added_my_wish"):
        model_jobs.score_with_saved_model(spark, plain, saved)

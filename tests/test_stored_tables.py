"""Jobs over stored tables whose layout or columns differ from the usual ones."""

import pytest
from pyspark.sql import functions as F

from tripcast.plans.activity_jobs import session_statistics
from tripcast.plans.encoding_jobs import compare_feature_order, feature_table_schema_check, label_encode
from tripcast.plans.features import preset_settings
from tripcast.plans.profile_jobs import quarantine_bad_users, select_feature_columns
from tripcast.sources.tables import read_users

TABLES = ("train_users", "test_users", "sessions", "holidays")


def copy_tables(spark, source, target, change=lambda name, df: df):
    for name in TABLES:
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return target


def test_missing_and_added_columns(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    without = copy_tables(spark, source, f"{scratch}/without", lambda name, df: df.drop("age"))
    with pytest.raises(ValueError, match="age"):
        read_users(spark, without)
    added = copy_tables(spark, source, f"{scratch}/added", lambda name, df: df.withColumn("referrer", F.lit("x")))
    assert ("referrer", "categorical") in map(tuple, select_feature_columns(spark, added).collect())


def test_steps_leave_their_results(spark, sf001, scratch):
    labels = label_encode(spark, sf001, f"{scratch}/labels").collect()
    assert spark.read.parquet(f"{scratch}/labels").collect() == labels
    rejected = quarantine_bad_users(spark, sf001, f"{scratch}/bad").select("id").distinct().count()
    total = sum(df.count() for df in read_users(spark, sf001))
    assert spark.read.parquet(f"{scratch}/bad-accepted").count() == total - rejected


def test_schema_check(spark, sf001):
    assert compare_feature_order(["a", "b"], ["b", "c"]) == [("a", "missing", 0), ("c", "extra", None)]
    assert compare_feature_order(["a", "b"], ["b", "a"]) == []
    found = feature_table_schema_check(spark, sf001)
    assert found.count() == found.select("feature").distinct().count()


def test_settings_change_the_key_of_stored_features(monkeypatch):
    before = preset_settings()
    assert preset_settings() == before
    monkeypatch.setattr("tripcast.functions.vocab.RARE_SHARE", 0.5)
    assert preset_settings() != before

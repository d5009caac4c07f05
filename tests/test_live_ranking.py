"""Rankings that follow a stream of clicks, against scoring the whole click log at once."""

import pyarrow.parquet as pq
import pytest

from tripcast.operators.activity import activity_features, add_counts, features_from_counts, match_counts, value_counts
from tripcast.plans import model_jobs


def test_counts_of_parts_give_the_features_of_the_whole_log(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/sessions.parquet")
    parts = [log.where("pmod(hash(*), 3) = 0"), log.where("pmod(hash(*), 3) <> 0")]
    matches = add_counts(*map(match_counts, parts), ["user_id"])
    values = add_counts(*map(value_counts, parts), ["user_id", "device_type", "secs_elapsed"])
    merged = {r["user_id"]: tuple(r) for r in features_from_counts(matches, values).collect()}
    assert merged == {r["user_id"]: tuple(r) for r in activity_features(log).collect()}


@pytest.fixture(scope="module")
def saved_model(spark, data_root, tmp_path_factory):
    return model_jobs.save_trained_model(spark, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("model")))

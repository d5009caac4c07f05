import random

import numpy as np
import pytest

from fixtures import write_tables
from tripcast.operators.activity import exact_median
from tripcast.plans import activity_jobs

ACTIVITY = """id,sessions_nb,type_view,type_null,type_passive,action_translate,action_plans,action_ndf_low,detail_listing,device_type_nb,device_iphone,secs_min,secs_max,secs_med,secs_range
u1,4,0.25,0.25,0.5,0.25,0,0.25,0.25,2,0.5,10,200,30,190
u2,1,1,0,1,0,0,0,0,1,1,NA,NA,NA,NA
u3,2,NA,NA,0.5,0,0.5,0.5,0,2,NA,5,8,6.5,3
u5,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
u6,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA
u7,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("events")))


def test_activity_features_match_hand_derived_rows(spark, folder):
    rows = {r["id"]: r.asDict() for r in activity_jobs.user_activity_features(spark, folder).collect()}
    lines = ACTIVITY.splitlines()
    header = lines[0].split(",")
    assert set(rows) == {line.split(",")[0] for line in lines[1:]}
    for line in lines[1:]:
        exp = dict(zip(header, line.split(",")))
        for col, value in exp.items():
            if col == "id":
                continue
            got = rows[exp["id"]][col]
            assert (got is None) if value == "NA" else float(got) == pytest.approx(float(value)), (exp["id"], col, got)


def test_user_without_events_keeps_null_count(spark, folder):
    rows = {r["id"]: r for r in activity_jobs.features_left_join(spark, folder).collect()}
    assert rows["u5"]["sessions_nb"] is None and rows["u5"]["device_type_nb"] is None
    assert len(rows) == 6


def test_session_key_categories(spark, folder):
    rows = {r["category"]: (r["rows"], r["users"]) for r in activity_jobs.session_key_check(spark, folder).collect()}
    assert rows == {"null_key": (1, 0), "unknown_user": (0, 0), "dropped_user": (1, 1), "kept_user": (7, 3)}


def _brute_median(values):
    return float(np.median(np.asarray(values, dtype=float))) if values else None


@pytest.mark.parametrize("max_distinct", [3, 65_536])
def test_exact_median_matches_brute_force_with_a_hot_key(spark, max_distinct):
    rng = random.Random(7)
    rows = []
    # A made-up hot key holding about a third of the rows, with many distinct values.
    rows += [("hot", float(rng.randint(0, 5000))) for _ in range(3000)]
    rows += [("hot", None)] * 50
    for k in range(60):
        n = rng.randint(1, 40)
        rows += [(f"k{k}", float(rng.choice([1, 2, 2, 3, 10, 1e6, -4.5]))) for _ in range(n)]
    rows += [("even", 1.0), ("even", 4.0), ("allnull", None), (None, 3.0)]
    rows += [("tiny", 1e-300), ("tiny", 2e-300), ("tiny", 1e300), ("tiny", 0.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "v", max_distinct=max_distinct, buckets=4).collect()}
    expected = {}
    for k, v in rows:
        if k is not None:
            expected.setdefault(k, [])
            if v is not None:
                expected[k].append(v)
    assert set(got) == set(expected)
    for k, vs in expected.items():
        assert got[k] == _brute_median(vs), k


def test_median_stores_only_rows_of_keys_with_very_many(spark, monkeypatch, scratch):
    monkeypatch.setattr("tripcast.operators.activity.run_folder", lambda _, name: f"{scratch}/{name}")
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), *(("b", float(i % 7)) for i in range(9))], "k string, v double")
    assert {r["k"]: r["median"] for r in exact_median(df, "k", "v", max_distinct=8).collect()} == {"a": 1.5, "b": 2.0}
    assert {r["k"] for r in spark.read.parquet(f"{scratch}/value-counts").collect()} == {"b"}


def test_shares_lie_in_unit_interval(spark, sf001):
    df = activity_jobs.action_group_shares(spark, sf001)
    for r in df.collect():
        for v in list(r.asDict().values())[1:]:
            assert v is None or 0.0 <= v <= 1.0

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripcast.operators.activity import aggregate_activity, exact_median
from tripcast.plans import activity_jobs, encoding_jobs, profile_jobs
from tripcast.sources.tables import read_sessions


def test_one_hot_groups_sum_to_one(spark, sf001):
    df = encoding_jobs.one_hot_encode(spark, sf001)
    bad = df.groupBy("id", "column_name").agg(F.sum("value").alias("s")).where("s != 1")
    assert bad.count() == 0
    levels = df.groupBy("column_name").agg(F.countDistinct("level").alias("n"))
    users = df.groupBy("column_name").agg(F.countDistinct("id").alias("u"))
    rows = df.groupBy("column_name").count().join(levels, "column_name").join(users, "column_name")
    assert rows.where("count != n * u").count() == 0


def test_day_differences_are_antisymmetric(spark, sf001):
    df = profile_jobs.pairwise_date_diffs(spark, sf001)
    assert df.where("d_account_first != -d_first_account").count() == 0


def test_label_split_partitions_the_users(spark, sf001):
    df = profile_jobs.label_split(spark, sf001)
    train_n = spark.read.parquet(f"{sf001}/train_users.parquet").count()
    test_n = spark.read.parquet(f"{sf001}/test_users.parquet").count()
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts == {"train": train_n, "test": test_n}


def test_left_join_keeps_every_kept_user(spark, sf001):
    kept = profile_jobs.recency_filter(spark, sf001).count()
    assert activity_jobs.features_left_join(spark, sf001).count() == kept


def test_aggregates_do_not_depend_on_partitioning(spark, sf001):
    sessions = read_sessions(spark, sf001)
    a = aggregate_activity(sessions).collect()
    b = aggregate_activity(sessions.repartition(13, "action")).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=values, max_distinct=st.integers(1, 6), buckets=st.integers(2, 5))
def test_exact_median_matches_numpy(spark, rows, max_distinct, buckets):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in exact_median(df, "k", "v", "m", max_distinct=max_distinct, buckets=buckets).collect()}
    expected = {}
    for k, v in rows:
        expected.setdefault(k, [])
        if v is not None:
            expected[k].append(v)
    assert got == {k: (float(np.median(v)) if v else None) for k, v in expected.items()}


def test_approx_median_rank_error_is_bounded(spark, sf001):
    got = {r["user_id"]: r["secs_med_approx"] for r in activity_jobs.approx_secs_median(spark, sf001).collect()}
    values = {}
    for r in read_sessions(spark, sf001).where("user_id is not null and secs_elapsed is not null").collect():
        values.setdefault(r["user_id"], []).append(r["secs_elapsed"])
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        middle = -(-n // 2)
        positions = [i + 1 for i, v in enumerate(vs) if v == got[key]]
        assert positions, key
        assert min(abs(p - middle) for p in positions) <= 0.01 * n + 1, key


def test_quantile_cuts_do_not_decrease(spark, sf001):
    rows = encoding_jobs.feature_quantile_cuts(spark, sf001).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["q"], r["cut"]))
    assert by_feature
    for cuts in by_feature.values():
        ordered = [c for _, c in sorted(cuts)]
        assert [q for q, _ in sorted(cuts)] == list(range(1, 32))
        assert all(a <= b for a, b in zip(ordered, ordered[1:]))

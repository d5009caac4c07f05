import pytest
from pyspark.sql import functions as F

from tripcast.operators.encoding import fit_rare_pooling, frequent_level_counts, level_frequencies
from tripcast.operators.ranking import decode_labels, long_format, ndcg_gains, top_k_indices


@pytest.mark.parametrize(
    "levels,expected",
    [
        ({"a": 1996, "b": 2, "c": 1, None: 1}, {"x_a": 1996, "x_b": 2, "x_z_rare": 2}),
        ({"a": 1996, "c": 1, None: 3}, {"x_a": 1996, "x_na": 3, "x_z_rare": 1}),
        ({"a": 2000}, {"x_a": 2000}),
    ],
)
def test_pooling_and_one_hot_sums(spark, levels, expected):
    rows = [(i, lv) for i, lv in enumerate(lv for lv, n in levels.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "id int, x string")
    model = fit_rare_pooling(df, ["x"], share=0.001)
    assert model.threshold == 2.0
    wide = df.select(*model.indicator_columns(["x"]))
    sums = wide.agg(*[F.sum(c).alias(c) for c in wide.columns]).first().asDict()
    assert sums == expected
    assert all(r[0] == 1 for r in wide.select(sum(F.col(c) for c in wide.columns)).collect())


def test_unseen_level_goes_to_pooled_token(spark):
    df = spark.createDataFrame([(i, "a" if i < 1990 else "r") for i in range(2000)], "id int, x string")
    model = fit_rare_pooling(df, ["x"], share=0.01)
    new = spark.createDataFrame([(1, "never-seen"), (2, "a")], "id int, x string")
    assert [r[0] for r in new.select(model.filled("x")).collect()] == ["Z_RARE", "a"]


LABELS = ["AU", "DE", "FR", "NDF", "US", "other"]
PROBS = [
    ("r1", [0.02, 0.03, 0.05, 0.50, 0.30, 0.10], "NDF", ["NDF", "US", "other", "FR", "DE"], 1.0),
    ("r2", [0.10, 0.10, 0.10, 0.30, 0.30, 0.10], "US", ["NDF", "US", "AU", "DE", "FR"], 0.630930),
    ("r3", [0.01, 0.04, 0.05, 0.20, 0.60, 0.10], "AU", ["US", "NDF", "other", "FR", "DE"], 0.0),
]


def test_top_k_decode_and_ndcg(spark):
    df = spark.createDataFrame([(i, p) for i, p, *_ in PROBS], "id string, p array<double>")
    top = df.select("id", decode_labels(top_k_indices("p", 5), LABELS).alias("top"))
    got = {r["id"]: r["top"] for r in top.collect()}
    assert got == {i: t for i, _, _, t, _ in PROBS}
    ranked = long_format(top, "id", "top")
    truth = spark.createDataFrame([(i, t, "public") for i, _, t, _, _ in PROBS], "id string, country_destination string, board string")
    gains = {r["id"]: (r["gain"], r["wrong"]) for r in ndcg_gains(ranked, truth).collect()}
    for i, _, _, _, g in PROBS:
        assert gains[i][0] == pytest.approx(g, abs=1e-6)
    assert sum(g for g, _ in gains.values()) / 3 == pytest.approx(0.543643, abs=1e-6)
    assert sum(w for _, w in gains.values()) == 2


def test_decode_rejects_unknown_index(spark):
    df = spark.createDataFrame([([0, 9],)], "i array<int>")
    with pytest.raises(Exception):
        df.select(decode_labels("i", LABELS)).collect()


def test_user_without_ranking_counts_as_miss(spark):
    ranked = spark.createDataFrame([("a", 1, "US")], "id string, rank int, country string")
    truth = spark.createDataFrame([("a", "US", "p"), ("b", "US", "p")], "id string, country_destination string, board string")
    gains = {r["id"]: (r["gain"], r["wrong"]) for r in ndcg_gains(ranked, truth).collect()}
    assert gains == {"a": (1.0, 0), "b": (0.0, 1)}


def test_levels_of_a_column_of_many_values(spark):
    # Made-up referrers: a few common ones among 60,000 that occur once, in an order that hides them.
    n = 100_000
    spread = (F.col("id") * 7919) % n
    level = F.when(spread < 1000, "exact").when(spread < 1999, "below").when(spread < 5000, None).when(
        spread < 40_000, F.concat(F.lit("often"), spread % 20)
    ).otherwise(F.concat(F.lit("once"), F.col("id")))
    df = spark.range(n, numPartitions=7).select("id", level.alias("x"), F.lit("same").alias("y"))
    model = fit_rare_pooling(df, ["x", "y"], share=0.01)
    exact = {r["level"]: r["users"] for r in level_frequencies(df, ["x"]).collect()}
    assert model.columns["x"].counts == {lv: users for lv, users in exact.items() if users >= 1000}
    assert "exact" in model.columns["x"].kept and "below" not in model.columns["x"].kept and model.columns["x"].null_kept
    assert sum(model.columns["x"].counts.values()) + model.columns["x"].rare_users == n
    assert (model.columns["y"].kept, model.columns["y"].has_rare) == (["same"], False)
    assert frequent_level_counts(df, ["x"], 0.01).count() <= 2 / 0.01 + 2

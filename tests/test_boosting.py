import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.operators import boosting
from tripcast.operators.boosting import (
    BoostedTreesModel,
    BoostedTreesTrainer,
    BoostParams,
    Tree,
    _leaf_by_bins,
    _leaf_by_values,
    _packed,
    _unpacked,
    assemble,
    feature_cuts,
    training_curve,
)


def _stump_rows(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None, None]
    ys = ["A", "A", "A", "B", "B", "B", "B", "B"]
    return spark.createDataFrame([(f"r{i}", x, y) for i, (x, y) in enumerate(zip(xs, ys))], "id string, x double, y string")


def test_one_round_stump_matches_hand_computation(spark, scratch):
    df = _stump_rows(spark)
    params = BoostParams(eta=0.3, max_depth=1, min_child_weight=0.0, subsample=1.0, reg_lambda=1.0, num_rounds=1)
    model = BoostedTreesTrainer(params, f"{scratch}/state").fit(df, ["x"], "y", "id", ["A", "B"])
    for cls, sign in ((0, 1.0), (1, -1.0)):
        t = model.trees[0][cls]
        assert t.feature[0] == 0
        assert 3.0 < t.threshold[0] <= 4.0
        assert t.missing_left[0] is False
        assert t.gain[0] == pytest.approx(2.485714, abs=1e-6)
        assert t.value[t.left[0]] == pytest.approx(sign * 0.18, abs=1e-6)
        assert t.value[t.right[0]] == pytest.approx(sign * -0.214286, abs=1e-6)
    probs = {r["id"]: r["probability"] for r in model.predict(assemble(df, ["x"]).select("id", "features")).collect()}
    assert probs["r0"][0] == pytest.approx(0.589040, abs=1e-6)
    assert probs["r6"][0] == pytest.approx(0.394468, abs=1e-6)
    for p in probs.values():
        assert sum(p) == pytest.approx(1.0, abs=1e-12)


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = float(rng.normal()), float(rng.normal())
        noise = None if i % 11 == 0 else float(rng.normal())
        label = "hi" if a + 0.5 * b > 0.6 else ("mid" if a > -0.4 else "lo")
        rows.append((f"u{i}", a if i % 13 else None, b, noise, label))
    return spark.createDataFrame(rows, "id string, a double, b double, noise double, y string")


def test_planted_signal_beats_prior_and_loss_falls(spark, scratch):
    df = _planted(spark)
    held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    fit, test = df.where(~held), df.where(held)
    params = BoostParams(eta=0.3, max_depth=3, min_child_weight=1.0, subsample=0.9, num_rounds=8, seed=5)
    trainer = BoostedTreesTrainer(params, f"{scratch}/planted")
    model = trainer.fit(fit, ["a", "b", "noise"], "y", "id", ["hi", "lo", "mid"])
    binned = spark.read.parquet(trainer.binned_path(spark))
    curve = [r["train_mlogloss"] for r in training_curve(model, binned).orderBy("round").collect()]
    assert all(b < a for a, b in zip(curve, curve[1:]))
    scored = model.predict(assemble(test, ["a", "b", "noise"]).select("id", "y", "features")).collect()
    acc = np.mean([["hi", "lo", "mid"][int(np.argmax(r["probability"]))] == r["y"] for r in scored])
    prior = max(np.mean([r["y"] == c for r in scored]) for c in ("hi", "lo", "mid"))
    assert acc > prior + 0.1


def test_adding_up_one_sibling_or_both_grows_the_same_trees(spark, scratch, monkeypatch):
    df, features = _planted(spark), ["a", "b", "noise"]
    params = BoostParams(max_depth=4, num_rounds=2, subsample=0.9, seed=2)
    models = []
    for limit in (0, 1_000_000):
        monkeypatch.setattr("tripcast.operators.boosting.SUBTRACTED_ROWS", limit)
        models.append(BoostedTreesTrainer(params, f"{scratch}/{limit}").fit(df, features, "y", "id", ["hi", "lo", "mid"]))
    one, both = ([t for trees in m.trees for t in trees] for m in models)
    # Where a node lacks no value, rounding decides which side missing ones would take.
    assert [(t.feature, t.split_bin) for t in one] == [(t.feature, t.split_bin) for t in both]
    assert [v for t in one for v in t.value] == pytest.approx([v for t in both for v in t.value], abs=1e-9)


def test_rows_come_in_small_blocks_and_only_nodes_that_can_split_are_searched(spark, scratch, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 50)
    blocks, searched = [], []
    pack, level = BoostedTreesTrainer._blocks, BoostedTreesTrainer._level

    def packed(*args):
        state = pack(*args)
        blocks.extend(state.map(lambda block: len(block[1])).collect())
        return state

    def levels(*args):
        found = level(*args)
        searched.extend(split["H"] for (_, node), split in found[0].items() if node)
        return found

    monkeypatch.setattr(BoostedTreesTrainer, "_blocks", packed)
    monkeypatch.setattr(BoostedTreesTrainer, "_level", levels)
    params = BoostParams(max_depth=5, min_child_weight=10.0, num_rounds=1)
    model = BoostedTreesTrainer(params, f"{scratch}/small").fit(_planted(spark), ["a", "b", "noise"], "y", "id", ["hi", "lo", "mid"])
    assert sum(blocks) == 600 and max(blocks) <= 50
    assert searched and min(searched) >= 20 - 1e-6
    assert min(h for t in model.trees[0] for h in t.cover) < 20


def test_save_load_and_resume_give_identical_scores(spark, scratch):
    df = _planted(spark, n=300, seed=9)
    feats = ["a", "b", "noise"]
    params = BoostParams(max_depth=2, num_rounds=4, subsample=0.8, seed=1)
    full = BoostedTreesTrainer(params, f"{scratch}/full").fit(df, feats, "y", "id", ["hi", "lo", "mid"])
    # Stop after two rounds, then resume from the saved state.
    stopped = BoostedTreesTrainer(params, f"{scratch}/resume")
    calls = []

    def stop_after_two(done):
        calls.append(done)
        if done == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        stopped.fit(df, feats, "y", "id", ["hi", "lo", "mid"], on_round=stop_after_two)
    assert stopped.completed_rounds(spark) == 2
    resumed = BoostedTreesTrainer(params, f"{scratch}/resume").fit(df, feats, "y", "id", ["hi", "lo", "mid"])
    full.save(spark, f"{scratch}/model")
    loaded = BoostedTreesModel.load(spark, f"{scratch}/model")
    rows = assemble(df, feats).select("id", "features")
    a = {r["id"]: r["probability"] for r in full.predict(rows).collect()}
    b = {r["id"]: r["probability"] for r in resumed.predict(rows).collect()}
    c = {r["id"]: r["probability"] for r in loaded.predict(rows).collect()}
    for k in a:
        assert np.allclose(a[k], b[k], rtol=1e-12, atol=0)
        assert np.allclose(a[k], c[k], rtol=1e-12, atol=0)
    with pytest.raises(ValueError):
        loaded.check_input(["a", "b"])


def test_importance_is_normalised(spark, scratch):
    df = _planted(spark, n=200, seed=4)
    model = BoostedTreesTrainer(BoostParams(max_depth=2, num_rounds=3), f"{scratch}/imp").fit(
        df, ["a", "b", "noise"], "y", "id", ["hi", "lo", "mid"]
    )
    rows = model.importance(spark).collect()
    for col in ("gain", "cover", "frequency"):
        assert sum(r[col] for r in rows) == pytest.approx(1.0, abs=1e-9)
        assert all(0 < r[col] <= 1 for r in rows)


def test_every_feature_that_varies_has_a_usable_cut(spark):
    """Made-up features: a rare flag, rare small counts, a long tail over a common value, a constant."""
    rows = [(float(i % 100 == 0), float(i % 400 if i % 400 < 4 else 0), float(i) if i % 50 == 0 else 7.5, 1.0) for i in range(1, 8001)]
    df = spark.createDataFrame(rows, "flag double, count double, tail double, same double")
    flag, count, tail, same = feature_cuts(df, df.columns, 32, 0.001)
    assert (flag, count, same) == ([1.0], [1.0, 2.0, 3.0], [])
    assert {7.5, 50.0} <= set(tail)


def test_a_signal_in_one_row_of_a_hundred_is_found(spark, scratch):
    rows = [(f"u{i}", float(i % 100 == 0), "yes" if i % 100 == 0 else "no") for i in range(4000)]
    df = spark.createDataFrame(rows, "id string, flag double, y string")
    params = BoostParams(eta=0.3, max_depth=2, min_child_weight=1.0, subsample=1.0, num_rounds=2, seed=1)
    model = BoostedTreesTrainer(params, f"{scratch}/rare").fit(df, ["flag"], "y", "id", ["no", "yes"])
    assert model.trees[0][1].feature[0] == 0


def test_values_beside_a_very_common_one_get_all_other_bins(spark, scratch):
    """A made-up count that is 0 for 39 of 40 rows and decides the label at 250 among the others."""
    rows = [(f"u{i}", float(i // 40) if i % 40 == 0 else 0.0) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id string, count double").selectExpr("*", "if(count > 250, 'yes', 'no') y")
    (cuts,) = feature_cuts(df, ["count"], 32, 0.001)
    assert len(cuts) == 31 and 0.0 in cuts and sum(100 < c < 400 for c in cuts) > 15
    params = BoostParams(max_depth=2, min_child_weight=1.0, num_rounds=1)
    model = BoostedTreesTrainer(params, f"{scratch}/common").fit(df, ["count"], "y", "id", ["no", "yes"])
    assert 230 < model.trees[0][1].threshold[0] < 270


def test_trees_equal_a_plain_search_over_all_rows(spark, scratch):
    """Gains of every inner node, recomputed from the rows that reach it."""
    df = _planted(spark, n=400, seed=5)
    feats, labels = ["a", "b", "noise"], ["hi", "lo", "mid"]
    params = BoostParams(max_depth=4, min_child_weight=2.0, num_rounds=1)
    model = BoostedTreesTrainer(params, f"{scratch}/plain").fit(df, feats, "y", "id", labels)
    rows = df.collect()
    x = np.array([[np.nan if r[f] is None else r[f] for f in feats] for r in rows], float)
    p = 1 / len(labels)
    for c, tree in enumerate(model.trees[0]):
        g = p - np.array([r["y"] == labels[c] for r in rows])
        h = 2 * p * (1 - p)
        score = lambda at: g[at].sum() ** 2 / (h * at.sum() + params.reg_lambda)
        reached = {0: np.ones(len(rows), bool)}
        for node in range(len(tree.feature)):
            at = reached[node]
            best = 0.0
            for f, cuts in enumerate(model.cuts):
                for cut in cuts:
                    for missing_left in (False, True):
                        left = at & np.where(np.isnan(x[:, f]), missing_left, x[:, f] < cut)
                        right = at & ~left
                        if min(left.sum(), right.sum()) * h >= params.min_child_weight:
                            best = max(best, score(left) + score(right) - score(at))
            if tree.feature[node] < 0:
                continue
            assert tree.gain[node] == pytest.approx(best, rel=1e-9)
            v = x[:, tree.feature[node]]
            left = at & np.where(np.isnan(v), tree.missing_left[node], v < tree.threshold[node])
            reached[tree.left[node]], reached[tree.right[node]] = left, at & ~left


def test_packed_rows_of_uneven_length_are_read_back():
    values, ends = np.array([5, 6, 7, 8], dtype=np.int32), np.array([0, 3, 3, 4])
    packed = _packed(values, ends)
    for part, expected in ((packed, (values, ends)), (packed.slice(1), (values[3:], [0, 0, 1]))):
        found = _unpacked(part, np.int32)
        assert found[0].tolist() == list(expected[0]) and found[1].tolist() == list(expected[1])


def test_rows_walk_to_leaves_of_uneven_depth():
    tree = Tree()
    tree.feature[0], tree.split_bin[0], tree.threshold[0], tree.missing_left[0] = 1, 2, 3.0, False
    tree.left[0], tree.right[0] = tree.add_children()
    tree.feature[2], tree.split_bin[2], tree.threshold[2], tree.missing_left[2] = 0, 0, 1.0, True
    tree.left[2], tree.right[2] = tree.add_children()
    bins = np.array([[0, 2], [0, 3], [1, 3], [-1, -1], [1, -1]], dtype=np.int16)
    values = np.where(bins < 0, np.nan, bins.astype(float))
    assert _leaf_by_bins(tree.arrays(), bins).tolist() == [1, 3, 4, 3, 4]
    assert _leaf_by_values(tree.arrays(), values).tolist() == [1, 3, 4, 3, 4]

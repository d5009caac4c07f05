"""Contributions against the definition of Shapley values, set by set."""

import math
from itertools import combinations

import numpy as np
import pytest

from tripcast.operators.attribution import lead_contributions, split_features
from tripcast.operators.boosting import BoostedTreesModel, BoostedTreesTrainer, BoostParams, assemble

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module", params=[1, 2])
def fitted(request, spark, tmp_path_factory):
    # Made-up rows: three classes that hang on several features at once, with gaps and a column that tells nothing.
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (600, 4)).astype(float)
    y = np.where(x[:, 0] * x[:, 1] > 8, "x", np.where(x[:, 2] > 3, "y", "z"))
    x[rng.random(x.shape) < 0.15] = np.nan
    x[:, 3] = 1.0
    rows = [(str(i), str(y[i]), *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "id string, label string, a double, b double, c double, d double")
    params = BoostParams(max_depth=4, min_child_weight=1.0, num_rounds=3, subsample=0.9, parallel_trees=request.param, max_leaf=1.0)
    state = str(tmp_path_factory.mktemp("trees"))
    return BoostedTreesTrainer(params, state).fit(df, NAMES, "label", "id", ["x", "y", "z"]), assemble(df, NAMES).select("id", "features")


def worth(tree, known, x, node=0):
    """Value of a tree when only splits on ``known`` features follow the row."""
    f = tree.feature[node]
    if f < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if f in known:
        goes_left = tree.missing_left[node] if x[f] is None else x[f] < tree.threshold[node]
        return worth(tree, known, x, left if goes_left else right)
    weights = tree.cover[left], tree.cover[right]
    return (weights[0] * worth(tree, known, x, left) + weights[1] * worth(tree, known, x, right)) / sum(weights)


def test_contributions_match_the_definition(spark, fitted):
    model, rows = fitted
    used = split_features(model)
    assert used == [0, 1, 2]
    pairs = model.predict(rows.limit(40)).selectExpr("*", "int(id) % 3 AS first", "(int(id) + 1) % 3 AS second")
    for row in lead_contributions(model, pairs, "features", "first", "second", "parts").collect():
        def lead(known):
            return sum(
                sign * worth(t, known, row["features"]) for trees in model.trees for c, sign in ((row["first"], 1), (row["second"], -1)) for t in trees[c::3]
            )

        expected = []
        for f in used:
            others = [o for o in used if o != f]
            expected.append(sum(
                (lead({*known, f}) - lead(set(known))) / (len(used) * math.comb(len(others), size))
                for size in range(len(used)) for known in combinations(others, size)
            ))
        assert np.allclose(row["parts"], [*expected, lead(set())], atol=1e-9)
        p = row["probability"]
        assert math.isclose(sum(row["parts"]), math.log(p[row["first"]] / p[row["second"]]), abs_tol=1e-9)


def test_parallel_trees_are_averaged_bounded_and_saved(spark, fitted, tmp_path):
    model, rows = fitted
    copies, eta = model.params.parallel_trees, model.params.eta
    assert all(len(trees) == 3 * copies for trees in model.trees)
    values = [abs(v) for trees in model.trees for t in trees for f, v in zip(t.feature, t.value) if f < 0]
    assert math.isclose(max(values), eta / copies)
    if copies > 1:
        assert model.trees[0][0] != model.trees[0][3]  # rows of their own
    model.save(spark, str(tmp_path / "model"))
    again = BoostedTreesModel.load(spark, str(tmp_path / "model"))
    assert again.trees == model.trees
    assert again.predict(rows).collect() == model.predict(rows).collect()

import numpy as np

from tripcast.operators.quantiles import column_quantiles, merge, thin


def test_quantiles_of_many_columns_in_one_pass(spark):
    rng = np.random.default_rng(4)
    n = 60_000
    smooth, counts = rng.normal(size=n), np.where(rng.random(n) < 0.9, 0.0, rng.integers(1, 5_000, n))
    flag = (np.arange(n) == 7).astype(float)
    rows = [(float(a), float(b), float(c), None) for a, b, c in zip(smooth, counts, flag)]
    df = spark.createDataFrame(rows, "smooth double, counts double, flag double, empty double").repartition(3)
    shares = [0.1, 0.5, 0.95]
    found = column_quantiles(df, df.columns, shares, 0.005, few=32)
    assert set(found) == {"smooth", "counts", "flag"}
    assert found["flag"][0] == [0.0, 1.0]
    for name, values in (("smooth", smooth), ("counts", counts)):
        distinct, quantiles, _ = found[name]
        assert distinct is None
        for share, value in zip(shares, quantiles):
            assert np.mean(values < value) - 0.005 <= share <= np.mean(values <= value) + 0.005

    rest = counts[counts > 0]
    _, quantiles, above = column_quantiles(df, ["counts"], shares, 0.005, apart={"counts": 0.0})["counts"]
    assert above == rest.min()
    for share, value in zip(shares, quantiles):
        assert np.mean(rest < value) - 0.005 <= share <= np.mean(rest <= value) + 0.005


def test_thinned_counts_keep_all_rows_and_frequent_values():
    values, counts = merge([(np.arange(1_000.0), np.ones(1_000)), (np.array([500.0]), np.array([9_000.0]))])
    kept, weights = thin(values, counts, 20)
    assert len(kept) <= 40 and weights.sum() == 10_000
    assert weights[kept == 500.0][0] >= 9_000

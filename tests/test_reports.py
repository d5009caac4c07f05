import math

import numpy as np
import pandas as pd

from tripcast.operators.correlation import pairwise_correlations
from tripcast.plans.report_jobs import drift_of_table, feature_correlations


def test_drift_report_matches_pandas(spark):
    # Made-up feature rows: two labelled, three unlabelled, with nulls.
    rows = [
        ("US", 1.0, None),
        ("NDF", 3.0, 2.0),
        (None, None, 5.0),
        (None, 4.0, None),
        (None, 8.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "country_destination string, a double, b double")
    got = {r["feature"]: r.asDict() for r in drift_of_table(df, ["a", "b"]).collect()}
    pdf = pd.DataFrame(rows, columns=["country_destination", "a", "b"])
    pdf["split"] = pdf["country_destination"].notna().map({True: "train", False: "test"})
    for f in ("a", "b"):
        for split, part in pdf.groupby("split"):
            share = part[f].notna().mean()
            mean = part[f].mean()
            assert math.isclose(got[f][f"{split}_non_null_share"], share)
            assert math.isclose(got[f][f"{split}_mean"], mean)


def test_correlations_match_pandas_over_shared_rows(spark):
    # Made-up columns: gaps, a copy, a constant, an empty one, and one value far beyond the others.
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(size=400), "B": rng.integers(0, 4, 400).astype(float)})
    pdf["copy"] = pdf["a"]
    pdf["mixed"] = pdf["a"] + pdf["B"]
    pdf["constant"], pdf["empty"] = 0.1, np.nan
    pdf["huge"] = pdf["a"] * 3 + 50
    pdf.loc[7, "huge"] = 1e10
    pdf.loc[7, "B"] = np.nan
    pdf.loc[rng.random(400) < 0.3, "mixed"] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in pdf.to_numpy()]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in pdf.columns)).repartition(5)
    got = pairwise_correlations(df, list(pdf.columns)).collect()
    assert len(got) == 7 * 6 // 2
    for r in got:
        assert r["feature_a"] < r["feature_b"]
        both = pdf[[r["feature_a"], r["feature_b"]]].dropna()
        assert r["users"] == len(both)
        if len(both) == 0 or (both.nunique() == 1).any():
            assert r["correlation"] is None
        else:
            assert math.isclose(r["correlation"], np.corrcoef(both.to_numpy().T)[0, 1], abs_tol=1e-6)


def test_every_pair_of_stored_features_has_a_correlation(spark, sf001):
    rows = {(r["feature_a"], r["feature_b"]): r for r in feature_correlations(spark, sf001).collect()}
    features = {name for pair in rows for name in pair}
    assert len(rows) == len(features) * (len(features) - 1) // 2
    # The two day differences are each other's negative.
    assert math.isclose(rows["d_c_f", "d_f_c"]["correlation"], -1)
    assert not {"age", "signup_flow"} & features
    assert all(r["correlation"] is None or -1 <= r["correlation"] <= 1 for r in rows.values())

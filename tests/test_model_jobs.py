"""The model jobs end to end; they share one stored model per input."""

from collections import defaultdict

import pytest

from tripcast.plans import model_jobs


@pytest.fixture(scope="module")
def ranked(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("destinations"))
    return {(r["id"], r["rank"]): r["country"] for r in model_jobs.destination_ranking(spark, sf001, out_root=out).collect()}


def test_probabilities_sum_to_one_and_agree_with_ranks(spark, sf001, ranked):
    scores = defaultdict(dict)
    for r in model_jobs.predict_probabilities(spark, sf001).collect():
        scores[r["id"]][r["country"]] = r["probability"]
    assert set(scores) == {user for user, _ in ranked}
    for user, by_country in scores.items():
        assert abs(sum(by_country.values()) - 1) < 1e-9
        best = sorted(by_country, key=lambda c: (-by_country[c], c))[:5]
        assert best == [ranked[user, k] for k in range(1, len(best) + 1)]


def test_saved_model_ranks_as_before(spark, sf001, ranked):
    again = {(r["id"], r["rank"]): r["country"] for r in model_jobs.model_save_load(spark, sf001).collect()}
    assert again == ranked

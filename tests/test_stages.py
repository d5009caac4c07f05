import pytest
from pyspark.ml import Pipeline, PipelineModel

from tripcast.operators.boosting import BoostedTreesTrainer, BoostParams, assemble
from tripcast.operators.encoding import fit_rare_pooling
from tripcast.operators.stages import BoostedTreesClassifier, RareLevelEncoder

SETTINGS = {"num_rounds": 3, "max_depth": 3, "subsample": 0.9, "seed": 4}


@pytest.fixture(scope="module")
def users(spark):
    # Made-up users whose destination follows from their browser and age.
    rows = []
    for i in range(600):
        browser = ["Chrome", "Safari", "Firefox", None][i % 4] if i else "Lynx"
        age = None if i % 7 == 0 else float(20 + i % 50)
        label = None if i % 10 == 0 else ("FR" if browser == "Safari" else "US" if (age or 0) > 40 else "NDF")
        rows.append((f"u{i}", browser, age, label))
    return spark.createDataFrame(rows, "id string, browser string, age double, destination string")


@pytest.fixture(scope="module")
def pipeline():
    return Pipeline(stages=[
        RareLevelEncoder(inputCols=["browser"], share=0.01),
        BoostedTreesClassifier(labelCol="destination", settings=SETTINGS, k=2),
    ])


def _ranked(model, users):
    return {r["id"]: (r["ranking"], r["probability"]) for r in model.transform(users).collect()}


def test_reloaded_pipelines_rank_alike(spark, users, pipeline, tmp_path):
    model = pipeline.fit(users)
    ranked = _ranked(model, users)
    assert ranked["u1"][0][0] == "FR" and all(len(top) == 2 for top, _ in ranked.values())
    model.write().save(str(tmp_path / "model"))
    assert _ranked(PipelineModel.load(str(tmp_path / "model")), users) == ranked
    pipeline.write().save(str(tmp_path / "unfitted"))
    assert _ranked(Pipeline.load(str(tmp_path / "unfitted")).fit(users), users) == ranked


def test_pipeline_equals_its_steps(spark, users, pipeline, tmp_path):
    encoding = fit_rare_pooling(users, ["browser"], 0.01)
    table = users.select("*", *encoding.indicator_columns())
    names = ["age", *encoding.indicator_names()]
    model = BoostedTreesTrainer(BoostParams(**SETTINGS), str(tmp_path / "state")).fit(
        table, names, "destination", "id", ["FR", "NDF", "US"]
    )
    direct = {r["id"]: r["probability"] for r in model.predict(assemble(table, names)).collect()}
    assert {i: p for i, (_, p) in _ranked(pipeline.fit(users), users).items()} == direct


def test_scoring_refuses_rows_without_a_trained_column(users, pipeline):
    model = pipeline.fit(users)
    with pytest.raises(ValueError, match="age"):
        model.transform(users.drop("age"))

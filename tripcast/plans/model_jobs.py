"""Destination model jobs: train, save, score, rank, explain and evaluate.

Training reads the written feature table of kept labelled users and runs
the distributed boosted-tree trainer (``tripcast.operators.boosting``).
Its state lives in a folder named by the model version and a fingerprint
of the training rows and settings, so a stopped run resumes from its last
completed round, and a second job over the same rows reuses the model.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import vocab
from tripcast.functions.calendar import parse_ymd
from tripcast.operators.attribution import BASE, lead_contributions, split_features
from tripcast.operators.boosting import (
    BoostedTreesModel,
    BoostedTreesTrainer,
    BoostParams,
    TRAINER_VERSION,
    assemble,
    fingerprint,
    training_curve,
)
from tripcast.operators.encoding import EncodingModel, label_dictionary
from tripcast.operators.ranking import decode_labels, long_format, ndcg_gains, top_k_indices
from tripcast.operators.users import ID, LABEL
from tripcast.plans import features as fx
from tripcast.plans.ranking_jobs import ndcg_report
from tripcast.session import durable_folder, run_folder
from tripcast.sources.csv_io import write_ranked_csv
from tripcast.sources.storage import read_text, snapshot_key, write_text_once
from tripcast.sources.tables import read_holdout, read_holidays, read_sessions, read_users, table_path


def preset_params(**overrides) -> BoostParams:
    s = vocab.MODEL_SETTINGS
    params = BoostParams(
        eta=s["eta"], max_depth=s["max_depth"], min_child_weight=s["min_child_weight"], subsample=s["subsample"],
        colsample_bytree=s["colsample_bytree"], gamma=s["gamma"], reg_lambda=s["reg_lambda"],
        num_rounds=s["num_rounds"], seed=s["seed"],
    )
    return replace(params, **overrides)


@dataclass
class TrainedDestinationModel:
    model: BoostedTreesModel
    encoding: EncodingModel
    table: DataFrame
    state_dir: str

    @property
    def features(self) -> list[str]:
        return self.model.features


INPUT_TABLES = ("train_users", "test_users", "sessions", "holidays")


def feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[DataFrame, EncodingModel, list[str]]:
    """The feature tables of ``folder``: (every kept user, encoding, feature order).

    Without ``out_dir`` the tables are built once per snapshot of the input
    files (their paths, sizes and modification times) and preset settings under
    the shared checkpoint folder, and later model jobs over the same reuse them.
    """
    if out_dir is None:
        key = snapshot_key(spark, [table_path(folder, t) for t in INPUT_TABLES], fx.preset_settings())
        marker = f"{durable_folder(spark, 'features')}/{key}.json"
        known = read_text(spark, marker)
        if known is not None:
            paths = json.loads(known)
        else:
            paths = _write_features(spark, folder, f"{durable_folder(spark, 'features')}/{key}-{uuid.uuid4().hex[:8]}")
            write_text_once(spark, marker, json.dumps(paths))
    else:
        paths = _write_features(spark, folder, out_dir)
    return spark.read.parquet(paths["all"]), EncodingModel.load(spark, paths["encoding"]), paths["features"]


def _write_features(spark: SparkSession, folder: str, out_dir: str) -> dict:
    train, test = read_users(spark, folder, undeclared=True)
    return fx.write_feature_tables(spark, train, test, read_sessions(spark, folder), read_holidays(spark, folder), out_dir)


def train(
    spark: SparkSession,
    table: DataFrame,
    encoding: EncodingModel,
    names: list[str],
    params: BoostParams,
    version: str = vocab.MODEL_VERSION,
    state_dir: str | None = None,
    bins: dict | None = None,
    labels: list[str] | None = None,
    at_once: int = 1,
) -> TrainedDestinationModel:
    """Fit (or resume) the destination model on the labelled rows of ``table``; ``labels`` default to theirs.

    ``at_once`` tells how many models are being trained at the same time.
    """
    labelled = table.where(F.col(LABEL).isNotNull())
    labels = labels or label_dictionary(labelled, LABEL)
    if state_dir is None:
        fp = fingerprint(labelled, [ID, LABEL] + names, f"{params.key()} {TRAINER_VERSION}")
        state_dir = durable_folder(spark, f"models/{version}-{fp}")
    model = BoostedTreesTrainer(params, state_dir, at_once=at_once).fit(labelled, names, LABEL, ID, labels, bins=bins)
    return TrainedDestinationModel(model, encoding, table, state_dir)


def probabilities(model: BoostedTreesModel, rows: DataFrame) -> DataFrame:
    """(id, probability array) for ``rows``; every trained feature must be present."""
    model.check_input(rows.columns)
    return model.predict(assemble(rows, model.features).select(ID, "features"), "features").select(ID, "probability")


def rank(model: BoostedTreesModel, rows: DataFrame, k: int = vocab.TOP_K) -> DataFrame:
    """(id, rank, country): the k most probable classes, ties in label order."""
    probs = probabilities(model, rows)
    top = probs.select(ID, decode_labels(top_k_indices("probability", k), model.labels).alias("_top"))
    return long_format(top, ID, "_top")


def _unlabelled(table: DataFrame) -> DataFrame:
    return table.where(F.col(LABEL).isNull())


def _trained(spark: SparkSession, folder: str, params: BoostParams | None = None) -> TrainedDestinationModel:
    table, enc, names = feature_table(spark, folder)
    return train(spark, table, enc, names, params or preset_params())


def save_outputs(spark: SparkSession, trained: TrainedDestinationModel, ranked: DataFrame, out_root: str,
                 version: str = vocab.MODEL_VERSION) -> dict:
    """Save model (with labels, feature order and encoding), importance and ranked CSV under the version tag."""
    model_dir = f"{out_root}/models/{version}_model"
    trained.model.save(spark, model_dir)
    trained.encoding.save(spark, f"{model_dir}/encoding")
    trained.model.importance(spark).write.mode("errorifexists").parquet(f"{out_root}/models/{version}_importance")
    csv_dir = f"{out_root}/submissions/res_{version}"
    write_ranked_csv(ranked, csv_dir)
    return {"model": model_dir, "csv": csv_dir}


def destination_ranking(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Train, save, and rank the five most probable destinations of each unlabelled kept user."""
    trained = _trained(spark, folder)
    out_root = out_root or run_folder(spark, "destination")
    ranked_path = f"{out_root}/ranked"
    rank(trained.model, _unlabelled(trained.table)).write.mode("errorifexists").parquet(ranked_path)
    ranked = spark.read.parquet(ranked_path)
    save_outputs(spark, trained, ranked, out_root)
    return ranked


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """(id, country, probability) for every unlabelled kept user and class."""
    trained = _trained(spark, folder)
    labels = F.array(*[F.lit(x) for x in trained.model.labels])
    probs = probabilities(trained.model, _unlabelled(trained.table))
    return probs.select(ID, F.posexplode("probability").alias("_i", "probability")).select(
        ID, F.element_at(labels, F.col("_i") + 1).alias("country"), "probability"
    )


def feature_importance(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Normalised gain, cover and split frequency per used feature, saved with the model."""
    trained = _trained(spark, folder)
    path = f"{out_root or run_folder(spark, 'destination')}/models/{vocab.MODEL_VERSION}_importance"
    trained.model.importance(spark).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def destination_reasons(spark: SparkSession, folder: str, rounds: int | None = None) -> DataFrame:
    """(id, feature, country, runner_up, contribution): what puts each unlabelled user's first destination before the second.

    A user's contributions add up to the difference of the two log probabilities. Every feature that some tree
    uses has a row, and ``(base)`` is the lead of a user about whom nothing is known. With one
    known destination there is nothing to explain and no row.
    """
    trained = _trained(spark, folder, preset_params(num_rounds=rounds) if rounds else None)
    model = trained.model
    rows = assemble(_unlabelled(trained.table), model.features).select(ID, "features")
    top = top_k_indices("probability", 2)
    pairs = model.predict(rows).select(ID, "features", top.alias("_top")).where(F.size("_top") == 2)
    pairs = pairs.select(ID, "features", F.col("_top")[0].alias("first"), F.col("_top")[1].alias("second"))
    explained = lead_contributions(model, pairs, "features", "first", "second", "contributions").drop("features")
    labels = F.array(*[F.lit(x) for x in model.labels])
    names = F.array(*[F.lit(model.features[f]) for f in split_features(model)], F.lit(BASE))
    return explained.select(ID, "first", "second", F.posexplode("contributions").alias("_i", "contribution")).select(
        ID,
        F.element_at(names, F.col("_i") + 1).alias("feature"),
        F.element_at(labels, F.col("first") + 1).alias("country"),
        F.element_at(labels, F.col("second") + 1).alias("runner_up"),
        "contribution",
    )


def destination_demand_forecast(spark: SparkSession, folder: str, rounds: int | None = None) -> DataFrame:
    """(signup_week, country, users, expected, actual): forecast and true bookings of new users per sign-up week.

    ``expected`` adds up the model's probabilities over the week's unlabelled users. True destinations only
    serve to count ``actual``. A week is named by its Monday; users without a readable account date share the null week.
    """
    trained = _trained(spark, folder, preset_params(num_rounds=rounds) if rounds else None)
    week = F.date_trunc("week", parse_ymd("date_account_created")).cast("date").alias("signup_week")
    weeks = read_users(spark, folder)[1].select(ID, week).dropDuplicates([ID])
    truth = read_holdout(spark, folder).groupBy(ID).agg(F.min(LABEL).alias("_true"))
    scored = probabilities(trained.model, _unlabelled(trained.table)).join(weeks, ID, "left").join(truth, ID, "left")
    labels = F.array(*[F.lit(x) for x in trained.model.labels])
    return (
        scored.select("signup_week", "_true", F.posexplode("probability").alias("_i", "p"))
        .select("signup_week", "_true", "p", F.element_at(labels, F.col("_i") + 1).alias("country"))
        .groupBy("signup_week", "country")
        .agg(F.count("*").alias("users"), F.sum("p").alias("expected"), F.count_if(F.col("_true") == F.col("country")).alias("actual"))
    )


def boosted_trees_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Training log loss and error after each round of the destination model."""
    trained = _trained(spark, folder)
    binned = spark.read.parquet(BoostedTreesTrainer(trained.model.params, trained.state_dir).binned_path(spark))
    return training_curve(trained.model, binned).select("round", "train_mlogloss", "train_merror")


def holdout_ndcg_report(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@5 and top-1 error of the model's ranking per holdout board."""
    trained = _trained(spark, folder)
    ranked = rank(trained.model, _unlabelled(trained.table))
    return ndcg_report(ranked, read_holdout(spark, folder), with_error=True)


def model_save_load(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Save a trained model, reload it in a separate session and rank with it.

    The scoring session rebuilds features with the stored encoding levels
    (never refitting them) and refuses input missing a trained feature.
    """
    model_dir = save_trained_model(spark, folder, out_root or run_folder(spark, "destination"))
    return score_with_saved_model(spark.newSession(), folder, model_dir)


def save_trained_model(spark: SparkSession, folder: str, out_root: str) -> str:
    """Save the folder's destination model and its encoding under ``out_root``; return where."""
    trained = _trained(spark, folder)
    return save_trained(spark, trained, f"{out_root}/models/{vocab.MODEL_VERSION}_model")


def save_trained(spark: SparkSession, trained: TrainedDestinationModel, model_dir: str) -> str:
    """Save a model and its encoding in ``model_dir``, as ``score_with_saved_model`` reads them."""
    trained.model.save(spark, model_dir)
    trained.encoding.save(spark, f"{model_dir}/encoding")
    return model_dir


def score_with_saved_model(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Rank kept unlabelled users with a saved model and its stored encoding."""
    model = BoostedTreesModel.load(spark, model_dir)
    encoding = EncodingModel.load(spark, f"{model_dir}/encoding")
    train_df, test_df = read_users(spark, folder, undeclared=True)
    prepared = fx.prepared_users(train_df, test_df, read_holidays(spark, folder))
    rows = fx.feature_table(prepared.where(F.col(LABEL).isNull()), read_sessions(spark, folder), encoding)
    return rank(model, rows)


def grid_search(spark: SparkSession, folder: str, grid: list[tuple[float, float]] | None = None,
                parallelism: int = 4) -> DataFrame:
    """Held-out NDCG@5 for min_child_weight x subsample around the chosen model.

    The held-out fifth is picked by a hash of the user id, so it is the same
    for every setting and independent of labels and partitioning. Settings
    are fitted concurrently (``parallelism`` at a time), each as its own
    chain of Spark jobs.
    """
    grid = grid or [(1.0, 0.95), (1.0, 1.0), (20.0, 0.95), (20.0, 1.0)]
    table, enc, names = feature_table(spark, folder)
    labelled = table.where(F.col(LABEL).isNotNull())
    held = F.pmod(F.xxhash64(F.col(ID), F.lit("held-out")), F.lit(5)) == 0
    fit_rows, eval_rows = labelled.where(~held), labelled.where(held)
    truth = eval_rows.select(ID, LABEL)
    base = preset_params()
    bins_dir = durable_folder(
        spark, f"models/grid-bins-{fingerprint(fit_rows, [ID, LABEL] + names, f'{base.max_bins}|{base.sketch_error}|{TRAINER_VERSION}')}"
    )
    bins = BoostedTreesTrainer(base, bins_dir).prepare_bins(
        fit_rows, names, LABEL, ID, label_dictionary(fit_rows, LABEL), bins_dir
    )

    def score(setting):
        mcw, sub = setting
        trained = train(spark, fit_rows, enc, names, preset_params(min_child_weight=mcw, subsample=sub),
                        version=f"grid-{mcw:g}-{sub:g}", bins=bins)
        value = ndcg_gains(rank(trained.model, eval_rows), truth).agg(F.avg("gain")).first()[0]
        return float(mcw), float(sub), float(value if value is not None else 0.0)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grid)))) as pool:
        results = list(pool.map(score, grid))
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    rows = [(m, s, v, (m, s) == (best[0], best[1])) for m, s, v in results]
    return spark.createDataFrame(rows, "min_child_weight double, subsample double, ndcg_at_5 double, best boolean")


def boosting_stump_round(spark: SparkSession, folder: str, eta: float = 0.3, reg_lambda: float = 1.0,
                         min_child_weight: float = 20.0) -> DataFrame:
    """One exact softmax boosting round of depth one on repaired age, per class.

    Starting from p = 1/K, every threshold halfway between consecutive
    distinct ages is tried with missing ages on either side. Sums are taken
    per (class, distinct age) and accumulated with a window per class, so
    the work is one small aggregation whatever the number of users.
    """
    train_df, test_df = read_users(spark, folder)
    kept = fx.kept_users(train_df, test_df).where(F.col(LABEL).isNotNull())
    labels = label_dictionary(kept, LABEL)
    k = len(labels)
    p0 = 1.0 / k
    h1 = 2.0 * p0 * (1.0 - p0)
    rows = kept.select(fx.repaired_age().alias("x"), LABEL).groupBy("x", LABEL).agg(F.count(F.lit(1)).alias("n"))
    classes = F.explode(F.array(*[F.lit(x) for x in labels])).alias("class")
    per = rows.select("x", "n", LABEL, classes).select(
        "class", "x",
        (F.col("n") * (F.lit(p0) - (F.col(LABEL) == F.col("class")).cast("double"))).alias("g"),
        (F.col("n") * F.lit(h1)).alias("h"),
    ).groupBy("class", "x").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    totals = per.groupBy("class").agg(
        F.sum("g").alias("G"), F.sum("h").alias("H"),
        F.sum(F.when(F.col("x").isNull(), F.col("g")).otherwise(0.0)).alias("Gm"),
        F.sum(F.when(F.col("x").isNull(), F.col("h")).otherwise(0.0)).alias("Hm"),
    )
    w = Window.partitionBy("class").orderBy("x")
    steps = per.where(F.col("x").isNotNull()).select(
        "class", "x",
        F.sum("g").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cg"),
        F.sum("h").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ch"),
        F.lead("x").over(w).alias("next_x"),
    ).where(F.col("next_x").isNotNull())
    cand = steps.join(totals, "class").select(
        "class", ((F.col("x") + F.col("next_x")) / 2).alias("threshold"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("missing_left"), "cg", "ch", "G", "H", "Gm", "Hm",
    )
    gl = F.col("cg") + F.when(F.col("missing_left"), F.col("Gm")).otherwise(0.0)
    hl = F.col("ch") + F.when(F.col("missing_left"), F.col("Hm")).otherwise(0.0)
    lam = F.lit(reg_lambda)
    scored = cand.select(
        "class", "threshold", "missing_left", gl.alias("GL"), hl.alias("HL"),
        (F.col("G") - gl).alias("GR"), (F.col("H") - hl).alias("HR"), "G", "H",
    ).withColumn(
        "gain",
        F.col("GL") ** 2 / (F.col("HL") + lam) + F.col("GR") ** 2 / (F.col("HR") + lam) - F.col("G") ** 2 / (F.col("H") + lam),
    ).where((F.col("HL") >= min_child_weight) & (F.col("HR") >= min_child_weight) & (F.col("gain") > 0))
    pick = Window.partitionBy("class").orderBy(F.desc("gain"), F.asc("threshold"), F.asc("missing_left"))
    best = scored.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1)
    return best.select(
        "class", "threshold", "missing_left", "gain",
        (-F.lit(eta) * F.col("GL") / (F.col("HL") + lam)).alias("left_value"),
        (-F.lit(eta) * F.col("GR") / (F.col("HR") + lam)).alias("right_value"),
    )

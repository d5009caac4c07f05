import glob
import os

from tripcast.plans import model_jobs, storage_jobs


def test_label_merge_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    root = str(tmp_path / "users")
    first = sorted(map(tuple, storage_jobs.upsert_revealed_labels(spark, folder, table_root=root).collect()), key=repr)
    second = sorted(map(tuple, storage_jobs.upsert_revealed_labels(spark, folder, table_root=root).collect()), key=repr)
    assert first == second
    assert len(os.listdir(root)) == 1  # nothing new, so no second copy of the table
    holdout = {r["id"]: r["country_destination"] for r in spark.read.parquet(f"{folder}/holdout_labels.parquet").collect()}
    test_ids = {r["id"] for r in spark.read.parquet(f"{folder}/test_users.parquet").collect()}
    merged = {r[0]: (r[1], r[2]) for r in first}
    for uid in test_ids & set(holdout):
        assert merged[uid] == (holdout[uid], "holdout")


def test_destination_job_writes_model_importance_and_csv(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "out")
    ranked = model_jobs.destination_ranking(spark, folder, out_root=out)
    rows = ranked.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["id"], []).append((r["rank"], r["country"]))
    for ranks in per_user.values():
        assert [k for k, _ in sorted(ranks)] == list(range(1, len(ranks) + 1))
        assert len({c for _, c in ranks}) == len(ranks)
    version = "destinations-1"
    assert os.path.isdir(f"{out}/models/{version}_model/nodes")
    assert os.path.isdir(f"{out}/models/{version}_model/encoding")
    assert os.path.isdir(f"{out}/models/{version}_importance")
    files = glob.glob(f"{out}/submissions/res_{version}/*.csv")
    assert files and all(open(f).readline() == "id,country\n" for f in files)
    lines = sum(len(open(f).read().splitlines()) - 1 for f in files)
    assert lines == len(rows)

"""Storage jobs: table round trips, ranked CSV export and label merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import vocab
from tripcast.operators.users import ID, LABEL, stack_users
from tripcast.plans.ranking_jobs import ranked_long_format
from tripcast.session import run_folder
from tripcast.sources.csv_io import read_back_ranked_csv, write_ranked_csv
from tripcast.sources.storage import read_latest, save_and_reload, versions, write_version
from tripcast.sources.tables import read_holdout, read_users


def feature_checkpoint_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stacked users (with source) saved as Parquet and reloaded in another session."""
    train, test = read_users(spark, folder)
    stacked = stack_users(train, test, LABEL, "source")
    return save_and_reload(spark, stacked, path or run_folder(spark, "roundtrip"))


def ranked_csv_export(spark: SparkSession, folder: str, out_root: str | None = None,
                      version: str = vocab.MODEL_VERSION) -> DataFrame:
    """Write the ranking as id,country CSV under a version tag and read the lines back.

    Returns (id, pos, country): ``pos`` is a line's position among the lines
    of the same id, which lie together in one file.
    """
    ranked = ranked_long_format(spark, folder)
    path = f"{out_root or run_folder(spark, 'submissions')}/res_{version}"
    write_ranked_csv(ranked, path)
    lines = read_back_ranked_csv(spark, path)
    w = Window.partitionBy("file", "id").orderBy("line_no")
    return lines.select("id", F.row_number().over(w).cast("int").alias("pos"), "country")


def merge_revealed_labels(users: DataFrame, revealed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give unlabelled users their revealed label: (all users, rows that changed).

    ``users`` has (id, source, country_destination, label_source, ...); only rows
    from the unlabelled table take a revealed label. Ids not among users are
    ignored. Of several labels revealed for one id, the first in text order counts.
    """
    truth = revealed.groupBy(F.col(ID).alias("_rid")).agg(F.min(LABEL).alias("_truth"))
    joined = users.join(truth, (users[ID] == truth["_rid"]) & (users["source"] == F.lit("test_users")), "left")
    hit = F.col("_rid").isNotNull()
    new = {LABEL: F.col("_truth"), "label_source": F.lit("holdout")}
    result = [F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in users.columns]
    same = F.col(LABEL).eqNullSafe(new[LABEL]) & F.col("label_source").eqNullSafe(new["label_source"])
    return joined.select(*result), joined.where(hit & ~same).select(*result)


def upsert_revealed_labels(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge true destinations of formerly unlabelled users into the stored user table.

    The stored table is versioned. A merge writes the next version from the latest
    one; when no label is new, nothing is written. Pass the same ``table_root`` to
    keep one table up to date; by default each call starts a new one.
    """
    root = table_root or run_folder(spark, "users")
    revealed = read_holdout(spark, folder)
    current = read_latest(spark, root)
    if current is None:
        train, test = read_users(spark, folder)
        stacked = stack_users(train, test, LABEL, "source").withColumn(
            "label_source", F.when(F.col("source") == "train_users", F.lit("train")).otherwise(F.lit(None).cast("string"))
        )
        write_version(merge_revealed_labels(stacked, revealed)[0], root, 1)
    else:
        merged, changed = merge_revealed_labels(current, revealed)
        if not changed.isEmpty():
            write_version(merged, root, versions(spark, root)[-1] + 1)
    return read_latest(spark, root).select(ID, LABEL, "label_source")

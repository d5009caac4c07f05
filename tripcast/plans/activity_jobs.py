"""Jobs over the click log: per-user counts, shares and statistics.

Every job aggregates the log per user first (map-side partial aggregation
keeps a hot user to one partial row per partition) and only then joins the
one-row-per-user result to the kept users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import vocab
from tripcast.operators import activity as act
from tripcast.operators.users import ID
from tripcast.plans.features import kept_users, parsed_users, user_activity
from tripcast.session import run_folder
from tripcast.sources.tables import read_sessions, read_users


def _kept_ids(spark: SparkSession, folder: str) -> DataFrame:
    train, test = read_users(spark, folder)
    return kept_users(train, test).select(ID)


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per user key, repeats counted; keys compare exactly."""
    sessions = read_sessions(spark, folder)
    return act.keyed(sessions).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions_nb"))


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct device types per user key, null counting as one value."""
    sessions = read_sessions(spark, folder)
    return act.keyed(sessions).groupBy("user_id").agg(act.distinct_with_null("device_type").alias("device_type_nb"))


def secs_min_max_range(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_sessions(spark, folder)
    return act.keyed(sessions).groupBy("user_id").agg(*act.min_max_range("secs_elapsed"))


def secs_exact_median(spark: SparkSession, folder: str, max_distinct: int = act.MEDIAN_MAX_DISTINCT) -> DataFrame:
    """Exact median of seconds per user key; null when all values are null."""
    sessions = read_sessions(spark, folder)
    return act.exact_median(sessions, "user_id", "secs_elapsed", "secs_med", max_distinct=max_distinct)


def approx_secs_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median per user key, for logs too heavy for exact medians."""
    sessions = read_sessions(spark, folder)
    return act.approx_median(sessions, "user_id", "secs_elapsed", "secs_med_approx")


def _kept_shares(spark: SparkSession, folder: str, specs) -> DataFrame:
    sessions = read_sessions(spark, folder)
    agg = act.aggregate_activity(
        sessions, shares=specs, with_count=False, with_devices=False, with_secs_range=False
    ).withColumnRenamed("user_id", ID)
    return agg.join(_kept_ids(spark, folder), ID, "left_semi").select(ID, *[s.name for s in specs])


def action_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_shares(spark, folder, act.ACTION_TYPE_SHARES)


def action_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_shares(spark, folder, act.ACTION_VALUE_SHARES)


def action_group_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_shares(spark, folder, act.ACTION_GROUP_SHARES)


def detail_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_shares(spark, folder, act.DETAIL_SHARES)


def device_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _kept_shares(spark, folder, act.DEVICE_SHARES)


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """All 43 equality shares per kept user with rows (null-propagating)."""
    return _kept_shares(spark, folder, act.EQUALITY_SHARES)


def set_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The 6 set-membership shares per kept user with rows."""
    return _kept_shares(spark, folder, act.SET_SHARES)


def pattern_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 substring shares per kept user with rows."""
    return _kept_shares(spark, folder, act.PATTERN_SHARES)


def session_statistics(spark: SparkSession, folder: str, max_distinct: int = act.MEDIAN_MAX_DISTINCT) -> DataFrame:
    """Per kept user: count, devices and seconds statistics; nulls without events."""
    sessions = read_sessions(spark, folder)
    stats = act.session_statistics(sessions, "user_id", max_distinct).withColumnRenamed("user_id", ID)
    return _kept_ids(spark, folder).join(stats, ID, "left")


def features_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count and distinct devices attached to every kept user."""
    sessions = read_sessions(spark, folder)
    agg = act.aggregate_activity(sessions, shares=[], with_secs_range=False).withColumnRenamed("user_id", ID)
    return _kept_ids(spark, folder).join(agg, ID, "left").select(ID, "sessions_nb", "device_type_nb")


def user_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 58 activity features of every kept user, null without events."""
    sessions = read_sessions(spark, folder)
    return user_activity(sessions, _kept_ids(spark, folder))


def events_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose user survived the recency cutoff, repeats kept.

    A left-semi join; adaptive execution splits a hot user's partition
    across several tasks, and a small kept-user side is broadcast at runtime.
    """
    sessions = read_sessions(spark, folder)
    return sessions.join(_kept_ids(spark, folder).withColumnRenamed(ID, "user_id"), "user_id", "left_semi")


def session_key_check(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Count log rows by key status: null, unknown user, dropped user, kept user.

    Rows are counted per key first, so classifying keys joins one row per
    key. Rows with a null or unknown key are written to ``quarantine_path``
    (default: a fresh folder under the checkpoint folder) for inspection.
    """
    sessions = read_sessions(spark, folder)
    train, test = read_users(spark, folder)
    users = parsed_users(train, test).select(
        F.col(ID).alias("user_id"),
        (F.col("first_active_date") >= F.lit(vocab.RECENCY_CUTOFF).cast("date")).alias("_kept"),
    )
    users = users.groupBy("user_id").agg(F.max(F.coalesce("_kept", F.lit(False))).alias("_kept"))
    per_key = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    classified = per_key.join(users, "user_id", "left").select(
        F.when(F.col("user_id").isNull(), "null_key")
        .when(F.col("_kept").isNull(), "unknown_user")
        .when(~F.col("_kept"), "dropped_user")
        .otherwise("kept_user")
        .alias("category"),
        "user_id",
        "rows",
    )
    counts = classified.groupBy("category").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("user_id").cast("long").alias("users")
    )
    all_categories = spark.createDataFrame(
        [("null_key",), ("unknown_user",), ("dropped_user",), ("kept_user",)], "category string"
    )
    result = all_categories.join(counts, "category", "left").select(
        "category", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), F.coalesce("users", F.lit(0).cast("long")).alias("users")
    )
    known = users.select("user_id")
    bad = sessions.join(known, "user_id", "left_anti")
    bad.write.mode("errorifexists").parquet(quarantine_path or run_folder(spark, "quarantine-sessions"))
    return result

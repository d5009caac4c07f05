"""Reports over kept users and the feature table.

* ``signup_pair_booking_rates``: per (signup app, first device) pair, how
  many labelled users there are, the share who booked (label other than
  NDF) and the most common destination among bookers. It shows which signup
  paths convert, and backs the count-based ranking baseline.
* ``feature_drift_report``: per feature of the model's feature table, the
  share of non-null values and the mean, for labelled (training) and
  unlabelled (scoring) users side by side. Features that shift between the
  two periods show up as large differences.
* ``action_outcome_report``: per value in the click log, how often its users
  end without a booking, against all users with clicks.
* ``booking_delay_cohorts``: how long after signing up users first book, per
  sign-up month, to judge when a user without a booking may count as lost.
* ``feature_correlations``: correlation of every pair of numeric profile,
  calendar and activity features, to find those that repeat each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.calendar import parse_ymd
from tripcast.operators.activity import ACTIVITY_COLUMNS
from tripcast.operators.correlation import pairwise_correlations
from tripcast.operators.users import ID, LABEL
from tripcast.plans.features import BOOKING_DATE, NUMERIC_PROFILE_FEATURES, kept_users
from tripcast.session import run_folder
from tripcast.sources.tables import LABELLED_USERS_SCHEMA, read_sessions, read_table, read_users

NO_BOOKING = "NDF"
PAIR = ["signup_app", "first_device_type"]
LOG_COLUMNS = ["action", "action_type", "action_detail", "device_type"]
# Profile features taken over from the user table as they are; the repaired age stands for both.
RAW_PROFILE_FEATURES = ["age", "signup_flow"]


def signup_pair_booking_rates(spark: SparkSession, folder: str) -> DataFrame:
    """(signup_app, first_device_type, users, booked_share, top_destination)."""
    train, test = read_users(spark, folder)
    labelled = kept_users(train, test).where(F.col(LABEL).isNotNull()).select(*PAIR, LABEL)
    per_label = labelled.groupBy(*PAIR, LABEL).agg(F.count(F.lit(1)).alias("n"))
    booked = per_label.where(F.col(LABEL) != NO_BOOKING)
    w = Window.partitionBy(*PAIR).orderBy(F.desc("n"), F.asc(LABEL))
    top = booked.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *PAIR, F.col(LABEL).alias("top_destination")
    )
    totals = per_label.groupBy(*PAIR).agg(
        F.sum("n").cast("long").alias("users"),
        (F.sum(F.when(F.col(LABEL) != NO_BOOKING, F.col("n")).otherwise(0)) / F.sum("n")).alias("booked_share"),
    )
    return totals.join(top, PAIR, "left").select(*PAIR, "users", "booked_share", "top_destination")


def drift_of_table(table: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and split: non-null share and mean, as one grouped pass over a long view."""
    split = F.when(F.col(LABEL).isNotNull(), F.lit("train")).otherwise(F.lit("test"))
    long = table.select(
        split.alias("split"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("kv"),
    ).select("split", "kv.feature", "kv.v")
    per = long.groupBy("feature", "split").agg(
        (F.count("v") / F.count(F.lit(1))).alias("non_null_share"), F.avg("v").alias("mean")
    )
    return per.groupBy("feature").pivot("split", ["train", "test"]).agg(
        F.first("non_null_share").alias("non_null_share"), F.first("mean").alias("mean")
    )


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """(feature, train/test non-null share and mean) over the written feature table."""
    from tripcast.plans.model_jobs import feature_table

    table, _, names = feature_table(spark, folder)
    return drift_of_table(table.drop(ID), names)


def action_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """(column_name, value, events, users, ndf_users, ndf_share, lift) per value of each click-log column.

    Rows are counted per user and value first, so a hot user or a common value
    reaches the later steps as few rows, and the log is read once. A value without
    a column name stands for any click at all: its share is what ``lift`` divides by.
    """
    train, test = read_users(spark, folder)
    labelled = kept_users(train, test).where(F.col(LABEL).isNotNull())
    outcomes = labelled.groupBy(F.col(ID).alias("user_id")).agg(F.max((F.col(LABEL) == NO_BOOKING).cast("int")).alias("ndf"))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in LOG_COLUMNS]
    any_click = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"))
    per_user = (
        read_sessions(spark, folder)
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.explode(F.array(*cells, any_click)).alias("cell"))
        .groupBy("user_id", "cell.column_name", "cell.value")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_value = (
        per_user.join(outcomes, "user_id")
        .groupBy("column_name", "value")
        .agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("users"), F.sum("ndf").alias("ndf_users"))
        .withColumn("ndf_share", F.col("ndf_users") / F.col("users"))
    )
    path = run_folder(spark, "action-outcomes")
    per_value.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    overall = stored.where(F.col("column_name").isNull()).select("ndf_share").first()
    usual = F.lit(overall[0] if overall and overall[0] else None).cast("double")
    return stored.where(F.col("column_name").isNotNull()).withColumn("lift", F.col("ndf_share") / usual)


def booking_delay_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """(signup_month, delay_days, users, bookings, booked_share) over all labelled users with a readable account date.

    ``booked_share`` is the share of the month's users who booked after this many days or fewer. Users are
    counted per month and delay first, so the windows see one row for each.
    """
    signed, booked = parse_ymd("date_account_created"), parse_ymd(BOOKING_DATE)
    users = read_table(spark, folder, "train_users", LABELLED_USERS_SCHEMA).where(signed.isNotNull())
    counts = users.groupBy(
        F.date_format(signed, "yyyy-MM").alias("signup_month"), F.datediff(booked, signed).alias("delay_days")
    ).agg(F.count(F.lit(1)).alias("bookings"))
    month = Window.partitionBy("signup_month")
    # Users without a booking have no delay; they sort first and are left out of the running sum.
    so_far = F.sum(F.when(F.col("delay_days").isNotNull(), F.col("bookings"))).over(month.orderBy("delay_days"))
    return counts.select(
        "signup_month", "delay_days", F.sum("bookings").over(month).alias("users"), "bookings", so_far.alias("_so_far")
    ).where(F.col("delay_days").isNotNull()).select(
        "signup_month", "delay_days", "users", "bookings", (F.col("_so_far") / F.col("users")).alias("booked_share")
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """(feature_a, feature_b, users, correlation) over kept users, from the written feature table."""
    from tripcast.plans.model_jobs import feature_table

    table, _, _ = feature_table(spark, folder)
    profile = [c for c in NUMERIC_PROFILE_FEATURES if c not in RAW_PROFILE_FEATURES]
    return pairwise_correlations(table, profile + ACTIVITY_COLUMNS)

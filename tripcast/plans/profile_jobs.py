"""Jobs over user profiles: stacking, parsing, repairs and rule flags.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. They are narrow projections and filters over the
two user tables: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.functions import profile as pf
from tripcast.functions import vocab
from tripcast.operators.users import ID, LABEL, column_kinds, split_column, stack_users, validate_users
from tripcast.plans.features import (
    PROFILE_COLUMNS,
    kept_users,
    parsed_users,
    profile_columns,
    stacked_users,
)
from tripcast.session import run_folder
from tripcast.sources.tables import USER_TABLES, read_table, read_users


def union_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled users appended to labelled ones by name, with their source."""
    train, test = read_users(spark, folder)
    return stack_users(train, test, LABEL, "source").select(ID, "source", LABEL)


def drop_rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked users without the label-leaking booking date."""
    train, test = read_users(spark, folder)
    return stacked_users(train, test)


def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Feature columns of parsed stacked users sorted into kinds, from the stored schema alone."""
    stacked = stack_users(*(read_table(spark, folder, name) for name in USER_TABLES))
    parsed = stacked.withColumns(
        {
            "date_account_created": cal.parse_ymd("date_account_created"),
            "timestamp_first_active": cal.parse_compact_timestamp("timestamp_first_active"),
        }
    )
    rows = column_kinds(parsed.schema, exclude=(ID, LABEL))
    return spark.createDataFrame(rows, "column_name string, kind string")


def recency_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Users first active on or after the cutoff, with that first-active day."""
    train, test = read_users(spark, folder)
    return kept_users(train, test).select(ID, "first_active_date")


def label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked users marked 'train' (labelled) or 'test' (unlabelled)."""
    train, test = read_users(spark, folder)
    return stack_users(train, test).select(ID, split_column().alias("split"), LABEL)


def _stacked(spark: SparkSession, folder: str) -> DataFrame:
    train, test = read_users(spark, folder)
    return stacked_users(train, test)


def age_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-range, sentinel and birth-year flags of the stated age."""
    return _stacked(spark, folder).select(
        ID,
        "age",
        pf.out_of_range_flag("age", vocab.AGE_FLAG_LOW, vocab.AGE_FLAG_HIGH).alias("age_wrong"),
        pf.equals_flag("age", vocab.AGE_SENTINEL).alias("age_105"),
        pf.at_least_flag("age", vocab.AGE_BIRTH_YEAR_FLAG).alias("age_2013"),
    )


def age_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible ages nulled, birth years turned into ages."""
    return _stacked(spark, folder).select(
        ID,
        "age",
        pf.repair_age(
            "age", vocab.AGE_REPAIR_LOW, vocab.AGE_REPAIR_HIGH, vocab.AGE_BIRTH_YEAR_LOW,
            vocab.AGE_BIRTH_YEAR_HIGH, vocab.AGE_BASE_YEAR,
        ).alias("age_adj"),
    )


def gender_recode(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID, "gender", pf.recode("gender", vocab.GENDER_UNKNOWN, vocab.GENDER_REPLACEMENT).alias("gender_adj")
    )


def device_membership_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID,
        pf.member_flag("signup_app", vocab.MOBILE_APPS).alias("app_mobile"),
        pf.member_flag("first_device_type", vocab.APPLE_DEVICES).alias("device_apple"),
        pf.member_flag("first_device_type", vocab.IOS_DEVICES).alias("device_iapple"),
        pf.member_flag("first_device_type", vocab.TABLET_DEVICES).alias("device_tablet"),
    )


def typical_signup_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID,
        pf.typical_flow_flag("signup_method", "signup_flow", vocab.TYPICAL_SIGNUP_FLOWS).alias("flow_typical"),
        pf.typical_app_flag("signup_app", "first_device_type", vocab.TYPICAL_APP_DEVICES).alias("app_typical"),
    )


def device_pattern_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID, *[pf.contains_flag("first_device_type", text).alias(name) for name, text in vocab.DEVICE_PATTERNS.items()]
    )


def browser_family_fold(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID, "first_browser", pf.fold_synonyms("first_browser", vocab.BROWSER_FAMILIES).alias("browser_adj")
    )


def atypical_browser_flag(spark: SparkSession, folder: str) -> DataFrame:
    adj = pf.fold_synonyms("first_browser", vocab.BROWSER_FAMILIES)
    return _stacked(spark, folder).select(
        ID,
        adj.alias("browser_adj"),
        pf.atypical_pair_flag("first_device_type", adj, vocab.BROWSER_UNKNOWN, vocab.TYPICAL_DEVICE_BROWSERS).alias(
            "browser_nontypical"
        ),
    )


def signup_flow_category(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(ID, "signup_flow", pf.code_to_category("signup_flow").alias("signup_flow_factor"))


def profile_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile repair and flag for users kept by the recency cutoff."""
    train, test = read_users(spark, folder)
    return kept_users(train, test).select(ID, *profile_columns()).select(ID, *PROFILE_COLUMNS)


def quarantine_bad_users(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows whose account date or first-activity stamp cannot be read.

    Rejected rows (one per failed check) are written to ``quarantine_path``
    (default: a fresh folder under the checkpoint folder), and accepted rows,
    unchanged, to the folder of that name with ``-accepted`` behind it.
    """
    train, test = read_users(spark, folder)
    stacked = stack_users(train, test, LABEL, "source")
    accepted, rejected = validate_users(stacked)
    path = quarantine_path or run_folder(spark, "quarantine-users")
    accepted.write.mode("errorifexists").parquet(f"{path}-accepted")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_account_date(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(ID, "date_account_created", cal.parse_ymd("date_account_created").alias("account_date"))


def parse_first_active(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder).select(
        ID, "timestamp_first_active", cal.parse_compact_timestamp("timestamp_first_active").alias("first_active")
    )


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    train, test = read_users(spark, folder)
    return parsed_users(train, test)


def first_active_parts(spark: SparkSession, folder: str) -> DataFrame:
    return _dated(spark, folder).select(
        ID,
        "first_active_date",
        F.hour("first_active").alias("first_active_hour"),
        F.minute("first_active").alias("first_active_minute"),
        F.second("first_active").alias("first_active_second"),
    )


def weekday_category(spark: SparkSession, folder: str) -> DataFrame:
    return _dated(spark, folder).select(
        ID,
        cal.weekday_category("account_date").alias("account_wday"),
        cal.weekday_category("first_active_date").alias("first_active_wday"),
    )


def weekend_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend as the preset defines it: weekday numbers 6 and 7 (Friday, Saturday)."""
    days = vocab.PRESET_WEEKEND_DAYS
    return _dated(spark, folder).select(
        ID,
        cal.weekend_flag("account_date", days).alias("account_is_weekend"),
        cal.weekend_flag("first_active_date", days).alias("first_active_is_weekend"),
    )


def day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    return _dated(spark, folder).select(
        ID, cal.day_of_month("account_date").alias("account_day"), cal.day_of_month("first_active_date").alias("first_active_day")
    )


def season_flag(spark: SparkSession, folder: str) -> DataFrame:
    m = vocab.SEASON_MONTHS
    return _dated(spark, folder).select(
        ID,
        cal.season_flag("account_date", m).alias("account_same_season"),
        cal.season_flag("first_active_date", m).alias("first_active_same_season"),
    )


def pairwise_date_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return _dated(spark, folder).select(
        ID, *cal.pairwise_differences({"account": "account_date", "first": "first_active_date"})
    )


def extra_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return _dated(spark, folder).select(
        ID, *cal.extra_parts("account_date", "acc"), *cal.extra_parts("first_active_date", "fa")
    )


"""The destination feature preset: raw users and clicks to model-ready rows.

Wires the operators with the preset's rules (``tripcast.functions.vocab``):

* users: stack labelled and unlabelled users, drop the booking date (it
  leaks the label), parse times, keep users first active on or after the
  cutoff;
* profile: age repair and flags, gender recode, device and browser rules;
* calendar: weekday, weekend, holiday, day of month, season and the signed
  day differences of the account and first-active dates;
* encoding: rare-level pooling fitted on kept labelled and unlabelled users
  together, then one-hot indicators;
* activity: 58 click-log aggregates per user, left-joined so users without
  clicks keep nulls.

Each stage is a single ``select`` so the wide table is planned as one
projection, not a chain of ``withColumn`` calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.functions import profile as pf
from tripcast.functions import vocab
from tripcast.operators import activity as act
from tripcast.operators.encoding import EncodingModel, feature_name, fit_rare_pooling
from tripcast.operators.joins import DEFAULT_BROADCAST_ROWS
from tripcast.operators.users import ID, LABEL, column_kinds, recency_filter, stack_users, with_parsed_times
from tripcast.sources.tables import LABELLED_USERS_SCHEMA

BOOKING_DATE = "date_first_booking"

# Raise it when the same settings would give other feature values.
FEATURES_VERSION = 1

# Beginning of the names of columns that no job declares.
ADDED = "added_"

# Categorical columns pooled and one-hot encoded, in encoding order.
CATEGORICAL_COLUMNS = [
    "gender",
    "signup_method",
    "signup_flow_factor",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
    "browser_adj",
    "account_wday",
    "first_active_wday",
]

PROFILE_COLUMNS = [
    "age_wrong", "age_105", "age_2013", "age_adj", "gender", "app_mobile", "device_apple",
    "device_iapple", "device_tablet", "flow_typical", "app_typical", "device_desktop",
    "device_android", "device_phone", "browser_adj", "browser_nontypical",
]

CALENDAR_COLUMNS = [
    "c_wday", "c_weekend", "c_holiday", "c_day", "c_season",
    "f_wday", "f_weekend", "f_holiday", "f_day", "f_season",
    "hour", "minute", "second", "d_c_f", "d_f_c",
]

# Numeric profile and calendar features, in feature-table order.
NUMERIC_PROFILE_FEATURES = [
    "age", "signup_flow", "age_wrong", "age_105", "age_2013", "age_adj", "app_mobile",
    "device_apple", "device_iapple", "device_tablet", "flow_typical", "app_typical",
    "device_desktop", "device_android", "device_phone", "browser_nontypical",
    "hour", "minute", "second",
    "c_weekend", "c_holiday", "c_day", "c_season",
    "f_weekend", "f_holiday", "f_day", "f_season",
    "d_c_f", "d_f_c",
]


def stacked_users(train: DataFrame, test: DataFrame, source_column: str | None = None) -> DataFrame:
    """Labelled and unlabelled users in one table, booking date dropped."""
    return stack_users(train, test, LABEL, source_column).drop(BOOKING_DATE)


def parsed_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stacked users with ``account_date``, ``first_active`` and ``first_active_date``."""
    df = with_parsed_times(stacked_users(train, test))
    return df.withColumn("first_active_date", F.to_date("first_active"))


def kept_users(train: DataFrame, test: DataFrame, cutoff: str = vocab.RECENCY_CUTOFF) -> DataFrame:
    """Users first active on or after the cutoff; unreadable stamps are dropped.

    The same limit on the stored number reaches the scan, which skips row groups of older users.
    """
    since = int(cutoff.replace("-", "")) * 1_000_000
    recent = parsed_users(train, test).where(F.col("timestamp_first_active") >= since)
    return recency_filter(recent, cutoff, "first_active_date")


def repaired_age(age: str = "age"):
    """The preset's age repair."""
    return pf.repair_age(
        age,
        vocab.AGE_REPAIR_LOW,
        vocab.AGE_REPAIR_HIGH,
        vocab.AGE_BIRTH_YEAR_LOW,
        vocab.AGE_BIRTH_YEAR_HIGH,
        vocab.AGE_BASE_YEAR,
    )


def profile_columns(age: str = "age") -> list:
    """Profile repairs and rule flags as named column expressions."""
    browser_adj = pf.fold_synonyms("first_browser", vocab.BROWSER_FAMILIES)
    return [
        pf.out_of_range_flag(age, vocab.AGE_FLAG_LOW, vocab.AGE_FLAG_HIGH).alias("age_wrong"),
        pf.equals_flag(age, vocab.AGE_SENTINEL).alias("age_105"),
        pf.at_least_flag(age, vocab.AGE_BIRTH_YEAR_FLAG).alias("age_2013"),
        repaired_age(age).alias("age_adj"),
        pf.recode("gender", vocab.GENDER_UNKNOWN, vocab.GENDER_REPLACEMENT).alias("gender"),
        pf.member_flag("signup_app", vocab.MOBILE_APPS).alias("app_mobile"),
        pf.member_flag("first_device_type", vocab.APPLE_DEVICES).alias("device_apple"),
        pf.member_flag("first_device_type", vocab.IOS_DEVICES).alias("device_iapple"),
        pf.member_flag("first_device_type", vocab.TABLET_DEVICES).alias("device_tablet"),
        pf.typical_flow_flag("signup_method", "signup_flow", vocab.TYPICAL_SIGNUP_FLOWS).alias("flow_typical"),
        pf.typical_app_flag("signup_app", "first_device_type", vocab.TYPICAL_APP_DEVICES).alias("app_typical"),
        *[pf.contains_flag("first_device_type", text).alias(name) for name, text in vocab.DEVICE_PATTERNS.items()],
        browser_adj.alias("browser_adj"),
        pf.atypical_pair_flag(
            "first_device_type", browser_adj, vocab.BROWSER_UNKNOWN, vocab.TYPICAL_DEVICE_BROWSERS
        ).alias("browser_nontypical"),
    ]


def with_holiday_flags(df: DataFrame, holidays: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add ``flags[name]`` = 1 when the date is a Sunday or a listed closure day.

    The calendar's distinct days are counted once and broadcast only when
    that count is small; otherwise the joins shuffle. Null dates give null.
    """
    days = holidays.select(F.col("holiday_date").cast("date").alias("_hd")).where(F.col("_hd").isNotNull()).distinct()
    if days.count() <= DEFAULT_BROADCAST_ROWS:
        days = F.broadcast(days)
    out = df
    for name, date_col in flags.items():
        marked = days.select(F.col("_hd").alias(f"_hd_{name}"), F.lit(True).alias(f"_hit_{name}"))
        out = out.join(marked, F.col(date_col) == F.col(f"_hd_{name}"), "left")
        flag = (F.dayofweek(date_col) == 1) | F.coalesce(F.col(f"_hit_{name}"), F.lit(False))
        out = out.withColumn(name, F.when(F.col(date_col).isNull(), None).otherwise(flag.cast("int"))).drop(
            f"_hd_{name}", f"_hit_{name}"
        )
    return out


def calendar_columns(weekend_days=vocab.PRESET_WEEKEND_DAYS) -> list:
    """Calendar features except the holiday flags (which need the calendar table)."""
    a, f = "account_date", "first_active_date"
    return [
        cal.weekday_category(a).alias("account_wday"),
        cal.weekend_flag(a, weekend_days).alias("c_weekend"),
        cal.day_of_month(a).alias("c_day"),
        cal.season_flag(a, vocab.SEASON_MONTHS).alias("c_season"),
        cal.weekday_category(f).alias("first_active_wday"),
        cal.weekend_flag(f, weekend_days).alias("f_weekend"),
        cal.day_of_month(f).alias("f_day"),
        cal.season_flag(f, vocab.SEASON_MONTHS).alias("f_season"),
        F.hour("first_active").alias("hour"),
        F.minute("first_active").alias("minute"),
        F.second("first_active").alias("second"),
        cal.day_difference(a, f).alias("d_c_f"),
        cal.day_difference(f, a).alias("d_f_c"),
    ]


def prepared_users(
    train: DataFrame,
    test: DataFrame,
    holidays: DataFrame,
    cutoff: str = vocab.RECENCY_CUTOFF,
) -> DataFrame:
    """Kept users with every profile and calendar feature, before encoding.

    Columns: id, label, raw age and signup flow, the categorical inputs,
    profile flags, calendar features and the user tables' undeclared columns.
    """
    users = kept_users(train, test, cutoff)
    passthrough = [
        ID, LABEL, "age", "signup_flow", "signup_method", "language", "affiliate_channel",
        "affiliate_provider", "first_affiliate_tracked", "signup_app", "first_device_type",
        "first_browser", "account_date", "first_active_date",
    ]
    df = users.select(
        *passthrough,
        *added_columns(users),
        pf.code_to_category("signup_flow").alias("signup_flow_factor"),
        *profile_columns(),
        *calendar_columns(),
    )
    return with_holiday_flags(df, holidays, {"c_holiday": "account_date", "f_holiday": "first_active_date"})


def added_columns(users: DataFrame) -> list:
    """Text and number columns that the users' schema does not declare, under names of their own.

    Text is pooled and encoded like any other, numbers are features as they are. Columns of
    other types are left out.
    """
    declared = {*LABELLED_USERS_SCHEMA.names, "account_date", "first_active", "first_active_date"}
    found = sorted(name for name, kind in column_kinds(users.schema) if kind != "temporal" and name not in declared)
    used: set[str] = set()
    return [F.col("`" + name.replace("`", "``") + "`").alias(feature_name(ADDED + name, used)) for name in found]


def fit_encoding(prepared: DataFrame, share: float = vocab.RARE_SHARE) -> EncodingModel:
    """Pooling fitted on all kept users, labelled and unlabelled together."""
    added = [(name, kind) for name, kind in column_kinds(prepared.schema) if name.startswith(ADDED)]
    encoding = fit_rare_pooling(prepared, CATEGORICAL_COLUMNS + [name for name, kind in added if kind == "categorical"], share)
    encoding.numbers = [name for name, kind in added if kind == "numeric"]
    return encoding


def user_activity(sessions: DataFrame, users: DataFrame, max_distinct: int = act.MEDIAN_MAX_DISTINCT) -> DataFrame:
    """The 58 activity features for every row of ``users`` (left join on id).

    The log is aggregated per user first and the one-row-per-user result is
    joined, so the join never sees a hot user's rows.
    """
    feats = act.activity_features(sessions, "user_id", max_distinct).withColumnRenamed("user_id", ID)
    return users.join(feats, ID, "left")


def profile_features(prepared: DataFrame, encoding: EncodingModel) -> DataFrame:
    """id, label and every feature that does not come from the click log.

    Users that lack a column the encoding was fitted on are refused.
    """
    missing = [name for name in [*encoding.columns, *encoding.numbers] if name not in prepared.columns]
    if missing:
        raise ValueError(f"user tables lack columns that the model was trained on: {', '.join(missing)}")
    return prepared.select(
        ID,
        LABEL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_PROFILE_FEATURES + encoding.numbers],
        *encoding.indicator_columns(),
    )


def feature_table(
    prepared: DataFrame,
    sessions: DataFrame,
    encoding: EncodingModel,
    max_distinct: int = act.MEDIAN_MAX_DISTINCT,
) -> DataFrame:
    """One wide row per kept user: id, label, then every numeric feature.

    Feature order is numeric profile and calendar features, the 58 activity
    features, then the one-hot indicators in encoding order; it is the same
    for labelled and unlabelled users.
    """
    return user_activity(sessions, profile_features(prepared, encoding), max_distinct).select(
        ID, LABEL, *feature_names(encoding)
    )


def encoded_features(users: DataFrame, encoding: EncodingModel) -> DataFrame:
    """The rows of ``feature_table`` from prepared users that already carry their activity features."""
    return users.select(
        ID,
        LABEL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_PROFILE_FEATURES + encoding.numbers],
        *act.ACTIVITY_COLUMNS,
        *encoding.indicator_columns(),
    )


def feature_names(encoding: EncodingModel) -> list[str]:
    return NUMERIC_PROFILE_FEATURES + encoding.numbers + act.ACTIVITY_COLUMNS + encoding.indicator_names()


def write_feature_tables(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    sessions: DataFrame,
    holidays: DataFrame,
    out_dir: str,
) -> dict:
    """Build and write the labelled and unlabelled feature tables.

    Writes ``<out_dir>/all`` (every kept user with id and label, the shared
    source of both tables), ``<out_dir>/train`` (labelled, without id),
    ``<out_dir>/test`` (unlabelled, without label) and ``<out_dir>/encoding``
    (the fitted levels). Both tables share one feature column order.
    """
    prepared = prepared_users(train, test, holidays)
    encoding = fit_encoding(prepared)
    table = feature_table(prepared, sessions, encoding)
    table.write.mode("errorifexists").parquet(f"{out_dir}/all")
    written = spark.read.parquet(f"{out_dir}/all")
    names = feature_names(encoding)
    written.where(F.col(LABEL).isNotNull()).select(LABEL, *names).write.mode("errorifexists").parquet(f"{out_dir}/train")
    written.where(F.col(LABEL).isNull()).select(ID, *names).write.mode("errorifexists").parquet(f"{out_dir}/test")
    encoding.save(spark, f"{out_dir}/encoding")
    return {"all": f"{out_dir}/all", "train": f"{out_dir}/train", "test": f"{out_dir}/test",
            "encoding": f"{out_dir}/encoding", "features": names}


def preset_settings() -> str:
    """All that feature tables depend on besides their inputs: feature lists, constants and code version."""
    constants = {k: v for k, v in vars(vocab).items() if k.isupper()}
    lists = [CATEGORICAL_COLUMNS, PROFILE_COLUMNS, CALENDAR_COLUMNS, NUMERIC_PROFILE_FEATURES]
    return repr((FEATURES_VERSION, lists, sorted((k, repr(sorted(v) if isinstance(v, (set, frozenset)) else v)) for k, v in constants.items())))

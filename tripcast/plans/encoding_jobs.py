"""Jobs over kept users: calendar features, level counts, pooling, encoding.

The pooling fit is one grouped count over an unpivot of the categorical
columns; only kept levels reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import vocab
from tripcast.operators.boosting import compare_feature_order
from tripcast.operators.encoding import label_dictionary, level_frequencies as count_levels
from tripcast.operators.users import ID, LABEL
from tripcast.plans import features as fx
from tripcast.session import run_folder
from tripcast.sources.tables import read_holidays, read_sessions, read_users


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    train, test = read_users(spark, folder)
    return fx.prepared_users(train, test, read_holidays(spark, folder))


def holiday_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Sunday or listed closure day, for both dates of every stacked user."""
    train, test = read_users(spark, folder)
    dated = fx.parsed_users(train, test).select(ID, "account_date", "first_active_date")
    flagged = fx.with_holiday_flags(
        dated,
        read_holidays(spark, folder),
        {"account_is_holiday": "account_date", "first_active_is_holiday": "first_active_date"},
    )
    return flagged.select(ID, "account_is_holiday", "first_active_is_holiday")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar feature of both dates for users kept by the cutoff."""
    df = _prepared(spark, folder).withColumnsRenamed({"account_wday": "c_wday", "first_active_wday": "f_wday"})
    return df.select(ID, *fx.CALENDAR_COLUMNS)


def level_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept users per level of each categorical column, null a level."""
    return count_levels(_prepared(spark, folder), fx.CATEGORICAL_COLUMNS)


def _fitted(spark: SparkSession, folder: str):
    prepared = _prepared(spark, folder)
    return prepared, fx.fit_encoding(prepared)


def rare_level_pooling(spark: SparkSession, folder: str) -> DataFrame:
    prepared, enc = _fitted(spark, folder)
    return enc.long_values(prepared, ID, pooled_only=True)


def null_as_level(spark: SparkSession, folder: str) -> DataFrame:
    prepared, enc = _fitted(spark, folder)
    return enc.long_values(prepared, ID)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form indicators: one row per kept user, column and level."""
    prepared, enc = _fitted(spark, folder)
    return enc.long_indicators(prepared, ID)


def pooled_level_counts(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Levels surviving pooling with their user counts; the fit is stored for scoring runs."""
    _, enc = _fitted(spark, folder)
    enc.save(spark, store_path or run_folder(spark, "encoding"))
    return enc.pooled_counts(spark)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept users, the rare-level threshold and class count, in one pass."""
    train, test = read_users(spark, folder)
    kept = fx.kept_users(train, test)
    return kept.agg(
        F.count(F.lit(1)).alias("kept_users"),
        (F.count(F.lit(1)) * F.lit(vocab.RARE_SHARE)).cast("double").alias("rare_threshold"),
        F.count_distinct(LABEL).cast("int").alias("classes"),
        F.count(LABEL).alias("labelled"),
        F.count_if(F.col(LABEL).isNull()).alias("unlabelled"),
    )


def label_encode(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Training destinations to indices 0..K-1 in binary text order; the dictionary is stored for scoring runs."""
    train, test = read_users(spark, folder)
    labels = label_dictionary(fx.kept_users(train, test), LABEL)
    path = store_path or run_folder(spark, "labels")
    spark.createDataFrame(list(zip(labels, range(len(labels)))), "label string, label_index int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def feature_table_schema_check(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """What a table of unlabelled users would lack, or have too much, for a model fitted on labelled ones.

    Each group's encoding is fitted on its own, as if the new table had been encoded
    anew; the features compared are its (column, level) indicators. The labelled users' feature
    order is stored as a table of (position, feature) and read back, as in a later scoring run.
    """
    prepared = _prepared(spark, folder)

    def names(users: DataFrame) -> list[str]:
        enc = fx.fit_encoding(users)
        return sorted((f"{column}_{level}" for column in enc.columns for level in enc.levels(column)), key=str.encode)

    path = store_path or run_folder(spark, "feature-order")
    order = list(enumerate(names(prepared.where(F.col(LABEL).isNotNull()))))
    spark.createDataFrame(order, "position int, feature string").coalesce(1).write.mode("errorifexists").parquet(path)
    stored = [r["feature"] for r in spark.read.parquet(path).orderBy("position").collect()]
    found = compare_feature_order(stored, names(prepared.where(F.col(LABEL).isNull())))
    return spark.createDataFrame(found, "feature string, status string, position int")


def user_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded row of profile, calendar and one-hot features per kept user."""
    prepared, enc = _fitted(spark, folder)
    return prepared.select(
        ID,
        LABEL,
        *[F.col(c).cast("double").alias(c) for c in fx.NUMERIC_PROFILE_FEATURES],
        *enc.indicator_columns(fx.CATEGORICAL_COLUMNS),
    )


def feature_quantile_cuts(spark: SparkSession, folder: str, relative_error: float = 0.005) -> DataFrame:
    """Approximate 32-quantile cuts of the numeric per-user features.

    One sketch pass over all features at once; only 31 cut values per
    feature reach the driver.
    """
    from tripcast.operators.activity import session_statistics

    train, test = read_users(spark, folder)
    users = fx.kept_users(train, test).select(
        ID,
        F.col("age").cast("double").alias("age"),
        fx.repaired_age().alias("age_adj"),
        F.col("signup_flow").cast("double").alias("signup_flow"),
    )
    stats = session_statistics(read_sessions(spark, folder)).withColumnRenamed("user_id", ID)
    table = users.join(stats, ID, "left")
    names = ["age", "age_adj", "signup_flow", "sessions_nb", "device_type_nb", "secs_min", "secs_max", "secs_med", "secs_range"]
    table = table.select(*[F.col(n).cast("double").alias(n) for n in names])
    probs = [q / 32 for q in range(1, 32)]
    cuts = table.approxQuantile(names, probs, relative_error)
    rows = [(n, q + 1, float(c)) for n, cs in zip(names, cuts) for q, c in enumerate(cs)]
    return spark.createDataFrame(rows, "feature string, q int, cut double")


def build_feature_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled and unlabelled feature tables; report one row per kept user.

    Returns (id, split, country_destination, sessions_nb) read back from the
    written table.
    """
    train, test = read_users(spark, folder)
    out_dir = out_dir or run_folder(spark, "features")
    paths = fx.write_feature_tables(
        spark, train, test, read_sessions(spark, folder), read_holidays(spark, folder), out_dir
    )
    written = spark.read.parquet(paths["all"])
    return written.select(
        ID,
        F.when(F.col(LABEL).isNotNull(), "train").otherwise("test").alias("split"),
        LABEL,
        F.col("sessions_nb").cast("long").alias("sessions_nb"),
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature of a kept user packed into one fixed-order vector, nulls kept."""
    from tripcast.operators.boosting import assemble

    prepared, enc = _fitted(spark, folder)
    table = fx.feature_table(prepared, read_sessions(spark, folder), enc)
    names = fx.feature_names(enc)
    return assemble(table, names).select(ID, LABEL, "features")


"""Reading the stored input tables.

Inputs are Parquet tables kept one per name in a folder. Reads are lazy, so
Spark prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_TABLES = ("train_users", "test_users")

# Declared schemas of the stored inputs; reads never infer types.
LABELLED_USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date_account_created", T.StringType()),
        T.StructField("timestamp_first_active", T.LongType()),
        T.StructField("date_first_booking", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("signup_method", T.StringType()),
        T.StructField("signup_flow", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("affiliate_channel", T.StringType()),
        T.StructField("affiliate_provider", T.StringType()),
        T.StructField("first_affiliate_tracked", T.StringType()),
        T.StructField("signup_app", T.StringType()),
        T.StructField("first_device_type", T.StringType()),
        T.StructField("first_browser", T.StringType()),
        T.StructField("country_destination", T.StringType()),
    ]
)
UNLABELLED_USERS_SCHEMA = T.StructType([f for f in LABELLED_USERS_SCHEMA.fields if f.name != "country_destination"])
SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("action_detail", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("secs_elapsed", T.DoubleType()),
    ]
)
HOLIDAYS_SCHEMA = T.StructType([T.StructField("holiday_date", T.DateType()), T.StructField("holiday_name", T.StringType())])
HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("country_destination", T.StringType()),
        T.StructField("board", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``, with ``schema`` when given.

    Every declared column must be stored: Spark would fill a missing one with nulls,
    and jobs would go on with wrong features.
    """
    path = table_path(folder, name)
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    missing = [f.name for f in schema if f.name not in stored.columns]
    if missing:
        raise ValueError(f"table {name} in {folder} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_users(spark: SparkSession, folder: str, undeclared: bool = False) -> tuple[DataFrame, DataFrame]:
    """The labelled and unlabelled user tables, with ``undeclared`` also their columns beyond the schema."""
    tables = []
    for name, schema in (("train_users", LABELLED_USERS_SCHEMA), ("test_users", UNLABELLED_USERS_SCHEMA)):
        if undeclared:
            stored = spark.read.parquet(table_path(folder, name)).schema
            schema = T.StructType([*schema, *(f for f in stored if f.name not in LABELLED_USERS_SCHEMA.names)])
        tables.append(read_table(spark, folder, name, schema))
    return tables[0], tables[1]


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sessions", SESSIONS_SCHEMA)


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holidays", HOLIDAYS_SCHEMA)


def read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_labels", HOLDOUT_SCHEMA)

"""Row-level operators on user profile tables.

Stacking, dropping the label-leaking column, the recency cutoff, the
labelled/unlabelled split, schema-driven column roles and validation of
unreadable rows. All are narrow projections or filters: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.calendar import parse_compact_timestamp, parse_ymd

LABEL = "country_destination"
ID = "id"


def stack_users(
    labelled: DataFrame,
    unlabelled: DataFrame,
    label: str = LABEL,
    source_column: str | None = None,
    source_names: tuple[str, str] = ("train_users", "test_users"),
) -> DataFrame:
    """Append unlabelled rows to labelled rows by column name.

    Unlabelled rows get a null label; every row is kept, repeats included.
    With ``source_column`` each row also names the table it came from.
    """
    if label not in unlabelled.columns:
        label_type = labelled.schema[label].dataType
        unlabelled = unlabelled.withColumn(label, F.lit(None).cast(label_type))
    if source_column:
        labelled = labelled.select(F.lit(source_names[0]).alias(source_column), "*")
        unlabelled = unlabelled.select(F.lit(source_names[1]).alias(source_column), "*")
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def with_parsed_times(
    df: DataFrame,
    account_text: str = "date_account_created",
    first_active_number: str = "timestamp_first_active",
) -> DataFrame:
    """Add ``account_date`` (date) and ``first_active`` (timestamp_ntz)."""
    return df.withColumns(
        {
            "account_date": parse_ymd(account_text),
            "first_active": parse_compact_timestamp(first_active_number),
        }
    )


def first_active_date(first_active_number: str = "timestamp_first_active"):
    return F.to_date(parse_compact_timestamp(first_active_number))


def recency_filter(df: DataFrame, cutoff: str, date_column: str) -> DataFrame:
    """Keep rows whose date is on or after ``cutoff``; null dates are dropped."""
    return df.where(F.col(date_column) >= F.lit(cutoff).cast("date"))


def split_column(label: str = LABEL):
    """'train' for labelled rows, 'test' for unlabelled ones."""
    return F.when(F.col(label).isNotNull(), F.lit("train")).otherwise(F.lit("test"))


def labelled_rows(df: DataFrame, label: str = LABEL, drop: Sequence[str] = (ID,)) -> DataFrame:
    return df.where(F.col(label).isNotNull()).drop(*drop)


def unlabelled_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.where(F.col(label).isNull()).drop(label)


def column_kinds(schema: T.StructType, exclude: Sequence[str] = (ID, LABEL)) -> list[tuple[str, str]]:
    """(column, kind) for each column not in ``exclude``.

    kind is 'temporal' for date and timestamp columns, 'categorical' for
    text and 'numeric' for numbers; other types are left out.
    """
    out = []
    for field in schema.fields:
        if field.name in exclude:
            continue
        dt = field.dataType
        if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append((field.name, "temporal"))
        elif isinstance(dt, T.StringType):
            out.append((field.name, "categorical"))
        elif isinstance(dt, T.NumericType):
            out.append((field.name, "numeric"))
    return out


def validate_users(
    df: DataFrame,
    source_column: str = "source",
    account_text: str = "date_account_created",
    first_active_number: str = "timestamp_first_active",
) -> tuple[DataFrame, DataFrame]:
    """Split users into (accepted, rejected).

    A row is rejected once per failed check: 'bad_account_date' when the
    account text is not a real year-month-day, 'bad_first_active' when the
    first-activity number is not a real 14-digit date-time. Rejected rows
    carry (id, reason, source, raw_value); accepted rows pass unchanged.
    """
    bad_account = parse_ymd(account_text).isNull()
    bad_first = parse_compact_timestamp(first_active_number).isNull()
    checks = F.filter(
        F.array(
            F.when(bad_account, F.struct(F.lit("bad_account_date").alias("reason"),
                                         F.col(account_text).cast("string").alias("raw_value"))),
            F.when(bad_first, F.struct(F.lit("bad_first_active").alias("reason"),
                                       F.col(first_active_number).cast("string").alias("raw_value"))),
        ),
        lambda s: s.isNotNull(),
    )
    rejected = (
        df.where(bad_account | bad_first)
        .select(ID, source_column, F.explode(checks).alias("c"))
        .select(ID, F.col("c.reason").alias("reason"), source_column, F.col("c.raw_value").alias("raw_value"))
    )
    accepted = df.where(~(bad_account | bad_first))
    return accepted, rejected

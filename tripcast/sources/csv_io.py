"""CSV sources and sinks.

Raw inputs arrive as headered CSV where ``NA`` means missing, an empty
field is empty text in a text column (and missing in a number column), and
``-unknown-`` is an ordinary value. Spark's reader would merge the first
two, so text is read as given and the three are separated afterwards.
Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.csv_records import PART_BYTES, read_csv_records
from tripcast.sources.tables import LABELLED_USERS_SCHEMA, SESSIONS_SCHEMA

USERS_SCHEMA = LABELLED_USERS_SCHEMA

NA_TEXT = "NA"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_raw_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read headered CSV into ``schema``, keeping null, '' and '-unknown-' apart.

    ``NA`` gives null in every column; an empty field gives '' in text
    columns and null in number columns. Text is never trimmed. Numbers are
    parsed exactly from their text (a 64-bit integer stays exact). Quoted
    values may hold line breaks; a file of over ``part_bytes`` is still read
    by several tasks.
    """
    options = {
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    records = read_csv_records(spark, paths, part_bytes)
    raw = records.select(F.from_csv("record", _text_schema(schema).toDDL(), options).alias("row")).select("row.*")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            # The reader turns an empty field into null; a missing value is 'NA'.
            cols.append(F.when(c == NA_TEXT, F.lit(None).cast("string")).otherwise(F.coalesce(c, F.lit(""))).alias(field.name))
        else:
            text = F.when((c == NA_TEXT) | (c == ""), None).otherwise(c)
            cols.append(text.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_raw_users(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both user files stacked, with ``source`` naming the table; test rows get a null label."""
    test_schema = T.StructType([f for f in USERS_SCHEMA.fields if f.name != "country_destination"])
    train = read_raw_csv(spark, train_path, USERS_SCHEMA)
    test = read_raw_csv(spark, test_path, test_schema).withColumn("country_destination", F.lit(None).cast("string"))
    return train.select(F.lit("train_users").alias("source"), "*").unionByName(
        test.select(F.lit("test_users").alias("source"), "*")
    )


def read_raw_sessions(spark: SparkSession, path: str) -> DataFrame:
    return read_raw_csv(spark, path, SESSIONS_SCHEMA)


def write_ranked_csv(ranked: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write (id, country) CSV with an ``id,country`` header in every file.

    Rows are hash-partitioned by id and sorted by (id, rank) within each
    partition, so a user's lines sit together, in rank order, in one file.
    Values are quoted only when they hold a comma, quote or line break.
    """
    n = partitions or ranked.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        ranked.repartition(int(n), "id")
        .sortWithinPartitions("id", "rank")
        .select("id", "country")
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_back_ranked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse written ranked CSV back into (file, line_no, id, country).

    ``line_no`` rises with the rows of a file. Quoted line breaks are part of a value,
    so a file is parsed by one task, row by row; it is never held as a whole.
    """
    rows = (
        spark.read.schema("id string, country string")
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return rows.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line_no"), "id", "country")


def import_raw_csv(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    sessions_csv: str,
    out_folder: str,
    holidays: DataFrame | None = None,
    holdout: DataFrame | None = None,
) -> str:
    """Read the raw user and click-log CSV files and write the Parquet tables the jobs read.

    Writes ``train_users``, ``test_users`` and ``sessions`` (and the optional
    ``holidays`` and ``holdout_labels`` tables) as ``<name>.parquet`` folders
    in ``out_folder``, which must not exist yet. Returns ``out_folder``.
    """
    test_schema = T.StructType([f for f in USERS_SCHEMA.fields if f.name != "country_destination"])
    out = out_folder.rstrip("/")
    tables = {
        "train_users": read_raw_csv(spark, train_csv, USERS_SCHEMA),
        "test_users": read_raw_csv(spark, test_csv, test_schema),
        "sessions": read_raw_csv(spark, sessions_csv, SESSIONS_SCHEMA),
    }
    if holidays is not None:
        tables["holidays"] = holidays
    if holdout is not None:
        tables["holdout_labels"] = holdout
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return out

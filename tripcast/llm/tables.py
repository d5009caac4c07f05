"""Intermediate tables of the operators, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripcast.session import run_folder


def saved(df: DataFrame, name: str, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder, in subfolders per value of ``by``, and read it back.

    Later steps then start from stored rows: work is not repeated, and a lost
    executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Records of large CSV files, read by many tasks per file.

A quoted value may hold line breaks, so a line break alone doesn't tell
where a record ends. Spark's reader then parses each file in one task. Here
the lines of a file are read in parts. A first scan notes for each part
whether a quoted value is open at its end, once supposing that the part
begins outside quotes and once that it begins inside. Following these notes
from part to part shows how each one really begins. A second scan joins the
lines of each record; the few records cut by the border of two parts are put
together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_BYTES = 32 * 1024 * 1024

# Complete fields, then one whose quotes are still open where the line ends.
# A quote opens a value only as its first character; two quotes stand for one.
_OPEN_AT_END = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+')


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted value is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return is_open
    return _OPEN_AT_END.fullmatch('"' + line if is_open else line) is not None


def _part_ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(file, start, if_closed, if_open) per part; lines without quotes come as null."""
    part, ends = None, (False, True)

    def note() -> pd.DataFrame:
        return pd.DataFrame([(*part, *ends)], columns=["file", "start", "if_closed", "if_open"])

    for batch in batches:
        for key, lines in batch.groupby(["file", "start"], sort=False)["value"]:
            if key != part:
                if part is not None:
                    yield note()
                part, ends = key, (False, True)
            for line in lines.dropna():
                ends = open_after(line, ends[0]), open_after(line, ends[1])
    if part is not None:
        yield note()


def _begun_inside(parts: pd.DataFrame) -> pd.DataFrame:
    """The parts of one file that begin inside a quoted value."""
    inside, found = False, []
    for part in parts.sort_values("start").itertuples():
        if inside:
            found.append((part.file, part.start))
        inside = part.if_open if inside else part.if_closed
    return pd.DataFrame(found, columns=["file", "start"])


def _joined_lines(inside: set[tuple[str, int]]):
    """Lines to records: ``piece`` is null for a whole record, 1 for one that
    goes on in the next part and 0 for what goes on from the part before."""

    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, is_open, continued, first = None, [], False, False, False

        def rest() -> list[tuple]:
            return [(*part, first, 0 if continued else 1, "\n".join(held))] if held else []

        for batch in batches:
            rows: list[tuple] = []
            for key, lines in batch.groupby(["file", "start"], sort=False)["value"]:
                if key != part:
                    rows += rest()
                    part, held, is_open = key, [], key in inside
                    continued, first = is_open, key[1] == 0
                if not is_open and not lines.str.contains('"', regex=False).any():
                    yield _frame({"first": [first] + [False] * (len(lines) - 1), "record": lines.to_numpy()})
                    first = False
                    continue
                for line in lines:
                    held.append(line)
                    is_open = open_after(line, is_open)
                    if not is_open:
                        rows.append((*part, first, 0 if continued else None, "\n".join(held)))
                        held, continued, first = [], False, False
            yield _frame(rows)
        yield _frame(rest())

    return join


def _frame(rows: list[tuple] | dict) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["file", "start", "first", "piece", "record"])
    return frame.astype({"start": "Int64", "piece": "Int32"})


def read_csv_records(spark: SparkSession, paths: str | list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """(record): the text of every record but each file's first, the header.

    Records end with a line feed, or a carriage return and a line feed, outside
    quotes; empty ones are left out. A quote that is never closed makes the rest of its file one
    record. Only the parts that begin inside a quoted value come to the driver:
    at most one short row per ``part_bytes`` of input.
    """
    # Both scans must cut files alike, whatever cores the cluster has at the time.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    lines = (
        reader.read.option("lineSep", "\n")
        .text(paths)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    )
    ends = lines.withColumn("value", F.when(F.col("value").contains('"'), F.col("value"))).mapInPandas(
        _part_ends, "file string, start long, if_closed boolean, if_open boolean"
    )
    begun_inside = ends.groupBy("file").applyInPandas(_begun_inside, "file string, start long")
    inside = {(r["file"], r["start"]) for r in begun_inside.collect()}

    pieces = lines.mapInPandas(_joined_lines(inside), "file string, start long, first boolean, piece int, record string")
    if not inside:
        # Only a quote that is never closed leaves a piece then.
        records = pieces.select("first", "record")
    else:
        in_order = Window.partitionBy("file").orderBy("start", "piece")
        cut = pieces.where(F.col("piece").isNotNull()).withColumn("number", F.sum("piece").over(in_order))
        joined = cut.groupBy("file", "number").agg(
            F.max("first").alias("first"), F.array_sort(F.collect_list(F.struct("start", "piece", "record"))).alias("pieces")
        )
        whole = pieces.where(F.col("piece").isNull()).select("first", "record")
        records = whole.unionByName(joined.select("first", F.array_join("pieces.record", "\n").alias("record")))
    return records.where(~F.col("first")).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")

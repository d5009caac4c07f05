import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.csv_io import read_raw_csv
from tripcast.sources.csv_records import open_after, read_csv_records

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "note", "place")])


@pytest.mark.parametrize(
    ("line", "was_open", "is_open"),
    [
        ("a,b", False, False),
        ("a,b", True, True),
        ('a,"b', False, True),
        ('a,"b', True, False),
        ('5" pipe,b', False, False),
        ('"a"",b', False, True),
        ('"a""",b', False, False),
        ('end","next', True, True),
        ('""', True, True),
        ('"', True, False),
        ('"' + '""' * 100_000, False, True),
    ],
)
def test_open_quotes_at_the_end_of_a_line(line, was_open, is_open):
    assert open_after(line, was_open) is is_open


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_in_parts_value_for_value(spark, tmp_path, line_end):
    # Made-up notes with line breaks, quotes and commas; some are longer than several parts.
    rng = random.Random(5)
    bits = ["word", "two\nlines", 'a "quoted" one', ",", "\n\n", '"', "é", "x" * 300]
    rows = [(str(i), "".join(rng.choices(bits, k=rng.randint(1, 5))), rng.choice(["", "-unknown-", ' 5" pipe'])) for i in range(3000)]
    rows[1500] = ("1500", "long\n" * 20_000, "here")
    path = tmp_path / "notes.csv"
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([("id", "note", "place"), *rows])
    got = read_raw_csv(spark, str(path), SCHEMA, part_bytes=20_000)
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    tasks = read_csv_records(spark, str(path), part_bytes=20_000).select(F.spark_partition_id()).distinct().count()
    assert tasks > 10


def test_unquoted_quotes_blank_lines_and_files_without_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note,place\n1,5" pipe,x\n\n2,NA,y\n')
    (tmp_path / "b.csv").write_text("id,note,place\n")
    (tmp_path / "c.csv").write_text("")
    got = read_raw_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, got.collect())) == [("1", '5" pipe', "x"), ("2", None, "y")]

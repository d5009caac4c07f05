import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripcast.sources.csv_io import SESSIONS_SCHEMA, read_back_ranked_csv, read_raw_sessions, write_ranked_csv
from tripcast.sources.storage import save_and_reload

# Made-up click rows with the awkward cases: null, '', '-unknown-', text
# with commas, quotes, surrounding white space and a line break.
ODD_SESSIONS = [
    ("u1", "search", "", "-unknown-", "iPhone", 1.0),
    ("u1", "search ", None, "a,b", "Mac Desktop", None),
    ("u1", " Search", "view", 'say "hi"', "-unknown-", 0.1 + 0.2),
    ("u2", "x" * 5000, "click", "two\nlines", None, 12345678901.0),
    (None, "book", "submit", "", "", 3.0),
    ("u2", "x" * 5000, "click", "two\nlines", None, 12345678901.0),
]


def test_raw_csv_keeps_null_empty_and_unknown_apart(spark, tmp_path):
    path = str(tmp_path / "sessions.csv")
    header = ",".join(f.name for f in SESSIONS_SCHEMA.fields)

    def field(v):
        if v is None:
            return "NA"
        s = repr(v) if isinstance(v, float) else v
        return '"' + s.replace('"', '""') + '"' if any(ch in s for ch in ',"\n') else s

    with open(path, "w") as out:
        out.write(header + "\n")
        for row in ODD_SESSIONS:
            out.write(",".join(field(v) for v in row) + "\n")
    got = sorted((tuple(r) for r in read_raw_sessions(spark, path).collect()), key=repr)
    assert got == sorted(ODD_SESSIONS, key=repr)


def test_parquet_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ODD_SESSIONS, SESSIONS_SCHEMA)
    back = save_and_reload(spark, df, str(tmp_path / "t"))
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_SESSIONS, key=repr)


def test_ranked_csv_keeps_each_user_together_and_in_order(spark, tmp_path):
    rows = [(f"u{i}", r, c) for i in range(40) for r, c in enumerate(["NDF", " US ", "a,b", 'q"t', "two\nlines"], start=1)]
    ranked = spark.createDataFrame(rows, "id string, rank int, country string")
    path = str(tmp_path / "res_v1")
    write_ranked_csv(ranked, path, partitions=4)
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as f:
                assert f.readline() == "id,country\n"
    lines = read_back_ranked_csv(spark, path)
    w = Window.partitionBy("file", "id").orderBy("line_no")
    pos = lines.select("id", F.row_number().over(w).alias("rank"), "country", "file")
    assert sorted((r["id"], r["rank"], r["country"]) for r in pos.collect()) == sorted(rows)
    assert pos.groupBy("id").agg(F.count_distinct("file").alias("f")).where("f > 1").count() == 0

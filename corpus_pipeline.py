"""From raw documents to training sequences: language, toxicity, near duplicates, packing.

Each stage takes what the one before it kept. Its result is written to the shared
checkpoint folder and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.languages import UNKNOWN, fit_languages, identify_languages
from tripcast.llm.near_duplicates import near_duplicates
from tripcast.llm.packing import pack_documents, read_vocabulary
from tripcast.llm.tables import saved
from tripcast.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity, wordless_toxicity


def _wrap(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that no name can clash with a new column."""
    return docs.select("text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("document"))


def _unwrap(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, such as empty ones. A document's source counts as its host.

    Without any document whose language is known, nothing can be told apart and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    rows = _wrap(docs).withColumns({"declared": F.lit(None).cast("string"), "host": F.col("document.source")})
    return _unwrap(identify_languages(rows, model).where(F.col("language") != UNKNOWN), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the stored labels, marks.

    With few labels no word may be known as toxic; then a text has nothing against it and stays.
    """
    weights = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    limit = max(TOXIC_FROM, wordless_toxicity(weights) + 1e-6)
    return _unwrap(score_toxicity(_wrap(docs), weights).where(F.col("toxicity") < limit), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares at least 0.8 of its five-word shingles.

    It is the one with the smallest doc_id. Rows are told apart by a key of their own, as
    doc_ids may be null or stored twice.
    """
    rows = saved(_wrap(docs).withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id")).join(groups, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    kept = ids.groupBy("component_id").agg(first).select("first.row")
    return _unwrap(rows.join(kept, "row", "left_semi"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

"""Ranking classes per row and scoring rankings against true labels.

Top-k works inside each row on an array of class scores (no shuffle);
decoding maps indices through the small label dictionary; evaluation joins
one row per user to the truth table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_indices(scores: str | Column, k: int) -> Column:
    """Indices of the k largest scores, best first; equal scores keep index order."""
    s = F.col(scores) if isinstance(scores, str) else scores
    ranked = F.array_sort(
        F.transform(s, lambda v, i: F.struct((F.lit(0.0) - v.cast("double") + F.lit(0.0)).alias("neg"), i.alias("idx")))
    )
    return F.slice(F.transform(ranked, lambda e: e["idx"]), 1, k)


def decode_labels(indices: str | Column, labels: Sequence[str]) -> Column:
    """Class indices to label text; an index outside the dictionary raises an error."""
    idx = F.col(indices) if isinstance(indices, str) else indices
    dictionary = F.array(*[F.lit(x) for x in labels])
    size = len(labels)
    return F.transform(
        idx,
        lambda i: F.when((i >= 0) & (i < size), F.element_at(dictionary, i + 1)).otherwise(
            F.raise_error(F.concat(F.lit("class index outside the label dictionary: "), i.cast("string")))
        ),
    )


def long_format(df: DataFrame, id_column: str, list_column: str, value_name: str = "country") -> DataFrame:
    """One row per (id, position) with 1-based ``rank``."""
    return df.select(id_column, F.posexplode(list_column).alias("pos", value_name)).select(
        id_column, (F.col("pos") + 1).cast("int").alias("rank"), value_name
    )


def ndcg_gains(ranked: DataFrame, truth: DataFrame, id_column: str = "id", label: str = "country_destination",
               k: int = 5) -> DataFrame:
    """Per truth row: gain 1/log2(rank+1) at the true label's rank (0 past k or unranked),
    and whether rank 1 is wrong."""
    hits = ranked.where(F.col("rank") <= k).select(
        id_column, F.col("country").alias("_c"), F.col("rank").alias("_r")
    )
    joined = truth.join(hits, (truth[id_column] == hits[id_column]) & (truth[label] == hits["_c"]), "left").select(
        truth["*"], "_r"
    )
    top1 = ranked.where(F.col("rank") == 1).select(F.col(id_column).alias("_id1"), F.col("country").alias("_top1"))
    with_top = joined.join(top1, joined[id_column] == top1["_id1"], "left")
    return with_top.select(
        truth.columns
        + [
            F.coalesce(F.lit(1.0) / F.log2(F.col("_r") + 1), F.lit(0.0)).alias("gain"),
            F.coalesce(F.col("_top1") != F.col(label), F.lit(True)).cast("int").alias("wrong"),
        ]
    )


def prior_order(labelled: DataFrame, label: str) -> list[str]:
    """Labels by decreasing count, equal counts in ascending text order (small: one row per class)."""
    rows = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return [r[label] for r in sorted(rows, key=lambda r: (-r["count"], r[label]))]

"""Correlation of every pair of columns over the rows where both have a value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ["sum_a", "sum_b", "squares_a", "squares_b", "products"]
_RANGES = ["low_a", "high_a", "low_b", "high_b"]


def _pair_sums(centers: np.ndarray):
    """Per task, one row of counts, sums and ranges for each pair of columns."""
    width = len(centers)
    a, b = np.triu_indices(width, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, sums, squares, products = (np.zeros((width, width)) for _ in range(4))
        # low[i, j] is the smallest value of column i where column j has one too.
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - centers
            present = ~np.isnan(x)
            filled, weight = np.where(present, x, 0.0), present.astype(float)
            shared += weight.T @ weight
            sums += filled.T @ weight
            squares += (filled**2).T @ weight
            products += filled.T @ filled
            # Columns that miss the same rows share one pass.
            alike: dict[bytes, list[int]] = {}
            for j in range(width):
                alike.setdefault(present[:, j].tobytes(), []).append(j)
            smallest, largest = np.where(present, x, np.inf), np.where(present, x, -np.inf)
            for columns in alike.values():
                rows = present[:, columns[0]]
                low[:, columns] = np.minimum(low[:, columns], smallest[rows].min(axis=0, initial=np.inf)[:, None])
                high[:, columns] = np.maximum(high[:, columns], largest[rows].max(axis=0, initial=-np.inf)[:, None])
        values = [sums[a, b], sums[b, a], squares[a, b], squares[b, a], products[a, b], low[a, b], high[a, b], low[b, a], high[b, a]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(shared[a, b].astype(np.int64)), *map(pa.array, values)],
            ["a", "b", "n", *_SUMS, *_RANGES],
        )

    return run


def pairwise_correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """Return (feature_a, feature_b, users, correlation) for each pair of numeric ``columns``.

    ``users`` counts the rows where both have a value; NaN counts as missing. The
    Pearson correlation covers exactly these rows. It is null when there are none or
    when one of the two columns is constant among them.

    Each task sends one row a pair, whatever it read. Values are taken relative to the
    column's median, so that a single huge value doesn't blur pairs that lack its row.
    """
    names = sorted(set(columns), key=lambda c: c.encode())
    table = table.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in names])
    medians = table.approxQuantile(names, [0.5], 0.01) if names else []
    centers = np.array([m[0] if m else 0.0 for m in medians])
    fields = ", ".join(f"{c} double" for c in _SUMS + _RANGES)
    sums = (
        table.mapInArrow(_pair_sums(centers), f"a int, b int, n long, {fields}")
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            *[F.sum(c).alias(c) for c in _SUMS],
            *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _RANGES],
        )
    )
    spread = lambda s: F.col("n") * F.col(f"squares_{s}") - F.col(f"sum_{s}") ** 2
    ratio = (F.col("n") * F.col("products") - F.col("sum_a") * F.col("sum_b")) / (F.sqrt(spread("a")) * F.sqrt(spread("b")))
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread("a") > 0) & (spread("b") > 0)
    name = lambda i: F.element_at(F.array(*map(F.lit, names)), F.col(i) + 1)
    return sums.select(
        name("a").alias("feature_a"),
        name("b").alias("feature_b"),
        F.col("n").alias("users"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation"),
    )

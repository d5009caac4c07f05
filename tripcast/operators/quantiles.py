"""Approximate quantiles of many numeric columns in one pass.

Every task counts the values of each column, batch by batch. Where a column has too many
distinct values, the counts are thinned to points that lie evenly by rank. Summaries are merged
sixteen at a time, so each row is thinned a few times only, however many rows there are. Last, the
summaries of all tasks are merged, one group per column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summaries merged at a time.
MERGED = 16
# Times that a row is thinned at most: once per level of merges.
THINNED = 6


def merge(summaries: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and their counts, from several such pairs."""
    values, place = np.unique(np.concatenate([v for v, _ in summaries]), return_inverse=True)
    return values, np.bincount(place, weights=np.concatenate([n for _, n in summaries]), minlength=len(values))


def thin(values: np.ndarray, counts: np.ndarray, points: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``points`` of the values, twice as many at most; each also counts those left out just before it.

    A value that holds more than its share of the rows stays.
    """
    if len(values) <= points:
        return values, counts
    ends = np.cumsum(counts)
    piece = np.ceil(ends * (points / ends[-1]))
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True) | (counts * points > ends[-1]))
    return values[last], np.diff(ends[last], prepend=0.0)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float], error: float, few: int = 0, apart: dict[str, float] | None = None
) -> dict[str, tuple[list[float] | None, list[float], float | None]]:
    """Column -> (its distinct values if at most ``few``, quantiles at ``shares``, smallest value above the one set apart).

    Ranks are off by at most ``error`` x rows. Null and NaN don't count, nor does a column's value in ``apart``.
    Columns without a value are left out.
    """
    columns, width = list(columns), len(columns)
    points = max(int(np.ceil(THINNED / error)), few + 1)
    skipped = np.array([(apart or {}).get(c, np.nan) for c in columns])

    def summarise(batches):
        levels: list[list[list]] = [[[]] for _ in columns]
        whole, above = np.ones(width, dtype=bool), np.full(width, np.inf)

        def add(j: int, values: np.ndarray, counts: np.ndarray, level: int = 0) -> None:
            whole[j] &= len(values) <= points
            if level == len(levels[j]):
                levels[j].append([])
            levels[j][level].append(thin(values, counts, points))
            if len(levels[j][level]) == MERGED:
                full, levels[j][level] = levels[j][level], []
                add(j, *merge(full), level + 1)

        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for j, x in enumerate(np.ascontiguousarray(rows.T)):
                values, counts = np.unique(x[~np.isnan(x)], return_counts=True)
                if not np.isnan(skipped[j]):
                    higher = np.searchsorted(values, skipped[j], side="right")
                    above[j] = min([above[j], *values[higher:higher + 1]])
                    other = values != skipped[j]
                    values, counts = values[other], counts[other]
                if len(values):
                    add(j, values, counts.astype(np.float64))
        found = [(j, merge(parts)) for j in range(width) if (parts := [part for level in levels[j] for part in level])]
        if found:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([j for j, _ in found], pa.int32()),
                    pa.array([v for _, (v, _) in found], pa.list_(pa.float64())),
                    pa.array([n for _, (_, n) in found], pa.list_(pa.float64())),
                    pa.array([bool(whole[j]) for j, _ in found]),
                    pa.array([float(above[j]) for j, _ in found]),
                ],
                names=["place", "vals", "counts", "whole", "above"],
            )

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge(list(zip(parts["vals"], parts["counts"])))
        ends = np.cumsum(counts)
        at = np.searchsorted(ends, np.asarray(shares) * ends[-1] - 1e-6)
        distinct = values.tolist() if parts["whole"].all() and len(values) <= few else None
        return pd.DataFrame({"place": parts["place"].iloc[:1].to_list(), "few": [distinct], "quantiles": [values[at].tolist()],
                             "above": [parts["above"].min()]})

    rows = df.select(F.array(*[F.col(c).cast("double") for c in columns]))
    summaries = rows.mapInArrow(summarise, "place int, vals array<double>, counts array<double>, whole boolean, above double")
    merged = summaries.groupBy("place").applyInPandas(combine, "place int, few array<double>, quantiles array<double>, above double")
    return {columns[r["place"]]: (r["few"], r["quantiles"], r["above"] if np.isfinite(r["above"]) else None) for r in merged.collect()}

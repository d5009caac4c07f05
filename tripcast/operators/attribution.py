"""What each feature adds to a boosted-tree model's preference for one class over another.

Contributions are Shapley values (Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles", 2018). A set of features is worth what the trees give when
splits on these features follow the row and every other split averages both sides, weighted by
the training rows' hessian sums. Under that rule a leaf counts by a product with one factor
per feature on its path: 1 or 0 as the row keeps to the path or not if the feature is in the set, else
the share of the path's weight. The Shapley value of such a product is an integral of a polynomial,
which a few Gauss-Legendre points give exactly, so the work grows with the path's length only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripcast.operators.boosting import BoostedTreesModel, Tree

# Entry of the value of the empty set, beside those of features.
BASE = "(base)"
# Most cells (rows x leaves x path features) held at once.
CELLS = 2_000_000


def split_features(model: BoostedTreesModel) -> list[int]:
    """Indices of the features that some tree splits on, in feature order."""
    return sorted({f for trees in model.trees for t in trees for f in t.feature if f >= 0})


def _paths(tree: Tree) -> list[tuple[float, dict]]:
    """Per leaf: its value, and per feature on its path (lowest value, upper bound or NaN, missing fits, weight share)."""
    found, waiting = [], [(0, {})]
    while waiting:
        node, path = waiting.pop()
        f = tree.feature[node]
        if f < 0:
            found.append((tree.value[node], path))
            continue
        sides = (tree.left[node], tree.right[node])
        covers = [tree.cover[side] for side in sides]
        for side, cover in zip(sides, covers):
            low, high, missing, share = path.get(f, (-np.inf, np.nan, True, 1.0))
            if side == sides[0]:
                high, missing = np.fmin(high, tree.threshold[node]), missing and tree.missing_left[node]
            else:
                low, missing = max(low, tree.threshold[node]), missing and not tree.missing_left[node]
            waiting.append((side, path | {f: (low, high, missing, share * cover / sum(covers))}))
    return found


class _ClassLeaves:
    """All leaves of a class as arrays (path place, leaf). Shorter paths are filled up with a feature that changes nothing."""

    def __init__(self, trees: list[Tree], used: list[int]):
        leaves = [leaf for tree in trees for leaf in _paths(tree)]
        depth = max((len(path) for _, path in leaves), default=0)
        self.value = np.array([value for value, _ in leaves])
        shape = (depth, len(leaves))
        self.feature = np.full(shape, -1)
        self.low, self.high = np.full(shape, -np.inf), np.full(shape, np.nan)
        self.missing, self.share = np.ones(shape, bool), np.ones(shape)
        for i, (_, path) in enumerate(leaves):
            for j, (f, condition) in enumerate(path.items()):
                self.feature[j, i] = f
                self.low[j, i], self.high[j, i], self.missing[j, i], self.share[j, i] = condition
        self.base = float((self.value * self.share.prod(axis=0)).sum())
        points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
        self.points, self.weights = (points + 1) / 2, weights / 2
        # Path places ordered by feature, so that each feature's parts can be added up in one go.
        real = np.flatnonzero(self.feature.ravel() >= 0)
        self.order = real[np.argsort(self.feature.ravel()[real], kind="stable")]
        features, self.starts = np.unique(self.feature.ravel()[self.order], return_index=True)
        self.columns = np.searchsorted(used, features)

    def contributions(self, x: np.ndarray, width: int) -> np.ndarray:
        """Shapley values of the class's margin, (row, used feature), and the base in the last column."""
        out = np.zeros((len(x), width + 1))
        out[:, width] = self.base
        if not len(self.order):
            return out
        step = max(1, CELLS // self.share.size)
        for a in range(0, len(x), step):
            values = x[a : a + step, self.feature]
            fits = np.where(np.isnan(values), self.missing, (values >= self.low) & ~(values >= self.high))
            total = np.zeros(fits.shape)
            for t, weight in zip(self.points, self.weights):
                factors = self.share * (1 - t) + fits * t
                total += weight * factors.prod(axis=1, keepdims=True) / factors
            total *= (fits - self.share) * self.value
            parts = total.reshape(len(total), -1)[:, self.order]
            out[a : a + step, self.columns] = np.add.reduceat(parts, self.starts, axis=1)
        return out


def lead_contributions(model: BoostedTreesModel, rows: DataFrame, features: str, first: str, second: str, out: str) -> DataFrame:
    """Append what speaks for class ``first`` rather than ``second`` (both indices), as array<double>.

    One entry per feature of ``split_features`` and, last, that of the empty set. They add up to
    ln(probability of ``first``) - ln(probability of ``second``). Missing values are followed as in scoring.
    """
    used, k, width = split_features(model), model.num_classes, len(model.features)
    leaves = [_ClassLeaves([t for trees in model.trees for t in trees[c::k]], used) for c in range(k)]
    schema = T.StructType([*rows.schema, T.StructField(out, T.ArrayType(T.DoubleType(), False))])
    arrow = to_arrow_schema(schema)
    at = [rows.columns.index(c) for c in (features, first, second)]

    def explain(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column(at[0]).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            lead = np.zeros((len(x), len(used) + 1))
            for column, sign in ((at[1], 1), (at[2], -1)):
                classes = batch.column(column).to_numpy(zero_copy_only=False)
                for c in np.unique(classes):
                    mine = np.flatnonzero(classes == c)
                    lead[mine] += sign * leaves[c].contributions(x[mine], len(used))
            offsets = np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, lead.ravel())], schema=arrow)

    return rows.mapInArrow(explain, schema)

"""Multiclass gradient-boosted trees trained as Spark jobs.

Softmax boosting over histogram-binned features with missing values, after
Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (KDD 2016):

1. Each feature is cut once at approximate quantiles (one sketch pass over
   all features) and the training table is binned and written, so every
   later pass reads small integer bins.
2. Each round starts from the cached margins of the round before, to which
   only the newest trees are added. Every ``MARGIN_ROUNDS`` rounds they are
   computed anew from the binned table, which bounds the lineage. Per class: p = softmax(margin), g = p - y, h = 2p(1 - p).
3. All K class trees of a round grow together, one level per Spark job:
   every partition sums g and h into histograms per (class, node, feature,
   bin) with numpy. Rows are cached in blocks of arrays, as an RDD: a level's
   job is short, so planning a query for each would take longer than the job. Only values outside a feature's most
   common bin are added up; that bin is what remains of the node's total,
   so sparse features cost little. The histograms are reduced per
   (class, node) on executors, which also choose the best split, so only
   one small row per (class, node) reaches the driver. Reduced histograms
   of large tables are kept for a level: of two siblings only the one with
   the smaller hessian sum is added up from rows, and the other is what its
   parent holds beyond it.
4. A split's gain is G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) -
   G^2/(H+lambda); missing values try both sides; both children need a
   hessian sum of at least ``min_child_weight``. Leaves are worth
   -eta * G / (H + lambda).
5. Rows are subsampled per (row, round, class) by hashing the row key, so
   the draw does not depend on partitioning. Each tree may also be limited
   to a random share of the features. A round may grow several trees per
   class, each on rows of its own, and add their average.
6. The trees are saved after every round; a stopped run resumes from the
   last completed round.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import uuid
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators.quantiles import column_quantiles
from tripcast.sources.storage import read_text, write_text_once

MISSING_BIN = -1
# Features per histogram reduce group: a group holds one partial histogram
# of this many features per training partition.
FEATURE_BLOCK = 64
# Fewest training rows worth one histogram task.
MIN_ROWS_PER_TASK = 1_000
# Rows per block: what is made from one should fit into a core's cache.
BLOCK_ROWS = 2_048
# Rows per task from which adding up one of two siblings saves more time than keeping histograms for it takes.
SUBTRACTED_ROWS = 40_000
# Rounds whose margins build on one another before they are computed anew.
MARGIN_ROUNDS = 10
_HESS_FLOOR = 1e-16
_SPLIT_EPS = 1e-6


@dataclass
class BoostParams:
    eta: float = 0.3
    max_depth: int = 6
    min_child_weight: float = 1.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    gamma: float = 0.0
    reg_lambda: float = 1.0
    num_rounds: int = 10
    seed: int = 0
    max_bins: int = 32
    sketch_error: float = 0.005
    # Trees per class and round; their average counts.
    parallel_trees: int = 1
    # Largest size of a leaf's value before the learning rate; 0 sets no bound.
    max_leaf: float = 0.0

    def key(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    def leaf_value(self, g: float, h: float) -> float:
        """What a leaf with these gradient and hessian sums adds to the margin."""
        value = -g / (h + self.reg_lambda)
        if self.max_leaf:
            value = min(max(value, -self.max_leaf), self.max_leaf)
        return self.eta * value / self.parallel_trees


@dataclass
class Tree:
    """One regression tree in flat arrays; node 0 is the root."""

    feature: list = field(default_factory=lambda: [-1])
    split_bin: list = field(default_factory=lambda: [0])
    threshold: list = field(default_factory=lambda: [0.0])
    missing_left: list = field(default_factory=lambda: [False])
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [0.0])
    gain: list = field(default_factory=lambda: [0.0])
    cover: list = field(default_factory=lambda: [0.0])

    def add_children(self) -> tuple[int, int]:
        ids = []
        for _ in range(2):
            ids.append(len(self.feature))
            self.feature.append(-1)
            self.split_bin.append(0)
            self.threshold.append(0.0)
            self.missing_left.append(False)
            self.left.append(-1)
            self.right.append(-1)
            self.value.append(0.0)
            self.gain.append(0.0)
            self.cover.append(0.0)
        return ids[0], ids[1]

    def arrays(self) -> dict:
        return {
            "feature": np.asarray(self.feature, dtype=np.int64),
            "split_bin": np.asarray(self.split_bin, dtype=np.int64),
            "threshold": np.asarray(self.threshold, dtype=np.float64),
            "missing_left": np.asarray(self.missing_left, dtype=bool),
            "left": np.asarray(self.left, dtype=np.int64),
            "right": np.asarray(self.right, dtype=np.int64),
            "value": np.asarray(self.value, dtype=np.float64),
        }

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, d: dict) -> "Tree":
        return cls(**d)


# numpy kernels (run inside Spark tasks) -----------------------------------

def _leaves(t: dict, x: np.ndarray, goes_left) -> np.ndarray:
    """Leaf of every row of ``x``; ``goes_left`` tells by the rows' values at their nodes, and the nodes."""
    n, width = x.shape
    node = np.zeros(n, dtype=np.int64)
    leaf = t["feature"] < 0
    # A leaf's children are the leaf itself, so rows may take further steps there.
    feature, itself = np.where(leaf, 0, t["feature"]), np.arange(len(leaf))
    children = np.stack([np.where(leaf, itself, t["right"]), np.where(leaf, itself, t["left"])], axis=1).ravel()
    flat, first = x.ravel(), np.arange(n) * width
    while not leaf.take(node).all():
        node = children.take(2 * node + goes_left(flat.take(first + feature.take(node)), node))
    return node


def _leaf_by_bins(t: dict, bins: np.ndarray) -> np.ndarray:
    split, missing_left = t["split_bin"].astype(bins.dtype), t["missing_left"]
    # A missing value's bin lies below all others.
    return _leaves(t, bins, lambda b, node: (b <= split.take(node)) & ((b != MISSING_BIN) | missing_left.take(node)))


def _leaf_by_values(t: dict, x: np.ndarray) -> np.ndarray:
    threshold, missing_left = t["threshold"], t["missing_left"]
    return _leaves(t, x, lambda v, node: (v < threshold.take(node)) | (np.isnan(v) & missing_left.take(node)))


def _softmax(m: np.ndarray) -> np.ndarray:
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    x = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return x


def sample_mask(row_hash: np.ndarray, round_: int, cls: int, seed: int, rate: float) -> np.ndarray:
    """Deterministic per-(row, round, class) Bernoulli draw at ``rate``."""
    if rate >= 1.0:
        return np.ones(row_hash.shape[0], dtype=bool)
    with np.errstate(over="ignore"):
        salt = np.uint64((seed * 1_000_003 + round_ * 7_919 + cls * 104_729) & 0xFFFFFFFFFFFFFFFF)
        u = mix64(row_hash.astype(np.int64).view(np.uint64) ^ mix64(np.array([salt]))[0])
    return (u >> np.uint64(11)).astype(np.float64) / float(1 << 53) < rate


def column_mask(width: int, round_: int, cls: int, seed: int, share: float) -> np.ndarray:
    """Features that the tree of a (round, class) may split on: a random ``share`` of them, at least one."""
    allowed = np.ones(width, dtype=bool)
    if share < 1.0:
        order = np.random.default_rng([seed, round_, cls]).permutation(width)
        allowed[order[max(1, round(share * width)):]] = False
    return allowed


def _list_matrix(col: pa.Array, width: int, dtype) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    values = col.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(-1, width)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row; ``ends`` says where each row's part of ``values`` ends, from 0."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(col: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values and ends that ``_packed`` was given."""
    _, offsets, data = col.cast(pa.binary()).buffers()
    ends = np.frombuffer(offsets, np.int32)[col.offset:col.offset + len(col) + 1]
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype, (ends[-1] - ends[0]) // size, ends[0]), (ends - ends[0]) // size


class Cells:
    """Places of all (feature, bin) pairs in one flat histogram; a feature's last one holds missing values."""

    def __init__(self, n_bins: list[int]):
        self.width, self.slots = len(n_bins), max(n_bins) + 1
        self.used = np.arange(self.slots) < np.array(n_bins)[:, None]
        self.used[:, -1] = True
        self.places = np.cumsum(self.used).reshape(self.used.shape) - 1
        self.starts, self.size = self.places[:, 0], int(self.used.sum())
        # Smallest types that hold a bin, missing ones too, and a cell.
        self.bin_type, self.cell_type = np.min_scalar_type(-self.slots), np.min_scalar_type(self.size)

    def of(self, bins: np.ndarray) -> np.ndarray:
        return self.places[np.arange(self.width), np.where(bins == MISSING_BIN, self.slots - 1, bins)]

    def most_common(self, binned: DataFrame) -> tuple[np.ndarray, int]:
        """Each feature's cell that most of the binned rows are in, and the number of rows."""
        def count(batches):
            counts = np.zeros(self.size, dtype=np.int64)
            for batch in batches:
                counts += np.bincount(self.of(_list_matrix(batch.column(0), self.width, np.int16)).ravel(), minlength=self.size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(self.size), pa.int32()), pa.array(counts)], names=["cell", "n"])

        counts = np.zeros(self.size, dtype=np.int64)
        for cell, n in binned.select("bins").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
            counts[cell] = n
        common = np.array([a + np.argmax(counts[a:b]) for a, b in zip(self.starts, [*self.starts[1:], self.size])])
        return common, int(counts.sum()) // self.width


def _margins(trees: list[list[dict]], bins: np.ndarray, k: int) -> np.ndarray:
    m = np.zeros((bins.shape[0], k), dtype=np.float64)
    for round_trees in trees:
        for i, t in enumerate(round_trees):
            m[:, i % k] += t["value"][_leaf_by_bins(t, bins)]
    return m


# Model ----------------------------------------------------------------

def compare_feature_order(stored: list[str], present: list[str]) -> list[tuple[str, str, int | None]]:
    """Mismatches as (feature, missing or extra, stored position); the order of ``present`` is free."""
    known, given = set(stored), set(present)
    missing = [(name, "missing", i) for i, name in enumerate(stored) if name not in given]
    return missing + [(name, "extra", None) for name in present if name not in known]


@dataclass
class BoostedTreesModel:
    labels: list[str]
    features: list[str]
    params: BoostParams
    # Per round, the trees of all classes in label order, once per parallel tree.
    trees: list[list[Tree]]
    cuts: list[list[float]] = field(default_factory=list)

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    def check_input(self, columns) -> None:
        missing = [name for name, status, _ in compare_feature_order(self.features, columns) if status == "missing"]
        if missing:
            raise ValueError(f"input lacks {len(missing)} trained feature(s): {missing[:10]}")

    def predict(self, df: DataFrame, features_col: str = "features", out: str = "probability") -> DataFrame:
        """Append class probabilities (array<double>, label order) per row."""
        arrays = [[t.arrays() for t in rt] for rt in self.trees]
        k, width = self.num_classes, len(self.features)
        out_schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType(), False))])
        col_index = df.columns.index(features_col)

        def score(batches):
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                x = _list_matrix(batch.column(col_index), width, np.float64)
                m = np.zeros((batch.num_rows, k), dtype=np.float64)
                for round_trees in arrays:
                    for i, t in enumerate(round_trees):
                        m[:, i % k] += t["value"][_leaf_by_values(t, x)]
                p = _softmax(m)
                probs = pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), k).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(list(batch.columns) + [probs], schema=out_arrow)

        from pyspark.sql.pandas.types import to_arrow_schema

        out_arrow = to_arrow_schema(out_schema)
        return df.mapInArrow(score, out_schema)

    def node_table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for r, rt in enumerate(self.trees):
            for i, t in enumerate(rt):
                copy, c = divmod(i, self.num_classes)
                for n in range(len(t.feature)):
                    f = t.feature[n]
                    rows.append((r + 1, copy, c, n, int(f), self.features[f] if f >= 0 else None, int(t.split_bin[n]),
                                 float(t.threshold[n]), bool(t.missing_left[n]), int(t.left[n]), int(t.right[n]),
                                 float(t.value[n]), float(t.gain[n]), float(t.cover[n])))
        schema = ("round int, copy int, class int, node int, feature_index int, feature string, split_bin int, threshold double, "
                  "missing_left boolean, left int, right int, value double, gain double, cover double")
        return spark.createDataFrame(rows, schema)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Gain, cover and split count per used feature, each normalised to sum to 1."""
        nodes = self.node_table(spark).where(F.col("feature_index") >= 0)
        per = nodes.groupBy("feature").agg(
            F.sum("gain").alias("gain"), F.sum("cover").alias("cover"), F.count(F.lit(1)).cast("double").alias("frequency")
        )
        totals = per.agg(*[F.sum(c).alias(f"t_{c}") for c in ("gain", "cover", "frequency")])
        return per.crossJoin(F.broadcast(totals)).select(
            "feature",
            (F.col("gain") / F.col("t_gain")).alias("gain"),
            (F.col("cover") / F.col("t_cover")).alias("cover"),
            (F.col("frequency") / F.col("t_frequency")).alias("frequency"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"labels": self.labels, "features": self.features, "params": asdict(self.params), "cuts": self.cuts}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").json(f"{path}/meta")
        self.node_table(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTreesModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        params = BoostParams(**meta["params"])
        nodes = spark.read.parquet(f"{path}/nodes")
        if "copy" not in nodes.columns:  # saved when a round had one tree per class
            nodes = nodes.withColumn("copy", F.lit(0))
        nodes = nodes.orderBy("round", "copy", "class", "node").collect()
        k = len(meta["labels"])
        rounds = max((r["round"] for r in nodes), default=0)
        trees = [[Tree([], [], [], [], [], [], [], [], []) for _ in range(k * params.parallel_trees)] for _ in range(rounds)]
        for r in nodes:
            t = trees[r["round"] - 1][r["copy"] * k + r["class"]]
            t.feature.append(r["feature_index"])
            t.split_bin.append(r["split_bin"])
            t.threshold.append(r["threshold"])
            t.missing_left.append(r["missing_left"])
            t.left.append(r["left"])
            t.right.append(r["right"])
            t.value.append(r["value"])
            t.gain.append(r["gain"])
            t.cover.append(r["cover"])
        return cls(meta["labels"], meta["features"], params, trees, meta["cuts"])


# Training ---------------------------------------------------------------

def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack feature columns, in the given order, into one array<double>; nulls kept."""
    return df.withColumn(out, F.array(*[F.col(f).cast("double") for f in features]))


# Part of the name of stored training state; raise it when the same rows would give other trees.
TRAINER_VERSION = 5


def feature_cuts(df: DataFrame, features: list[str], max_bins: int, error: float) -> list[list[float]]:
    """Cut points per feature; a value equal to a cut lies above it.

    A feature of at most ``max_bins`` distinct values is cut between all of them, however
    rare they are. Any other is cut at approximate quantiles. If one value is so common that it
    covers several of them, it gets a bin of its own and the others are quantiles of the rest.
    """
    found = column_quantiles(df, features, [q / max_bins for q in range(1, max_bins)], error, few=max_bins) if features else {}
    cuts = {n: values[1:] for n, (values, _, _) in found.items() if values is not None}

    many = [n for n in found if n not in cuts]
    if many:
        quantiles = {n: found[n][1] for n in many}
        common = {n: max(sorted(set(q)), key=q.count) for n, q in quantiles.items()}
        shares = [q / (max_bins - 2) for q in range(1, max_bins - 2)]
        rest = column_quantiles(df, many, shares, error, apart=common)
        for n in many:
            _, others, above = rest[n]
            if quantiles[n].count(common[n]) > 1:
                quantiles[n] = [common[n], *others]
            cuts[n] = sorted({*quantiles[n], *([above] if above is not None else [])})
    return [cuts.get(n, []) for n in features]


class BoostedTreesTrainer:
    """Fits a ``BoostedTreesModel`` with resumable, per-round saved state."""

    def __init__(self, params: BoostParams, state_dir: str, partitions: int | None = None, at_once: int = 1):
        """``partitions`` sets how many tasks build histograms; each task sends one
        partial histogram per level, so on a cluster about one per executor is
        right. By default it follows the session's parallelism, of which each of
        ``at_once`` models that are trained at the same time takes a part."""
        if not 0.0 < params.colsample_bytree <= 1.0:
            raise ValueError("colsample_bytree must be above 0 and at most 1")
        if params.parallel_trees < 1 or params.max_leaf < 0:
            raise ValueError("parallel_trees must be at least 1 and max_leaf must not be negative")
        self.params = params
        self.state_dir = state_dir.rstrip("/")
        self.partitions = partitions
        self.at_once = at_once

    def _tasks(self, spark: SparkSession) -> int:
        """Tasks that keep this model's part of the cores busy, with twice as many in all as there are cores."""
        cores = spark.sparkContext.defaultParallelism
        return max(1, min(cores, -(-2 * cores // self.at_once)))

    # state ------------------------------------------------------------------
    def _read_json(self, spark: SparkSession, name: str):
        text = read_text(spark, f"{self.state_dir}/{name}.json")
        return None if text is None else json.loads(text)

    def _write_json(self, spark: SparkSession, name: str, value) -> None:
        write_text_once(spark, f"{self.state_dir}/{name}.json", json.dumps(value))

    def completed_rounds(self, spark: SparkSession) -> int:
        """Rounds whose trees are saved (round files are written once, in order)."""
        done = 0
        while read_text(spark, f"{self.state_dir}/round_{done + 1:04d}.json") is not None:
            done += 1
        return done

    # fitting ----------------------------------------------------------------
    def fit(
        self,
        table: DataFrame,
        features: list[str],
        label_col: str,
        id_col: str,
        labels: list[str],
        on_round=None,
        bins: dict | None = None,
    ) -> BoostedTreesModel:
        """Train on ``table`` (one row per example, label text in ``label_col``).

        ``bins`` (from ``prepare_bins``) lets several settings share one
        binned copy of the same training rows.
        """
        spark = table.sparkSession
        p = self.params
        k, width = len(labels), len(features)
        spec = self._read_json(spark, "spec")
        if spec is None:
            if bins is None:
                bins = self.prepare_bins(table, features, label_col, id_col, labels, self.state_dir)
            elif bins["features"] != features or bins["labels"] != labels:
                raise ValueError("shared bins were made for other features or labels")
            spec = {"features": features, "labels": labels, "cuts": bins["cuts"], "params": p.key(),
                    "binned": bins["binned"]}
            self._write_json(spark, "spec", spec)
            spec = self._read_json(spark, "spec")
        elif spec["features"] != features or spec["labels"] != labels or spec["params"] != p.key():
            raise ValueError(f"state folder {self.state_dir} holds a different model")
        cuts = spec["cuts"]
        n_bins = [len(c) + 1 for c in cuts]
        trees: list[list[Tree]] = []
        for r in range(self.completed_rounds(spark)):
            trees.append([Tree.from_dict(d) for d in self._read_json(spark, f"round_{r + 1:04d}")])
        binned = spark.read.parquet(spec["binned"])
        state = None
        cells = Cells(n_bins)
        common, rows = cells.most_common(binned) if len(trees) < p.num_rounds else (None, 0)
        subtract = rows > SUBTRACTED_ROWS * spark.sparkContext.defaultParallelism
        try:
            for r in range(len(trees), p.num_rounds):
                before = state
                anew = before is None or r % MARGIN_ROUNDS == 0
                state = self._blocks(binned, trees, k, cells, common) if anew else self._with_trees(before, trees[-1], k)
                state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                round_trees = self._grow_round(state, self._tasks(spark), r, k, cells, common, n_bins, cuts, subtract)
                if before is not None:
                    before.unpersist()
                trees.append(round_trees)
                self._write_json(spark, f"round_{r + 1:04d}", [t.to_dict() for t in round_trees])
                if on_round is not None:
                    on_round(r + 1)
        finally:
            if state is not None:
                state.unpersist()
        return BoostedTreesModel(labels, features, p, trees, cuts)

    def prepare_bins(self, table, features, label_col, id_col, labels, folder: str) -> dict:
        """Cut points and a binned copy of the labelled rows, written once under ``folder``."""
        spark = table.sparkSession
        known = read_text(spark, f"{folder}/bins.json")
        if known is not None:
            return json.loads(known)
        p = self.params
        cuts = feature_cuts(table.where(F.col(label_col).isNotNull()), features, p.max_bins, p.sketch_error)
        path = f"{folder.rstrip('/')}/binned-{uuid.uuid4().hex[:12]}"
        self.write_binned(table, features, label_col, id_col, labels, cuts, path)
        write_text_once(spark, f"{folder}/bins.json", json.dumps(
            {"features": features, "labels": labels, "cuts": cuts, "binned": path}))
        return json.loads(read_text(spark, f"{folder}/bins.json"))

    def binned_path(self, spark: SparkSession) -> str:
        """Folder of the binned training rows of this state."""
        return self._read_json(spark, "spec")["binned"]

    def write_binned(self, table, features, label_col, id_col, labels, cuts, path) -> None:
        """Write the labelled rows of ``table`` with every feature cut into bins at ``cuts``."""
        width = len(features)
        index = {lab: i for i, lab in enumerate(labels)}
        src = assemble(table.where(F.col(label_col).isNotNull()), features, "_x").select(
            F.xxhash64(F.col(id_col)).alias("row_hash"),
            F.element_at(F.create_map(*[x for lab, i in index.items() for x in (F.lit(lab), F.lit(i))]), F.col(label_col))
            .cast("int").alias("y"),
            "_x",
        )
        cut_arrays = [np.asarray(c, dtype=np.float64) for c in cuts]
        out_schema = T.StructType(
            [
                T.StructField("row_hash", T.LongType()),
                T.StructField("y", T.IntegerType()),
                T.StructField("bins", T.ArrayType(T.ShortType(), False)),
            ]
        )

        def to_bins(batches):
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                x = np.ascontiguousarray(_list_matrix(batch.column(2), width, np.float64).T)
                b = np.stack([np.searchsorted(cut, col, side="right").astype(np.int16) for cut, col in zip(cut_arrays, x)])
                b[np.isnan(x)] = MISSING_BIN
                b = np.ascontiguousarray(b.T)
                bins = pa.FixedSizeListArray.from_arrays(pa.array(b.ravel(), pa.int16()), width).cast(pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bins], names=["row_hash", "y", "bins"])

        spark = table.sparkSession
        rows = table.where(F.col(label_col).isNotNull()).count()
        parts = self.partitions or max(1, min(self._tasks(spark), -(-rows // MIN_ROWS_PER_TASK)))
        src.mapInArrow(to_bins, out_schema).repartition(parts).write.mode("errorifexists").parquet(path)

    def _blocks(self, binned: DataFrame, trees: list[list[Tree]], k: int, cells: Cells, common: np.ndarray) -> RDD:
        """Binned rows in blocks of arrays: row hashes, labels, bins, cells other than the ``common`` ones, margins of ``trees``."""
        added = [[t.arrays() for t in rt] for rt in trees]

        def pack(batches):
            for batch in (whole.slice(first, BLOCK_ROWS) for whole in batches for first in range(0, whole.num_rows, BLOCK_ROWS)):
                row_hash, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                bins = _list_matrix(batch.column(2), cells.width, np.int16)
                cell = cells.of(bins)
                rare = cell != common
                packed = _packed(cell[rare].astype(cells.cell_type), np.append(0, np.cumsum(rare.sum(axis=1))))
                block = row_hash, y, bins.astype(cells.bin_type), packed, _margins(added, bins, k)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

        return binned.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"]))

    def _with_trees(self, state: RDD, round_trees: list[Tree], k: int) -> RDD:
        """Blocks whose margins also count a further round's trees."""
        added = [[t.arrays() for t in round_trees]]

        def add(block):
            *rows, margins = block
            return *rows, margins + _margins(added, rows[2], k)

        return state.map(add)

    def _grow_round(self, state, tasks, r, k, cells, common, n_bins, cuts, subtract) -> list[Tree]:
        p = self.params
        # Trees are numbered through all classes, once per parallel tree: tree c is of class c % k.
        n_trees = k * p.parallel_trees
        round_trees = [Tree() for _ in range(n_trees)]
        # (tree, node) -> (G, H) for nodes awaiting a split decision.
        active = {(c, 0): None for c in range(n_trees)}
        # (tree, parent) -> (child added up from rows, its sibling). Nodes that stand alone, such as the roots, are their own parent.
        siblings: dict = {(c, 0): (0, None) for c in range(n_trees)}
        kept = None
        # Both children need ``min_child_weight``, so a node below twice as much (but for rounding) stays a leaf.
        splittable = 2 * p.min_child_weight * (1 - 1e-9)
        for depth in range(p.max_depth):
            if not active:
                break
            results, reduced = self._level(state, tasks, round_trees, siblings, kept, subtract and depth + 1 < p.max_depth, r, k, cells, common, n_bins)
            if kept is not None:
                kept.unpersist()
            kept, siblings, next_active = reduced if subtract else None, {}, {}
            for (c, node), stats in active.items():
                t = round_trees[c]
                res = results.get((c, node))
                if res is None:
                    g, h = stats if stats else (0.0, 0.0)
                    t.value[node] = p.leaf_value(g, h)
                    continue
                t.cover[node] = res["H"]
                if not res["found"]:
                    t.value[node] = p.leaf_value(res["G"], res["H"])
                    continue
                f, b = res["feature"], res["bin"]
                t.feature[node] = f
                t.split_bin[node] = b
                t.threshold[node] = float(cuts[f][b])
                t.missing_left[node] = bool(res["missing_left"])
                t.gain[node] = res["gain"]
                left, right = t.add_children()
                t.left[node], t.right[node] = left, right
                sums = {left: (res["GL"], res["HL"]), right: (res["GR"], res["HR"])}
                open_nodes = [n for n, (_, h) in sums.items() if depth + 1 < p.max_depth and h >= splittable]
                if open_nodes and subtract:
                    open_nodes = sorted(sums, key=lambda n: sums[n][1])
                    siblings[c, node] = tuple(open_nodes)
                else:
                    siblings |= {(c, n): (n, None) for n in open_nodes}
                for child, (g, h) in sums.items():
                    t.cover[child] = h
                    if child in open_nodes:
                        next_active[(c, child)] = (g, h)
                    else:
                        t.value[child] = p.leaf_value(g, h)
            active = next_active
        if kept is not None:
            kept.unpersist()
        for (c, node), (g, h) in active.items():
            round_trees[c].value[node] = p.leaf_value(g, h)
        return round_trees

    def _level(self, state, tasks, round_trees, siblings, kept, keep, r, k, cells, common, n_bins) -> tuple[dict, RDD]:
        """Best splits of all nodes of a level by (tree, node), and the reduced histograms behind them.

        ``kept`` holds those of the level before, None at the roots. Histograms are grouped by
        their nodes' parent. Without ``keep`` the result holds none, as no level follows.
        """
        p = self.params
        width, nb, slots, starts, size = cells.width, cells.slots, cells.used, cells.starts, cells.size
        partial = [t.arrays() for t in round_trees]
        positions = {c: sorted(small for (cc, _), (small, _) in siblings.items() if cc == c) for c in range(len(round_trees))}
        group_of = {(c, small): parent for (c, parent), (small, _) in siblings.items()}
        pos_maps = []
        for c in range(len(round_trees)):
            m = np.full(len(round_trees[c].feature), -1, dtype=np.int64)
            for i, n in enumerate(positions[c]):
                m[n] = i
            pos_maps.append(m)
        seed, rate, nodes_by_class = p.seed, p.subsample, positions
        blocks = [(f0, min(f0 + FEATURE_BLOCK, width)) for f0 in range(0, width, FEATURE_BLOCK)]
        edges = [int(starts[f0]) for f0, _ in blocks] + [size]
        columns = [column_mask(width, r, c, seed, p.colsample_bytree) for c in range(len(round_trees))]

        def histograms(state_blocks):
            acc = {c: np.zeros((2, len(nodes) * size)) for c, nodes in nodes_by_class.items() if nodes}
            totals = {c: np.zeros((2, len(nodes_by_class[c]))) for c in acc}
            for row_hash, y, bins, packed, margins in state_blocks:
                at_cell, ends = _unpacked(packed, cells.cell_type)
                at_cell, counts = at_cell.astype(np.int64), np.diff(ends)
                prob = _softmax(margins)
                hess = np.ascontiguousarray(np.maximum(2.0 * prob * (1.0 - prob), _HESS_FLOOR).T)
                prob[np.arange(len(y)), y] -= 1.0
                grad = np.ascontiguousarray(prob.T)
                for c, sums in acc.items():
                    pos = pos_maps[c].take(_leaf_by_bins(partial[c], bins))
                    keep = (pos >= 0) & sample_mask(row_hash, r, c, seed, rate)
                    g, h, n, key = grad[c % k], hess[c % k], counts, at_cell
                    if 2 * np.count_nonzero(keep) < len(keep):
                        rows = np.flatnonzero(keep)
                        g, h, n, pos = g.take(rows), h.take(rows), n.take(rows), pos.take(rows)
                        # Places of these rows' cells: each row's first one, then those after it.
                        key = at_cell.take(np.repeat(ends.take(rows) - np.cumsum(n) + n, n) + np.arange(n.sum()))
                    else:
                        g, h, pos = np.where(keep, g, 0.0), np.where(keep, h, 0.0), np.where(keep, pos, 0)
                    if len(nodes_by_class[c]) > 1:
                        key = key + np.repeat(pos * size, n)
                    for i, values in enumerate((g, h)):
                        sums[i] += np.bincount(key, weights=np.repeat(values, n), minlength=sums.shape[1])
                        totals[c][i] += np.bincount(pos, weights=values, minlength=totals[c].shape[1])
            for c, sums in acc.items():
                for i, n in enumerate(nodes_by_class[c]):
                    if not totals[c][1, i]:
                        continue
                    own = sums[:, i * size:(i + 1) * size]
                    own[:, common] = totals[c][:, i:i + 1] - np.add.reduceat(own, starts, axis=1)
                    np.maximum(own[1], 0.0, out=own[1])  # rounding
                    for b, (e0, e1) in enumerate(zip(edges[:-1], edges[1:])):
                        yield (c, group_of[c, n], b), (False, own[:, e0:e1])

        lam, mcw, gamma = p.reg_lambda, p.min_child_weight, p.gamma
        valid_bins = np.zeros((width, nb - 1), dtype=bool)
        for j, n in enumerate(n_bins):
            valid_bins[j, : max(n - 1, 0)] = True

        def score_block(cls, node, block, sums_g, sums_h):
            f0, f1 = blocks[block]
            g, h = np.zeros((2, f1 - f0, nb))
            g[slots[f0:f1]], h[slots[f0:f1]] = sums_g, sums_h
            G, H = float(g[0].sum()), float(h[0].sum())
            out = [cls, node, False, -1, -1, False, 0.0, G, H, 0.0, 0.0, 0.0, 0.0]
            cg, ch = np.cumsum(g[:, :-1], axis=1), np.cumsum(h[:, :-1], axis=1)
            mg, mh = g[:, -1:], h[:, -1:]
            parent = G * G / (H + lam)
            gains, stats = [], []
            for left_missing in (False, True):
                GL = cg + (mg if left_missing else 0.0)
                HL = ch + (mh if left_missing else 0.0)
                GR, HR = G - GL, H - HL
                gn = GL * GL / (HL + lam) + GR * GR / (HR + lam) - parent
                ok = valid_bins[f0:f1] & columns[cls][f0:f1, None] & (HL >= mcw) & (HR >= mcw)
                gains.append(np.where(ok, gn, -np.inf))
                stats.append((GL, HL, GR, HR))
            allg = np.stack(gains, axis=-1)  # (feature, bin, missing side)
            fi, bi, side = np.unravel_index(int(np.argmax(allg)), allg.shape)
            bg = float(allg[fi, bi, side])
            if np.isfinite(bg) and bg > max(gamma, _SPLIT_EPS):
                GL, HL, GR, HR = stats[side]
                out[2:7] = [True, int(fi) + f0, int(bi), bool(side), bg]
                out[9:13] = [float(GL[fi, bi]), float(HL[fi, bi]), float(GR[fi, bi]), float(HR[fi, bi])]
            return out

        def best_splits(histograms):
            # Sum the partial histograms of every (class, parent, block) held by
            # this partition, then score the nodes of each group once.
            sums: dict = {}
            wholes: dict = {}
            for key, (is_whole, found) in histograms:
                if is_whole:
                    wholes[key] = found
                elif key in sums:
                    sums[key] += found
                else:
                    sums[key] = found.copy()
            for c, parent, b in {**sums, **wholes}:
                if (c, parent) not in siblings:
                    continue  # not split
                small, large = siblings[c, parent]
                whole = wholes.get((c, parent, b))
                own = sums[c, parent, b] if (c, parent, b) in sums else np.zeros_like(whole)
                nodes = [(small, own)]
                if large is not None:
                    # What rounding leaves in an empty cell would decide between equal splits.
                    left = whole[1] - own[1] > 1e-9 * whole[1]
                    nodes.append((large, np.where(left, whole - own, 0.0)))
                for n, found in nodes:
                    yield (c, n, b), (score_block(c, n, b, *found), found if keep else None)

        # Reduced histograms are small however many rows there are, so more tasks than cores would only add overhead.
        partial_sums = state.mapPartitions(histograms)
        if kept is not None:
            partial_sums = partial_sums.union(kept.mapValues(lambda scored: (True, scored[1])))
        # Keys are of whole numbers, whose hash is the same everywhere.
        reduced = partial_sums.partitionBy(tasks, hash).mapPartitions(best_splits)
        if keep:
            reduced = reduced.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        names = ["cls", "node", "found", "feature", "bin", "missing_left", "gain", "G", "H", "GL", "HL", "GR", "HR"]
        rows = [dict(zip(names, split)) for split in reduced.map(lambda scored: scored[1][0]).collect()]
        # One candidate per (class, node, feature block); keep the best, ties
        # to the lower feature index (blocks are in feature order).
        best: dict = {}
        for row in sorted(rows, key=lambda x: (x["cls"], x["node"], x["feature"] if x["found"] else 1 << 30)):
            key = (row["cls"], row["node"])
            cur = best.get(key)
            if cur is None or (row["found"] and (not cur["found"] or row["gain"] > cur["gain"])):
                best[key] = row
        return best, reduced


def round_errors(model: BoostedTreesModel, binned: DataFrame) -> DataFrame:
    """Log loss and wrong rows on binned rows after each round: partial sums (round, loss, errors, rows)."""
    arrays = [[t.arrays() for t in rt] for rt in model.trees]
    k, width, rounds = model.num_classes, len(model.features), len(model.trees)
    schema = "round int, loss double, errors double, rows double"

    def per_round(batches):
        loss = np.zeros(rounds)
        err = np.zeros(rounds)
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            bins = _list_matrix(batch.column(2), width, np.int16)
            m = np.zeros((len(y), k))
            for r, rt in enumerate(arrays):
                for i, t in enumerate(rt):
                    m[:, i % k] += t["value"][_leaf_by_bins(t, bins)]
                prob = _softmax(m)
                loss[r] += float(-np.log(np.maximum(prob[np.arange(len(y)), y], 1e-300)).sum())
                err[r] += float((np.argmax(prob, axis=1) != y).sum())
            n += len(y)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1, rounds + 1), pa.int32()), pa.array(loss), pa.array(err), pa.array(np.full(rounds, float(n)))],
            names=["round", "loss", "errors", "rows"],
        )

    return binned.mapInArrow(per_round, schema)


def training_curve(model: BoostedTreesModel, binned: DataFrame) -> DataFrame:
    """Mean multiclass log loss and error on the binned training rows after each round."""
    return round_errors(model, binned).groupBy("round").agg(
        (F.sum("loss") / F.sum("rows")).alias("train_mlogloss"), (F.sum("errors") / F.sum("rows")).alias("train_merror")
    )


def fingerprint(table: DataFrame, columns: list[str], extra: str = "") -> str:
    """Content hash of a table (order-insensitive) plus settings text."""
    row = table.select(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("s")).first()
    text = f"{row['n']}|{row['s']}|{','.join(columns)}|{extra}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]

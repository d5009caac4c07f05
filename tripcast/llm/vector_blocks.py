"""Searches of a stated query set against all vectors of a table, in blocks of queries.

Each block of queries, of bounded size, goes to every task. A task reads its part of
the vectors and keeps each query's best matches while it goes on; then the tasks' few
matches are merged. The vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.session import run_folder

# Queries per block: with 1,000 components each, a block takes 32 MB.
BLOCK_QUERIES = 4096

Searcher = Callable[[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, "Best"], None]


def common_size(vectors: DataFrame) -> int:
    """The most common number of components (the larger one of a tie), or 0."""
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def dense(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of the rows whose vector has ``size`` finite components and whose id is known."""
    vectors = batch.column("embedding")
    whole = pc.and_(pc.equal(pc.fill_null(pc.list_value_length(vectors), -1), size), pc.is_valid(batch.column("vec_id")))
    batch = batch.filter(whole)
    ids = batch.column("vec_id").to_numpy()
    matrix = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(ids), size)
    finite = np.isfinite(matrix).all(axis=1) & (size > 0)
    return ids[finite], matrix[finite]


class Best:
    """The ``k`` best matches so far of each query, with different ids: highest score first, then smallest id."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries, self.k = queries, k
        self.scores = [np.zeros(0)] * len(queries)
        self.ids = [np.zeros(0, np.int64)] * len(queries)

    def worst(self, q: int) -> float:
        """Score that a candidate must reach; it never falls."""
        return self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf

    def add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.worst(q)) & (ids != self.queries[q]))
        if len(fit):
            scores = np.concatenate([self.scores[q], scores[fit]])
            ids = np.concatenate([self.ids[q], ids[fit]])
            order = np.lexsort((ids, -scores))
            # An id that was stored more than once counts with its best score.
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])[: self.k]]
            self.scores[q], self.ids[q] = scores[order], ids[order]


def search(vectors: DataFrame, queries: DataFrame, k: int, searcher: Searcher, prepare: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` best matches in ``vectors`` for each query.

    Both tables have ``vec_id`` and ``embedding``. A query's own id never matches it.
    The matches of a query_id are ``k`` different vec_ids. If either table has rows with
    the same vec_id, they count as one, and each match has the best score among them.
    Null vectors, those with null or non-finite components, and those with another
    number of components than most take no part. ``prepare`` maps a matrix of vectors to
    the values that are compared; rows that become null vectors (NaN) take no part either.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = vectors.select(*columns), queries.select(*columns)
    size = common_size(vectors)
    schema = "query_id long, vec_id long, score double"

    def ready(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, matrix = dense(batch, size)
        matrix = prepare(matrix)
        kept = ~np.isnan(matrix).any(axis=1)
        return ids[kept], matrix[kept]

    def scan(ids: np.ndarray, matrix: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(ids, k)
            searcher((ready(batch) for batch in batches), ids, matrix, best)
            lengths = [len(found) for found in best.ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, lengths)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
                ["query_id", "vec_id", "score"],
            )

        return run

    path = run_folder(spark, "matches")
    spark.createDataFrame([], schema).write.parquet(path)
    for ids, matrix in _blocks(queries, ready):
        vectors.mapInArrow(scan(ids, matrix), schema).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    matches = spark.read.schema(schema).parquet(path).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _blocks(queries: DataFrame, ready: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries in blocks of BLOCK_QUERIES; the driver holds one block and one partition at a time."""
    held: list = []

    def block(rows: list) -> tuple[np.ndarray, np.ndarray]:
        schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
        return ready(pa.RecordBatch.from_pylist([{"vec_id": r.vec_id, "embedding": r.embedding} for r in rows], schema))

    for row in queries.toLocalIterator():
        held.append(row)
        if len(held) == BLOCK_QUERIES:
            yield block(held)
            held = []
    if held:
        yield block(held)

"""Exact nearest vectors by inner product, with a KD-tree per shard.

A shard is a run of vectors that a task reads. Its tree splits at the median of the
widest component; every node keeps the tight box around its vectors. The largest inner
product that a box allows bounds all that lies inside, so nodes are visited best bound
first and the visit ends when no bound reaches the score of the k-th match. That score
is carried on from shard to shard, so later trees are cut earlier.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.vector_blocks import Best, search

LEAF_VECTORS = 256


class KdTree:
    """Median splits of a matrix; ``low`` and ``high`` are the nodes' tight boxes."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, ...]] = []
        low, high = [], []
        waiting = [(0, len(points), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            node, rows = len(self.spans), self.order[start:end]
            if parent >= 0:
                self.children[parent] += (node,)
            low.append(points[rows].min(axis=0))
            high.append(points[rows].max(axis=0))
            self.spans.append((start, end))
            self.children.append(())
            if end - start > LEAF_VECTORS:
                middle = (end - start) // 2
                self.order[start:end] = rows[np.argpartition(points[rows, np.argmax(high[-1] - low[-1])], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high, self.points = np.array(low), np.array(high), points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each node's box allows, per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search_trees(shards: Iterator[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, matrix: np.ndarray, best: Best) -> None:
    for ids, points in shards:
        if not len(ids):
            continue
        tree = KdTree(points)
        ids = ids[tree.order]
        for first in range(0, len(queries), 256):
            for q, bounds in enumerate(tree.bounds(matrix[first : first + 256]), first):
                waiting = [(-bounds[0], 0)]
                while waiting and -waiting[0][0] >= best.worst(q):
                    node = heapq.heappop(waiting)[1]
                    if tree.children[node]:
                        for child in tree.children[node]:
                            heapq.heappush(waiting, (-bounds[child], child))
                    else:
                        start, end = tree.spans[node]
                        best.add(q, ids[start:end], tree.points[start:end] @ matrix[q])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products per query: query_id, rank, vec_id, score.

    Components count as floor(1024 x). Sums are exact below 2^53, so for components
    below a million in size. Ties go to the smaller vec_id. See ``search`` for odd vectors.
    """
    found = search(vectors, queries, k, search_trees, prepare=lambda x: np.floor(x * 1024))
    return found.withColumn("score", F.col("score").cast("long"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all stored embeddings for every hundredth of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))

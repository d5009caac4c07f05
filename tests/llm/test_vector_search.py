"""Both vector searches against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tripcast.llm.exact_search import exact_top_k
from tripcast.llm.pivot_search import approximate_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def made_up(spark, n=3000, size=24):
    matrix = np.random.default_rng(5).normal(size=(n, size)).astype(np.float32)
    matrix[200:260] = matrix[200]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    odd = [(n, None, "x"), (n + 1, [], "x"), (n + 2, [1.0] * (size - 1) + [None], "x"), (n + 3, [float("nan")] * size, "x"), (n + 4, [1.0], "x")]
    return spark.createDataFrame(rows + odd, SCHEMA), matrix.astype(float)


def nearest(scores, own, k):
    return [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own][:k]


def test_exact_search_equals_brute_force(spark):
    vectors, matrix = made_up(spark)
    whole = np.floor(matrix * 1024).astype(int)
    found = exact_top_k(vectors, vectors.where("vec_id % 100 = 0")).collect()
    wanted = []
    for q in range(0, len(matrix), 100):
        scores = whole @ whole[q]
        wanted += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(nearest(scores, q, 10), 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_pivot_search_recall(spark):
    vectors, matrix = made_up(spark)
    found = approximate_top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    pairs = {(r.query_id, r.vec_id) for r in found}
    wanted = [(q, int(i)) for q in range(0, len(matrix), 50) for i in nearest(matrix @ matrix[q], q, 20)]
    assert len(found) == len(wanted)
    assert np.mean([w in pairs for w in wanted]) >= 0.9
    assert all(abs(r.score - matrix[r.query_id] @ matrix[r.vec_id]) < 1e-9 for r in found)


def test_repeated_rows_give_different_neighbours(spark):
    vectors, _ = made_up(spark, 400)
    twice = vectors.union(vectors)
    for search in (exact_top_k, approximate_top_k):
        once = search(vectors, vectors.where("vec_id % 100 = 0")).groupBy("query_id").count().collect()
        found = search(twice, twice.where("vec_id % 100 = 0")).groupBy("query_id").agg(F.countDistinct("vec_id"), F.max("rank")).collect()
        assert sorted((r.query_id, r["count"], r["count"]) for r in once) == sorted(map(tuple, found))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(empty, empty).count() == 0
    assert approximate_top_k(empty, empty).count() == 0

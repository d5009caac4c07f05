"""Quality of texts, learned from labelled ones. All texts are made up."""

import numpy as np
import pyarrow as pa

from tripcast.llm.quality import PLACE_BITS, fit_quality, ngram_vectors, score_quality


def test_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumnRenamed("source", "quality")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id % 4 <> 0"))).withColumnRenamed("quality", "score")
    rows = scored.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good, poor = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert np.mean(good[:, None] > poor[None]) > 0.9
    assert np.mean(good >= 0.3) > 0.97


def test_vectors_equal_a_plain_count():
    texts = ["One two, two two ONE.", "", "!!", "x"]
    places, values, bounds = ngram_vectors(pa.array(texts, pa.large_string()))
    # one two , R(epeated) R one . would read "two" again after the comma: words repeat across marks.
    tokens = [["one", "two", ",", "=", "=", "one", "."], [], ["!!"], ["x"]]
    for t, a, b in zip(tokens, bounds[:-1], bounds[1:], strict=True):
        grams = [tuple(t[i : i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1)]
        counts = np.array(sorted(grams.count(g) for g in set(grams)))
        assert len(set(places[a:b])) == len(counts) and places[a:b].max(initial=0) < 2**PLACE_BITS
        if len(counts):
            assert np.allclose(np.sort(values[a:b]), np.log1p(counts) / np.linalg.norm(np.log1p(counts)))


def test_few_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "word", "word " * 50_000, "§§ ¶"])], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.quality for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    one = spark.createDataFrame([(2, 1), (3, None), (None, 0)], "doc_id long, quality int")
    assert all(r.quality > 0.5 for r in score_quality(docs, fit_quality(docs, one)).collect())
    assert score_quality(docs.limit(0), {}).collect() == []

"""Toxic texts, by logistic regression on hashed words, word pairs and skip-pairs.

The model is fitted with the FTRL-proximal rule: every coordinate has a learning rate
of its own, and an L1 penalty holds weights at exactly zero until enough documents
speak for them. What remains is a short table of weights, small enough to send to
every task that scores documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.text_hashing import ALPHANUMERIC, Words, chunks, hash_words, mix

# Features are hashed to this many places, which also bounds the model's size.
FEATURE_BITS = 20
# The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
PASSES = 4
LEARNING_RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 12.0, 0.0
TOXIC_FROM = 0.3


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of each text's features, sorted: (places, bounds per text).

    Features are single words, neighbours, and pairs of words with one or two others between.
    """
    owners = words.owners()
    parts, whose = [words.hashes], [owners]
    for gap in (1, 2, 3):
        same = owners[:-gap] == owners[gap:]
        pairs = words.hashes[:-gap] * np.uint64(2 * gap + 1) + mix(words.hashes[gap:] + np.uint64(gap))
        parts.append(mix(pairs[same]))
        whose.append(owners[:-gap][same])
    places = np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)
    keys = np.sort((np.concatenate(whose).astype(np.uint64) << np.uint64(FEATURE_BITS)) | places)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64(2**FEATURE_BITS - 1)).astype(np.int64), bounds


class Ftrl:
    """Weights of a logistic regression on present features, learned one document at a time."""

    def __init__(self) -> None:
        size = 2**FEATURE_BITS + 1  # the last place is the intercept
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.penalty = np.full(size, L1)
        self.penalty[-1] = 0.0  # so that few labels are enough for the mean

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n, penalty = self.z[at], self.n[at], self.penalty[at]
        w = -(z - np.sign(z) * penalty) / ((SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2)
        return np.where(np.abs(z) <= penalty, 0.0, w)

    def learn(self, places: np.ndarray, label: int) -> None:
        at = np.append(places, 2**FEATURE_BITS)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / LEARNING_RATE * w
        self.n[at] = n + gradient**2


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column("toxic").to_pylist()
        for at, texts in chunks(batch.column("text")):
            places, bounds = features(hash_words(texts, ALPHANUMERIC))
            examples += [(places[a:b].astype(np.int32), labels[at + i]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    model = Ftrl()
    for number in range(PASSES):
        for i in np.random.default_rng(number).permutation(len(examples)):
            model.learn(*examples[i])
    weights = model.weights(slice(None))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weights by feature place, from documents whose ``toxic`` label is 0 or 1.

    Of the labelled documents, TRAINING_DOCUMENTS are taken in order of a hash of
    doc_id, so one task can hold them. Without any, the model has no weights.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    fitted = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInArrow(_fit, "place long, weight double")
    return {r.place: r.weight for r in fitted.collect()}


def wordless_toxicity(weights: dict[int, float]) -> float:
    """The score of a text without any telling word; only higher ones speak against a text."""
    return 1 / (1 + math.exp(-weights.get(2**FEATURE_BITS, 0.0)))


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``, from its ``text`` alone.

    A null or empty text gets the score of the intercept. The other columns, whatever
    their names, are kept; an old ``toxicity`` column is replaced.
    """
    dense = np.zeros(2**FEATURE_BITS + 1)
    for place, weight in weights.items():
        dense[place] = weight
    kept = np.flatnonzero(dense)
    values = dense[kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**FEATURE_BITS + 1)
        table[kept] = values
        for batch in batches:
            scores = []
            for _, texts in chunks(batch.column("text")):
                places, bounds = features(hash_words(texts, ALPHANUMERIC))
                sums = np.concatenate([[0.0], np.cumsum(table[places])])
                scores.append(1 / (1 + np.exp(-np.clip(table[-1] + sums[bounds[1:]] - sums[bounds[:-1]], -35, 35))))
            columns = [c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "toxicity"]
            names = [n for n in batch.schema.names if n != "toxicity"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*names, "toxicity"])

    fields = docs.drop("toxicity")
    return docs.mapInArrow(run, fields.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; a quarter of all ids is never learned from.

    The quarter has a CRC-32 of the id's text that leaves 2 when divided by 4
    (``held_out``). Return doc_id, held_out, score and predicted (1 from a score of 0.3).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )

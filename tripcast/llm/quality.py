"""Text quality, by logistic regression on hashed word n-grams.

Runs of letters and digits and runs of marks are the words of a text; a word that
repeats the one before it counts as one special word, so that stuttering texts look
alike whatever they repeat. Single words, pairs and triples are hashed to places of a
sparse vector of unit length. The model is fitted with follow-the-regularised-leader
updates, and a score is the sparse dot product of a text's vector and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.text_hashing import ALPHANUMERIC, NOT_SPACE, chunks, hash_words, mix

# N-grams are hashed to this many places, which also bounds the model's size.
PLACE_BITS = 20
LONGEST_NGRAM = 3
# The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
PASSES = 3
# Learning rate, and the penalty that holds weights of rare n-grams at zero.
RATE, L1 = 5.0, 0.1
GOOD_FROM = 0.3

_REPEATED = np.uint64(0x5851F42D4C957F2D)


def ngram_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse unit vectors of a large_string array without nulls: (places, values, bounds per text)."""
    words, marks = hash_words(texts, ALPHANUMERIC), hash_words(texts, NOT_SPACE & ~ALPHANUMERIC)
    repeated = np.zeros(len(words.hashes), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (np.diff(words.owners()) == 0)
    order = np.argsort(np.concatenate([words.starts, marks.starts]), kind="stable")
    tokens = np.concatenate([np.where(repeated, _REPEATED, words.hashes), marks.hashes])[order]
    owners = np.concatenate([words.owners(), marks.owners()])[order]
    keys, run = [], np.zeros(len(tokens), np.uint64)
    for n in range(1, LONGEST_NGRAM + 1):
        size = max(len(tokens) - n + 1, 0)
        run = mix(run[:size] * np.uint64(3) + tokens[n - 1 :]) if size else run[:0]
        inside = owners[:size] == owners[n - 1 :]
        keys.append((owners[:size][inside].astype(np.uint64) << np.uint64(PLACE_BITS)) | (run[inside] >> np.uint64(64 - PLACE_BITS)))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    whose = (keys >> np.uint64(PLACE_BITS)).astype(np.int64)
    values = np.log1p(counts)
    values /= np.sqrt(np.bincount(whose, values**2, len(texts)))[whose]
    return (keys & np.uint64(2**PLACE_BITS - 1)).astype(np.int64), values, np.searchsorted(whose, np.arange(len(texts) + 1))


class SparseLogit:
    """Logistic regression that follows the regularised leader, one document at a time.

    For every place, ``pull`` sums the past gradients and ``energy`` their squares; the
    weight is the minimiser of both with the penalty. The intercept, in the last place,
    goes without penalty, so a model of few documents knows at least their mean label.
    """

    def __init__(self) -> None:
        self.pull, self.energy = np.zeros(2**PLACE_BITS + 1), np.zeros(2**PLACE_BITS + 1)
        self.penalty = np.full(2**PLACE_BITS + 1, L1)
        self.penalty[-1] = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - self.penalty[at], 0.0)
        return -RATE * beyond / (1.0 + np.sqrt(self.energy[at]))

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        gradient = (_probability(weights @ values) - label) * values
        energy = self.energy[places]
        self.energy[places] = energy + gradient**2
        self.pull[places] += gradient - (np.sqrt(energy + gradient**2) - np.sqrt(energy)) / RATE * weights


def _probability(sums: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column("good").to_pylist()
        for first, texts in chunks(batch.column("text")):
            places, values, bounds = ngram_vectors(texts)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                examples.append((np.append(places[a:b], 2**PLACE_BITS).astype(np.int32), np.append(values[a:b], 1.0).astype(np.float32), labels[first + i]))
    model = SparseLogit()
    for number in range(PASSES):
        for i in np.random.default_rng(number).permutation(len(examples)):
            model.learn(*examples[i])
    weights = model.weights(slice(None))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weights by place, from documents (doc_id, text) whose ``quality`` label is 0 or 1.

    Of the labelled documents, TRAINING_DOCUMENTS are taken in order of a hash of doc_id,
    so one task can hold them. Of two labels for one doc_id the higher counts; a document
    stored twice is learned twice. Without labels the model is empty.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good")
    fitted = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").mapInArrow(_fit, "place long, weight double")
    return {r.place: r.weight for r in fitted.collect()}


def score_quality(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every row of ``docs``, from its ``text`` alone.

    A null or empty text has an empty vector and gets the score of the intercept; under an
    empty model every score is 0.5. Other columns are kept, whatever their names; an old
    ``quality`` column is replaced.
    """
    places, values = np.array(list(weights), np.int64), np.array(list(weights.values()), float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**PLACE_BITS + 1)
        table[places] = values
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in chunks(batch.column("text")):
                at, value, bounds = ngram_vectors(texts)
                sums = np.bincount(np.repeat(np.arange(len(texts)), np.diff(bounds)), table[at] * value, len(texts))
                scores.append(_probability(sums + table[-1]))
            kept = [i for i, name in enumerate(batch.schema.names) if name != "quality"]
            columns = [*(batch.column(i) for i in kept), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, [*(batch.schema.names[i] for i in kept), "quality"])

    return docs.mapInArrow(run, docs.drop("quality").withColumn("quality", F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document; a fifth of all ids is never learned from.

    The fifth has a CRC-32 of the id's text that 5 divides (``held_out``). Return doc_id,
    held_out, score and predicted (1 from a score of 0.3).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted")
    )

"""Language of texts, from several kinds of evidence joined by Bayes' rule.

Evidence is the likelihood of the text's byte trigrams in each language, the language
that the markup declares, a country suffix of the address, and what else is found on the
same host. Host priors are counts of expected languages, smoothed from the host to its
domain to all rows; a row's own text is taken out of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.html_text import declared_language, page_text
from tripcast.llm.tables import saved
from tripcast.llm.text_hashing import chunks, raw_bytes
from tripcast.llm.url_filter import address_parts
from tripcast.operators.joins import join_lookup

GRAM_BITS = 16
# Each language is learned from about this many labelled documents at most, chosen by a hash of their id.
LANGUAGE_DOCUMENTS = 1_000
# Trigrams overlap, so three count as one piece of evidence, and no text as more than this many.
MOST_EVIDENCE = 100.0
# Chance that a declared language or a country suffix is right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# Rows that each next higher level of the host priors counts as.
PRIOR_ROWS = 5.0
# Without this share of trigrams known from training, a text is in none of the languages.
KNOWN_SHARE = 0.5
UNKNOWN = "und"

# Country suffixes of addresses and the main language of their pages.
SUFFIXES = {
    "at": "de", "au": "en", "ar": "es", "cl": "es", "co": "es", "de": "de", "es": "es", "fr": "fr",
    "ie": "en", "mx": "es", "nz": "en", "pe": "es", "uk": "en", "us": "en",
}

# ASCII letters in lower case; all other ASCII bytes count as a space.
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)] + list(range(128, 256)), np.uint32)


@dataclass
class TextModel:
    """Log-likelihood of each trigram place per language, and which places were ever seen."""

    languages: list[str]
    likelihoods: np.ndarray
    seen: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood per text and language; a row is all NaN where the text is in none of them."""
        places, bounds = trigrams(texts)
        count = np.diff(bounds)
        total = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values[places], dtype=float)])[bounds])
        known = total(self.seen) >= KNOWN_SHARE * np.maximum(count, 1)
        weight = np.minimum(count / 3, MOST_EVIDENCE) / np.maximum(count, 1)
        scores = np.stack([total(row) * weight for row in self.likelihoods], axis=1)
        scores[~known] = np.nan
        return scores


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of byte trigrams that are not all spaces, and their bounds per text."""
    data, cuts = raw_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(cuts), np.int64)
    folded = _FOLDED[data]
    codes = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    inside = codes != 0x202020
    for cut in cuts[1:-1]:
        inside[max(cut - 2, 0) : cut] = False
    at = np.flatnonzero(inside)
    places = (codes[at] * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return places.astype(np.int64), np.searchsorted(at, cuts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for at, texts in chunks(batch.column("text")):
            places, bounds = trigrams(texts)
            for name, a, b in zip(names[at:], bounds[:-1], bounds[1:], strict=False):
                counts.setdefault(name, np.zeros(2**GRAM_BITS))
                counts[name] += np.bincount(places[a:b], minlength=2**GRAM_BITS)
    for name, found in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([found.tobytes()], pa.binary())], ["lang", "counts"])


def fit_languages(docs: DataFrame) -> TextModel:
    """Learn every language of ``docs`` (doc_id, text, lang), however rare it is among them."""
    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    # A hash below the wanted share picks the sample without sorting or gathering a language's documents.
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) * F.col("documents") < F.lit(2**31) * F.lit(LANGUAGE_DOCUMENTS)
    rows = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang")
    found = rows.repartition(1).mapInArrow(_count, "lang string, counts binary").orderBy("lang").collect()
    counts = np.array([np.frombuffer(r.counts) for r in found]).reshape(len(found), 2**GRAM_BITS)
    likelihoods = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * 2**GRAM_BITS))
    return TextModel([r.lang for r in found], likelihoods, (counts.sum(axis=0) > 0).astype(float))


def _posterior(logs: np.ndarray) -> np.ndarray:
    """Probabilities from logs; rows without evidence (NaN) get zeros."""
    chance = np.exp(logs - np.max(logs, axis=1, keepdims=True, initial=-np.inf))
    return np.nan_to_num(chance / chance.sum(axis=1, keepdims=True))


def _smoothed(counts: np.ndarray, above: np.ndarray) -> np.ndarray:
    return (counts + PRIOR_ROWS * above) / (counts.sum(axis=1, keepdims=True) + PRIOR_ROWS)


def identify_languages(rows: DataFrame, model: TextModel) -> DataFrame:
    """Add ``language`` and ``confidence`` to ``rows`` (text, declared, host, and any others).

    Columns ``declared`` and ``host`` may be null, which is no evidence. The language is
    ``und``, with confidence 0, if the text is null, empty, without words or unlike all
    languages of the model: other evidence alone does not decide. Other columns are kept;
    the names language, confidence, and those that begin with ``prior_`` are taken.
    """
    names = model.languages
    size = len(names)
    if not size:
        return rows.withColumns({"language": F.lit(UNKNOWN), "confidence": F.lit(0.0)})
    rows = rows.drop("language", "confidence").withColumn("host", F.coalesce("host", F.lit("")))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                own = _posterior(model.evidence(texts))
                yield pa.RecordBatch.from_arrays([batch.column("host").slice(at, len(texts)), *map(pa.array, own.T)], ["host", *levels[0]])

    levels = [[f"prior_{level}_{i}" for i in range(size)] for level in ("host", "domain", "all")]
    counted = rows.select("host", "text").mapInArrow(votes, ", ".join(["host string", *(f"{c} double" for c in levels[0])]))
    hosts = counted.groupBy("host").agg(*(F.sum(c).alias(c) for c in levels[0]))
    hosts = saved(hosts.withColumn("prior_domain", F.substring_index("host", ".", -2)), "hosts")
    higher = lambda to: [F.sum(a).alias(b) for a, b in zip(levels[0], levels[to], strict=True)]
    priors = hosts.join(hosts.groupBy("prior_domain").agg(*higher(1)), "prior_domain").drop("prior_domain").join(F.broadcast(hosts.agg(*higher(2))))

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(names)}

        def told(values: list[str | None], right: float) -> np.ndarray:
            logs = np.zeros((len(values), size))
            for row, value in enumerate(values):
                if value in place and size > 1:
                    logs[row] = np.log((1 - right) / (size - 1))
                    logs[row, place[value]] = np.log(right)
            return logs

        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                part = batch.slice(at, len(texts))
                text = model.evidence(texts)
                own = _posterior(text)
                prior = np.full((len(texts), size), 1 / size)
                for level in reversed(levels):
                    counts = np.stack([part.column(c).to_numpy(zero_copy_only=False) for c in level], axis=1)
                    prior = _smoothed(np.maximum(counts - own, 0), prior)
                declared = [d and d.lower().partition("-")[0] for d in part.column("declared").to_pylist()]
                suffixes = [SUFFIXES.get(h.rpartition(".")[2]) if "." in h else None for h in part.column("host").to_pylist()]
                chance = _posterior(text + np.log(prior) + told(declared, DECLARED_RIGHT) + told(suffixes, SUFFIX_RIGHT))
                confidence = chance.max(axis=1)
                found = [names[i] if c else UNKNOWN for i, c in zip(chance.argmax(axis=1), confidence, strict=True)]
                kept = part.select(kept_names)
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.string()), pa.array(confidence)], [*kept_names, "language", "confidence"])

    kept_names = rows.columns
    schema = rows.withColumns({"language": F.lit(""), "confidence": F.lit(0.0)}).schema
    return join_lookup(rows, priors, "host").mapInArrow(fuse, schema)


def _page_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, pages in chunks(batch.column("html")):
            markup = pages.to_pylist()
            part = batch.slice(at, len(markup))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("host"), pa.array(map(page_text, markup), pa.string()), pa.array(map(declared_language, markup), pa.string())],
                ["page_id", "host", "text", "declared"],
            )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored page: page_id, host, declared, language and confidence.

    The text model is learned from the stored documents, whose language is known.
    """
    model = fit_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    host, _ = address_parts(F.coalesce("url", F.lit("")))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", host.alias("host"), "html")
    rows = pages.mapInArrow(_page_parts, "page_id long, host string, text string, declared string")
    return identify_languages(rows, model).select("page_id", "host", "declared", "language", "confidence")

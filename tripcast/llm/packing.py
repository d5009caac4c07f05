"""Pack tokenised documents into training sequences of equal length and similar cost.

Each task packs the documents it reads, in shards of some million tokens. A document
costs its tokens plus a quadratic part for attention. The costliest document goes first,
to the cheapest sequence with room for it. A document that fits nowhere whole is cut.
The sequences of a shard have room for exactly its tokens: all are full but the last
few, whose lengths are falling powers of two, so nothing needs padding.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARD_TOKENS = 512 * SEQUENCE_TOKENS
# Document length at which attention costs as much as everything else.
EVEN_COST_TOKENS = 12_288
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 150_000

# Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of words, as bytes of little-endian 32-bit numbers, found once each.

    The tokenizer drops white space and splits at it, so a text's ids are those of its
    words in a row. Words of letters, with marks behind them, skip its general rules.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.runs = tokenizer, {}

    def _run(self, run: str) -> bytes:
        if (ids := self.runs.get(run)) is None:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(run)], "<u4").tobytes()
            if len(self.runs) >= REMEMBERED_WORDS:
                self.runs.clear()
            self.runs[run] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        lower = letters.lower()
        if letters.isalpha() and lower.isalpha() and "Σ" not in letters and unicodedata.is_normalized("NFC", letters):
            ids = self._run(lower if lower.isascii() else lower.encode().decode("latin-1").translate(_SPELLED))
            if marks := word[len(letters) :]:
                ids += self._run(marks)
        elif "<|" in word or len(word) > 100:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
            ids = b"".join(self._run(piece) for piece, _ in pieces)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")


_LOADED: dict[int, WordIds] = {}


def word_ids(vocabulary: str) -> WordIds:
    """The worker's one ``WordIds`` for a tokenizer file's content; it outlives a task."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = WordIds(Tokenizer.from_str(vocabulary))
    return _LOADED[key]


def pack(lengths: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of these lengths to sequences: (document, start, length, sequence, offset)."""
    full, rest = divmod(int(lengths.sum()), SEQUENCE_TOKENS)
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    size = np.array([SEQUENCE_TOKENS] * full + powers)
    room, cost, pieces = size.copy(), np.zeros(len(size)), []

    def put(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + length**2 / EVEN_COST_TOKENS

    whole = lengths // SEQUENCE_TOKENS
    sequence = 0
    for document in np.flatnonzero(whole).tolist():
        for part in range(int(whole[document])):
            put(document, part * SEQUENCE_TOKENS, SEQUENCE_TOKENS, sequence)
            sequence += 1
    left = lengths % SEQUENCE_TOKENS
    for document in np.argsort(-left, kind="stable").tolist():
        length, start = int(left[document]), int(whole[document]) * SEQUENCE_TOKENS
        while length:
            fits = np.flatnonzero(room >= length)
            target = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            part = min(length, int(room[target]))
            put(document, start, part, target)
            start, length = start + part, length - part
    return pieces


def _pack_shards(vocabulary: str):
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, next_sequence = word_ids(vocabulary), TaskContext.get().partitionId() << 40
        names: list = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence, held
            rows = [
                (names[d], start, length, zlib.crc32(ids[d][start : start + length]), len(ids[d]), next_sequence + sequence, offset)
                for d, start, length, sequence, offset in pack(np.array([len(i) for i in ids]))
            ]
            next_sequence += max(row[5] for row in rows) - next_sequence + 1
            names.clear()
            ids.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], columns)

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                names.append(name)
                ids.append(np.append(words.encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)))
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield packed()
        if ids:
            yield packed()

    return run


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most 4096 tokens.

    ``vocabulary`` is the content of a tokenizer file that drops white space. A document
    is the ids of its text, then id 2; a null text counts as empty. Return one row per
    piece: doc_id, start (ids of the document before it), length, ids_crc32, doc_tokens,
    sequence_id and offset there. Rows with the same doc_id are documents of their own.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack_shards(vocabulary), schema)


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all stored documents."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())

"""Best segmentations of texts into the pieces of a SentencePiece model, and back.

The lattice of a text holds every piece that occurs in it; a path's score is the sum of
its pieces' scores. A forward Viterbi pass gives the best score up to each position.
That is an exact estimate for an A* search from the end to the start, which therefore
finds complete segmentations best first. No piece spans the start of a word, so a text's
lattice is a row of words' lattices: words are searched once each and remembered, and a
text's best segmentations differ from the best one only in its most doubtful words.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripcast.llm.text_hashing import chunks

SPACE = "▁"
BEST = 3
REMEMBERED_WORDS = 700_000

# Marks at a word's end that are searched apart from it where the model's pieces allow.
MARKS = frozenset(".,;:!?)%$&*#\n")

_WORD = re.compile(" *[^ ]+| +")


class PieceLattice(dict):
    """Pieces of one model, and for each word: (best score, ids, score lost by the second best).

    Characters that no piece covers are spelled in byte pieces, at a cost below any piece.
    """

    def __init__(self, model: bytes) -> None:
        reader = SentencePieceProcessor(model_proto=model)
        pieces: dict[str, tuple[tuple[int, ...], float]] = {}
        texts: list[bytes] = []
        self.ranked: dict[tuple[str, int], list[tuple[float, bytes]]] = {}
        self.bytes_at = 0
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                self.bytes_at = self.bytes_at or i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif reader.is_control(i) or reader.is_unknown(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(SPACE, " ").encode())
                pieces[piece.replace(SPACE, " ")] = ((i,), reader.get_score(i))
        self.spellings = pa.array(texts, pa.large_binary())
        self.longest = max(map(len, pieces), default=1)
        self.spelled = min((score for _, score in pieces.values()), default=0.0) - 10
        # Beginnings of pieces that are no piece themselves have an empty entry; single characters are spelled.
        self.prefixes: dict[str, tuple] = {piece[:n]: () for piece in pieces for n in range(2, len(piece))}
        self.inside = {piece[n : n + 2] for piece in pieces for n in range(len(piece) - 1)}
        self.prefixes |= {piece[:1]: self._spell(piece[0]) for piece in pieces} | pieces

    def _spell(self, character: str) -> tuple[tuple[int, ...], float]:
        spelled = character.encode("utf-8", "replace")
        return tuple(self.bytes_at + b for b in spelled), self.spelled * len(spelled)

    def _steps(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each position, the pieces that end there: (start, score, ids)."""
        steps: list[list] = [[]]
        for end in range(1, len(word) + 1):
            found = []
            for start in range(max(0, end - self.longest), end):
                if hit := self.prefixes.get(word[start:end]):
                    found.append((start, hit[1], hit[0]))
            if not found or found[-1][0] != end - 1:
                ids, score = self._spell(word[end - 1])
                found.append((end - 1, score, ids))
            steps.append(found)
        return steps

    def __missing__(self, word: str) -> tuple[float, bytes, float]:
        end = len(word)
        while end > 1 and word[end - 1] in MARKS and word[end - 2 : end] not in self.inside:
            end -= 1  # no piece holds the last two characters, so the mark's lattice stands apart
        if end < len(word):
            scores, parts, lost = zip(self[word[:end]], *map(self.__getitem__, word[end:]), strict=True)
            return self._remember(word, (sum(scores), b"".join(parts), min(lost)))
        size, get = len(word), self.prefixes.get
        first, second = [-np.inf] * (size + 1), [-np.inf] * (size + 1)
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        first[0] = 0.0
        for start in range(size):
            one, two, end = first[start], second[start], start + 1
            hit = get(word[start]) or self._spell(word[start])
            while hit is not None:
                if hit:
                    ids, score = hit
                    total = one + score
                    if total > first[end]:
                        second[end], first[end], back[end] = first[end], total, (start, ids)
                    elif total > second[end]:
                        second[end] = total
                    if two + score > second[end]:
                        second[end] = two + score
                end += 1
                hit = get(word[start:end]) if end <= size else None
        ids, at = [], size
        while at:
            at, piece = back[at]
            ids += reversed(piece)
        ids.reverse()
        return self._remember(word, (first[size], struct.pack(f"<{len(ids)}i", *ids), first[size] - second[size]))

    def _remember(self, word: str, entry: tuple[float, bytes, float]) -> tuple[float, bytes, float]:
        if len(word) <= 100:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = entry
        return entry

    def word_segmentations(self, word: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a word by A* from its end, with their scores."""
        if (word, n) in self.ranked:
            return self.ranked[word, n]
        steps, forward = self._steps(word), [0.0]
        for found in steps[1:]:
            forward.append(max(forward[start] + score for start, score, _ in found))
        # Of equal estimates, the path that has come furthest goes first; ``tail`` links its pieces.
        order = itertools.count()
        waiting, made = [(-forward[-1], len(word), next(order), 0.0, None)], []
        while waiting and len(made) < n:
            _, at, _, behind, tail = heapq.heappop(waiting)
            if not at:
                ids = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                made.append((behind, struct.pack(f"<{len(ids)}i", *ids)))
                continue
            for start, score, piece in steps[at]:
                estimate = round(-(behind + score + forward[start]), 6)
                heapq.heappush(waiting, (estimate, start, next(order), behind + score, (piece, tail)))
        if len(self.ranked) < REMEMBERED_WORDS // 10 and len(word) <= 100:
            self.ranked[word, n] = made
        return made

    def segmentations(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text, best first; an empty text has one, without pieces."""
        if not text:
            return [(0.0, b"")]
        words = _WORD.findall(" " + text)
        scores, ids, lost = map(list, zip(*map(self.__getitem__, words), strict=True))
        doubtful = []
        for _ in range(min(n - 1, len(words))):
            doubtful.append(lost.index(min(lost)))
            lost[doubtful[-1]] = np.inf
        options = [self.word_segmentations(words[i], n) for i in doubtful]
        choices = []
        for choice in itertools.product(*(range(len(o)) for o in options)):
            choices.append((sum(o[0][0] - o[c][0] for o, c in zip(options, choice, strict=True)), choice))
        score, made = sum(scores), []
        for less, choice in heapq.nsmallest(n, choices):
            for i, option, c in zip(doubtful, options, choice, strict=True):
                ids[i] = option[c][1]
            made.append((score - less, b"".join(ids)))
        return made

    def decode(self, segmentations: list[bytes]) -> list[str]:
        """The texts of segmentations (little-endian 32-bit ids): exactly the ones that were encoded."""
        ids = pa.array(np.frombuffer(b"".join(segmentations), "<i4"))
        pieces = self.spellings.take(ids)
        cuts = np.frombuffer(pieces.buffers()[1], np.int64)[np.cumsum([0, *(len(s) // 4 for s in segmentations)])].tolist()
        data = pieces.buffers()[2].to_pybytes()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


_LOADED: dict[int, PieceLattice] = {}


def lattice(model: bytes) -> PieceLattice:
    """The worker's one lattice for a model file's content; it outlives a task."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED[key] = PieceLattice(model)
    return _LOADED[key]


def encode_texts(docs: DataFrame, model: bytes, best: int = BEST) -> DataFrame:
    """Return doc_id, rank (from 1), score, ids and restored: the ``best`` segmentations of each text.

    ``restored`` tells whether the text's best segmentation decodes to exactly that text.
    ``docs`` has doc_id and text. A null text counts as empty, and an empty one has a single
    segmentation without ids; so may very short texts have fewer than ``best``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model)
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                plain = texts.to_pylist()
                found = [pieces.segmentations(text, best) for text in plain]
                restored = [again == text for again, text in zip(pieces.decode([f[0][1] for f in found]), plain, strict=True)]
                counts = [len(f) for f in found]
                flat = [segmentation for f in found for segmentation in f]
                ids = np.frombuffer(b"".join(i for _, i in flat), "<i4")
                offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for _, i in flat])]).astype(np.int32)
                rows = pa.array(np.repeat(np.arange(at, at + len(found)), counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        pa.array([rank for n in counts for rank in range(1, n + 1)], pa.int32()),
                        pa.array([score for score, _ in flat], pa.float64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                        pa.array(np.repeat(np.array(restored, bool), counts)),
                    ],
                    ["doc_id", "rank", "score", "ids", "restored"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, rank int, score double, ids array<int>, restored boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids`` with the ``text`` that they spell; null ids give a null text."""
    kept = [name for name in encoded.columns if name not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model)
        for batch in batches:
            found = [None if row.as_py() is None else np.array(row.as_py(), "<i4").tobytes() for row in batch.column("ids")]
            texts = [None if ids is None else text for ids, text in zip(found, pieces.decode([ids or b"" for ids in found]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.mapInArrow(run, encoded.select(*kept, F.lit("").alias("text")).schema)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every stored document, and whether the best one restores its text."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), read_model())

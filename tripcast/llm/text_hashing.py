"""Words of many texts at once, as 64-bit hashes.

Texts are read as UTF-8 bytes, so any character outside ASCII is made of bytes
of 128 and over. A word is a longest run of bytes that a ``word_bytes`` table
allows. Hashes come from prefix sums over all bytes of a chunk of texts, so no
Python code runs per word. Two different words share a hash with a chance of
about 2^-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 500_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def bytes_except(excluded: bytes) -> np.ndarray:
    """Table of the bytes that belong to words: all but ``excluded``."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


# Words between ASCII white space.
NOT_SPACE = bytes_except(b" \t\n\v\f\r")
# Runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = bytes_except(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _letter_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {True: _letter_values(True), False: _letter_values(False)}
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, step: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        steps = np.full(n, step, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n > 2 * CHUNK_BYTES:
            return powers  # of one very long text; a worker doesn't hold on to them
        _POWERS[kind] = powers
    return _POWERS[kind][:n]


@dataclass
class Words:
    """Words of a chunk of texts in order; text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``limit`` bytes, each with the row it starts at."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield at, texts.slice(at, end - at)
        at = end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string array without nulls, and where its texts begin and end."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Hash every word of ``texts`` (a large_string array without nulls).

    With ``lower``, the letters A-Z count as a-z; other letters stay as they are.
    """
    data, cuts = raw_bytes(texts)
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = word_bytes[data]
    first = np.zeros(size + 1, bool)
    first[cuts] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * _powers("up", _STEP, max(size, 1))[:size], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers("down", _STEP_INVERSE, size + 1)[starts]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, cuts), data)


def hash_word(word: str, lower: bool = True) -> int:
    """The hash that ``hash_words`` gives to one word."""
    return int(hash_words(pa.array([word], pa.large_string()), np.ones(256, bool), lower).hashes[0])


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words, and the first word of each run."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owners = words.owners()
    at = np.flatnonzero(owners[:n] == owners[length - 1 :])
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + words.hashes[at + k]
    return mix(total + np.uint64(length)), at


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words per text, sorted: (hashes, bounds per text).

    A text of fewer words has one run, all of its words; a text without words has none.
    """
    shingles, at = runs(words, length)
    owners = words.owners()[at]
    counts = np.diff(words.bounds)
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for k in range(n):
                total = total * np.uint64(_MULTIPLIER) + words.hashes[words.bounds[short] + k]
            shingles = np.concatenate([shingles, mix(total + np.uint64(n))])
            owners = np.concatenate([owners, short])
    order = np.argsort(owners, kind="stable")
    shingles, owners = shingles[order], owners[order]
    bounds = np.searchsorted(owners, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[a:b].sort()
    keep = np.ones(len(shingles), bool)
    keep[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[keep], np.searchsorted(owners[keep], np.arange(len(counts) + 1))

"""Licence wording in texts, found with automata compiled from marked-up templates.

A template is plain wording with two kinds of markup: ``[words]`` may be missing, and
``{n}`` stands for up to n words of any kind, such as a holder's name. Everything else
has to appear word for word; case and punctuation do not count. Whole licence texts are
templates, so a text with changed or added conditions is not taken for the licence.
Short notices that name a licence are templates of their own. Of templates that match inside one
another only the longest counts: a licence text that mentions another licence is not taken for both. A template
compiles to an automaton over word hashes; it runs only where a text has the first word of some template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.text_hashing import ALPHANUMERIC, chunks, hash_words

# Short references to a licence: wording and label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Whole texts in the folder licence_texts, from the first sentence after title and copyright, and their labels.
TEXTS = (
    ("mit", "mit"), ("bsd", "bsd"), ("bsd-3", "bsd-3"), ("apache-2.0", "apache-2"), ("mpl-2.0", "mpl-2"),
    ("gpl-2", "gpl-2"), ("gpl-3", "gpl-3"), ("lgpl-2.1", "lgpl"), ("lgpl-3", "lgpl"),
)
# Short notices that refer to a licence by its name.
NOTICES = (
    ("licensed under the apache license [version] 2 [0] [the license] you may not use this file except in compliance with the license", "apache-2"),
    ("apache software license [version] 2", "apache-2"),
    ("gnu general public license [as published by the free software foundation] [either] [version] [v] 3", "gpl-3"),
    ("gnu general public license [as published by the free software foundation] [either] [version] [v] 2", "gpl-2"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license [version] [v] 2", "mpl-2"),
    ("cc by 4 0", "cc-by"),
)
# Conditions of Creative Commons licences: code and spellings. Non-commercial comes first, then one of the others.
NON_COMMERCIAL = ("nc", ("non commercial", "noncommercial"))
CHANGES = (("sa", ("share alike", "sharealike")), ("nd", ("no derivatives", "noderivatives", "no derivs", "noderivs")))


def creative_commons_notices() -> tuple[tuple[str, str], ...]:
    """Notices of all Creative Commons attribution licences, by name and by code."""
    found = [("creative commons attribution", "cc-by")]
    for code, spellings in (None, ("",)), NON_COMMERCIAL:
        for change, ways in (None, ("",)), *CHANGES:
            codes = [c for c in (code, change) if c]
            if codes:
                found.append((" ".join(["cc by", *codes]), "-".join(["cc-by", *codes])))
                found += [(f"creative commons attribution {a} {b}", found[-1][1]) for a in spellings for b in ways]
    return tuple(found)


def licence_texts() -> tuple[tuple[str, str], ...]:
    """Templates of whole licence texts, with their labels."""
    folder = files("tripcast.llm") / "licence_texts"
    return tuple(((folder / f"{name}.txt").read_text("utf-8"), label) for name, label in TEXTS)


@dataclass
class Automaton:
    """States 0 to ``end``. A state in ``words`` or ``anything`` steps to the next over one word; ``free`` steps take none."""

    label: str
    words: dict[int, int] = field(default_factory=dict)
    anything: set[int] = field(default_factory=set)
    free: dict[int, list[int]] = field(default_factory=dict)
    end: int = 0

    def reach(self, states: set[int]) -> set[int]:
        """``states`` with all that free steps lead to."""
        found, waiting = set(states), list(states)
        while waiting:
            new = set(self.free.get(waiting.pop(), ())) - found
            found |= new
            waiting += new
        return found

    def match(self, words: np.ndarray) -> int:
        """Length of the longest match from the first word on; 0 if there is none."""
        states, longest = self.reach({0}), 0
        for length, word in enumerate(words, 1):
            word = int(word)
            states = {s + 1 for s in states if self.words.get(s) == word or s in self.anything}
            if not states:
                break
            states = self.reach(states)
            if self.end in states:
                longest = length
        return longest


def compile_template(template: str, label: str) -> Automaton:
    """Compile wording with ``[optional]`` and ``{n}`` regions. It must begin with a plain word."""
    made, opened = Automaton(label), []
    tokens = re.findall(r"\{\d+\}|[\[\]]|[0-9A-Za-z\x80-\U0010FFFF]+", template)
    plain = " ".join(token for token in tokens if token[0] not in "[]{")
    hashes = iter(hash_words(pa.array([plain], pa.large_string()), ALPHANUMERIC).hashes.tolist())
    for token in tokens:
        if token == "[":
            opened.append(made.end)
        elif token == "]":
            made.free.setdefault(opened.pop(), []).append(made.end)
        elif token[0] == "{":
            first = made.end
            made.end += int(token[1:-1])
            for state in range(first, made.end):
                made.anything.add(state)
                made.free.setdefault(state, []).append(made.end)
        else:
            made.words[made.end] = next(hashes)
            made.end += 1
    return made


def outermost(matches: list[tuple]) -> list[tuple]:
    """Matches (start, length, ...) that don't lie inside a longer one."""
    kept, reach, widest = [], -1, None
    for match in sorted(matches, key=lambda m: (m[0], -m[1])):
        span = match[:2]
        if sum(span) > reach or span == widest:
            kept.append(match)
        if sum(span) > reach:
            reach, widest = sum(span), span
    return kept


def _scan(phrases: tuple, templates: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(compile_template(*t), i < len(phrases)) for i, t in enumerate((*phrases, *templates))]
        by_first: dict[int, list] = {}
        for automaton, base in automata:
            by_first.setdefault(automaton.words[0], []).append((automaton, base))
        firsts = np.array(list(by_first), np.uint64)
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words = hash_words(texts, ALPHANUMERIC)
                places = np.flatnonzero(np.isin(words.hashes, firsts))
                owners = np.searchsorted(words.bounds, places, side="right") - 1
                found: dict[int, list] = {}
                for place, owner in zip(places.tolist(), owners.tolist(), strict=True):
                    for automaton, base in by_first[int(words.hashes[place])]:
                        if length := automaton.match(words.hashes[place : words.bounds[owner + 1]]):
                            found.setdefault(owner, []).append((place - int(words.bounds[owner]), length, automaton.label, base))
                rows = [found.get(i, []) for i in range(len(texts))]
                rows = [[m for m in row if m[3]] + outermost([m for m in row if not m[3]]) for row in rows]
                starts = [[place for place, _, _, base in row if base] for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(np.diff(words.bounds)),
                        pa.array([len(s) for s in starts], pa.int64()),
                        pa.array([min(s, default=None) for s in starts], pa.int64()),
                        pa.array([max(s, default=None) for s in starts], pa.int64()),
                        pa.array([",".join(sorted({label for _, _, label, base in row if base})) for row in rows], pa.string()),
                        pa.array([",".join(sorted({label for _, _, label, _ in row})) for row in rows], pa.string()),
                        pa.array([1 - 1 / (1 + max((length for _, length, _, _ in row), default=0)) for row in rows], pa.float64()),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return run


def scan_licences(docs: DataFrame, phrases: tuple = PHRASES, templates: tuple | None = None) -> DataFrame:
    """Licence labels of each row of ``docs`` (doc_id, text), over the whole text.

    Words are runs of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z.
    ``n_base`` counts all places of ``phrases``; ``first_word`` and ``last_word`` are the
    first and last of those places, null if there are none. ``labels`` adds those of
    ``templates``, by default whole licence texts and short notices; a match inside that of a longer template
    adds none. ``score`` is 0 without a match and nears 1 with the longest match:
    n words give 1 - 1 / (n + 1). A null text counts as empty. Repeated rows are scanned and returned one by one.
    """
    templates = (*licence_texts(), *NOTICES, *creative_commons_notices()) if templates is None else templates
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(phrases, templates), schema)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all stored documents."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))

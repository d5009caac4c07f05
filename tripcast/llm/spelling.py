"""Groups of spelling variants: words one edit apart, and the common word each stems from.

All words form a trie, stored as a table of edges. The search for words one edit apart
walks it level by level: a state says which node of the trie the words below a prefix
reach with one edit so far, and a join with the edges moves every state one letter on.
Words that share a prefix share its states, so a level has few more rows than the trie
has nodes there, and no node has more edges than the alphabet has letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import saved

# Longest runs of the letters A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_WORD = 5
FEWEST_OCCURRENCES = 3
# A variant's common form is at least this many times as frequent.
FORM_RATIO = 2
# Longer words take no part in the level-by-level search; they are compared by what one deletion leaves.
TRIE_LEVELS = 32
WORDS_PER_FILE = 1_000_000
# A task counts this many different words before it passes them on.
WORDS_HELD = 500_000
# Texts are read in slices of about this many characters, cut between words.
SLICE = 1_000_000

_BREAK = re.compile(f"[^{LETTERS}]")
_WORD = re.compile(f"[{LETTERS}]+")


def lower_ascii(text: str) -> str:
    """``text`` with the letters A-Z lower-cased and all others as they are."""
    return text.encode().lower().decode()


def slices(text: str) -> Iterator[str]:
    """``text`` in parts of bounded size that cut no word, unless a word is longer than that."""
    at = 0
    while at < len(text):
        found = _BREAK.search(text, at + SLICE)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return words

    for batch in batches:
        for text in batch.column("text"):
            for part in slices(text.as_py() or ""):
                counts.update(w for w in _WORD.findall(lower_ascii(part)) if len(w) >= SHORTEST_WORD)
                if len(counts) >= WORDS_HELD:
                    yield counted()
    yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """Words of at least five letters that occur three times or more in all texts: (word, n)."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_OCCURRENCES)


def trie_edges(words: DataFrame) -> DataFrame:
    """The trie of a table of words: (parent, letter, child, depth), nodes named by a hash of their prefix."""
    prefix = lambda size: F.xxhash64(F.substring("word", F.lit(1), size))
    steps = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth"))
    depth = F.col("depth")
    steps = steps.select(prefix(depth - 1).alias("parent"), F.substring("word", depth, F.lit(1)).alias("letter"), prefix(depth).alias("child"), "depth")
    return steps.distinct()


def _first_edits(edges: DataFrame) -> DataFrame:
    """States right after an edit below a shared prefix: a replaced letter, or one that only ``a`` has."""
    other = edges.select("parent", F.col("letter").alias("other"), F.col("child").alias("b"))
    replaced = edges.join(other, "parent").where("letter < other").select(F.col("child").alias("a"), "b", F.lit(None).cast("string").alias("dropped"), "depth")
    # Of a run of equal letters only the last is dropped, so the next letter has to differ.
    return replaced.union(edges.select(F.col("child").alias("a"), F.col("parent").alias("b"), F.col("letter").alias("dropped"), "depth"))


def _one_level_on(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Move both sides of every state along the same letter; ``a`` comes to ``depth``, ``b`` there or one level before."""
    mine = edges.where(F.col("depth") == depth).select(F.col("parent").alias("a"), "letter", F.col("child").alias("next_a"))
    theirs = edges.where(F.col("depth").isin(depth - 1, depth)).select(F.col("parent").alias("b"), "letter", F.col("child").alias("next_b"))
    moved = states.join(mine, "a").where("dropped is null or dropped <> letter").join(theirs, ["b", "letter"])
    return moved.select(F.col("next_a").alias("a"), F.col("next_b").alias("b"), F.lit(None).cast("string").alias("dropped"))


def _walk_trie(words: DataFrame) -> DataFrame | None:
    """Pairs (a, b) of trie nodes one edit apart, from every level; None without words."""
    depth, count = words.agg(F.max(F.length("word")), F.count("*")).first()
    if depth is None:
        return None
    # A level lies in files of its own, so that reading one leaves the others alone; more words get more files.
    files = 16 + count // WORDS_PER_FILE
    by_level = lambda df, node, name: saved(df.repartition("depth", F.pmod(node, F.lit(files))), name, by=["depth"])
    edges = by_level(trie_edges(words), "child", "trie")
    edits = by_level(_first_edits(edges), "a", "edits")
    states = edits.where("depth = 1").drop("depth")
    found = [states]
    for level in range(2, depth + 1):
        states = saved(edits.where(F.col("depth") == level).drop("depth").union(_one_level_on(states, edges, level)), "frontier")
        found.append(states)
    return reduce(DataFrame.union, found).select("a", "b")


_STEP = 0xD1342543DE82EF95
_STEP_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each word leaves without one letter, as hashes; ``at`` is that letter's place, -1 for the whole word."""
    for batch in batches:
        for node, word in zip(batch.column("node").to_pylist(), batch.column("word").to_pylist(), strict=True):
            letters = (np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            letters ^= letters >> np.uint64(29)
            sums = np.zeros(len(word) + 1, np.uint64)
            np.cumsum(letters * np.multiply.accumulate(np.full(len(word), _STEP, np.uint64)), out=sums[1:])
            left = np.append(sums[:-1] + (sums[-1] - sums[1:]) * _STEP_BACK, sums[-1])
            at = np.append(np.arange(len(word)), -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), node)), pa.array(at), pa.array(left.view(np.int64))], ["node", "at", "rest"])


def _compare_long(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of long words one edit apart, by the hashes that one deletion leaves."""
    rests = words.select("node", "word").mapInArrow(_deletions, "node long, at long, rest long")
    a, b = rests.withColumnRenamed("node", "a"), rests.withColumnRenamed("node", "b")
    replaced = a.where("at >= 0").join(b, ["at", "rest"]).where("a < b")
    # A run of equal letters leaves the same rest wherever it loses one.
    shorter = a.where("at >= 0").drop("at").distinct().join(b.where("at = -1").drop("at"), "rest")
    return replaced.select("a", "b").union(shorter.select("a", "b"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that one inserted, deleted or replaced letter separates.

    Each pair comes both ways: (word, n, near, near_n). Words are of letters up to U+00FF.
    """
    words = words.withColumn("node", F.xxhash64("word"))
    size = F.length("word")
    pairs = _compare_long(words.where(size >= TRIE_LEVELS))
    if (walked := _walk_trie(words.where(size <= TRIE_LEVELS))) is not None:
        pairs = pairs.union(walked)
    a = words.select(F.col("node").alias("a"), "word", "n")
    b = words.select(F.col("node").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of the greatest trie depth are found in both ways, and hashes may collide.
    found = pairs.join(a, "a").join(b, "b").where(F.levenshtein("word", "near", 1) == 1)
    forth, back = F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.select(F.explode(F.array(forth, back)).alias("pair")).select("pair.*").distinct()


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """Replace each ``form`` by the last word that following forms leads to: (word, root).

    ``most`` is the greatest count of a word. Each form is twice as frequent as its word, so
    a chain has at most log2(most) links; every join doubles the links that are followed.
    """
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log2(max(most, 2)), 2)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return links


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all texts (column ``text``) by spelling.

    A word is a longest run of letters (A-Z without case, U+00C0 to U+00FF), with at least
    five of them and three occurrences. Words one edit apart are near. A word's form is its
    most frequent near word (ties: the first in code-point order), if that is at least twice
    as frequent. Return word, form and its count (null without one), root (where following
    forms ends; the word itself without a form), n and n_near. Null and empty texts have no
    words; texts stored twice count twice; other columns are ignored.
    """
    words = saved(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = one_edit_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = saved(words.join(near, "word", "left"), "near_words")
    form_n = -F.col("best.order")
    has_form = form_n >= FORM_RATIO * F.col("n")
    found = near.select("word", F.when(has_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, form_n).alias("form_n"))
    most = words.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

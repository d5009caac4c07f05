"""Words one edit apart. All texts are made up."""

import itertools
import random
from collections import Counter

import pytest

from tripcast.llm.spelling import one_edit_pairs, slices, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("levels", [3, 32])
def test_pairs_equal_all_comparisons(spark, monkeypatch, levels):
    monkeypatch.setattr("tripcast.llm.spelling.TRIE_LEVELS", levels)  # longer words are compared in another way
    draw = random.Random(levels)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(60)}
    words |= {w[:i] + c + w[i + gone :] for w in list(words) for i, c, gone in [(draw.randrange(len(w)), draw.choice("abc"), draw.randint(0, 1))]}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = Counter((r.word, r.near) for r in one_edit_pairs(table).collect())
    assert found == Counter(p for p in itertools.permutations(words, 2) if one_edit(*p))


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 12, "colr": 30, "colur": 5, "COLoR": 3, "stone": 4, "stome": 4, "École": 6, "école": 3, "short": 2, "x" * 3000: 3, "x" * 2999: 7}
    texts = [None, "", "1234 .", *(f"<{word}>," * n for word, n in counts.items())]
    docs = spark.createDataFrame([(t, "kept out") for t in texts], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == {
        "colour": (None, "colour", 40, 2, None), "color": ("colour", "colour", 15, 2, 40),
        "colur": ("colour", "colour", 5, 2, 40), "stone": (None, "stone", 4, 1, None), "stome": (None, "stome", 4, 1, None),
        "École": (None, "École", 6, 1, None), "école": ("École", "École", 3, 1, 6),
        "x" * 2999: (None, "x" * 2999, 7, 1, None), "x" * 3000: ("x" * 2999, "x" * 2999, 3, 1, 7),
    }


def test_chains_of_forms_end_at_the_last(spark):
    word, chain = "aaaaa", {}
    for i in range(10):
        chain[word] = 3 * 2**i
        word = word[: i % 5] + chr(ord("b") + i) + word[i % 5 + 1 :]
    docs = spark.createDataFrame([((w + " ") * n,) for w, n in chain.items()], "text string")
    assert {r.root for r in spelling_variants(docs).collect()} == {list(chain)[-1]}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("two two two",)], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_slices_cut_no_word(monkeypatch):
    monkeypatch.setattr("tripcast.llm.spelling.SLICE", 7)
    text = "some words, anextremelylongone and more"
    parts = list(slices(text))
    assert "".join(parts) == text and len(parts) == 3
    assert [w for p in parts for w in p.replace(",", " ").split()] == text.replace(",", " ").split()

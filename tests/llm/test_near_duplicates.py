"""Near-duplicate groups against a plain comparison of all pairs. All texts are made up."""

import random

from tripcast.llm.components import connected_components
from tripcast.llm.near_duplicates import near_duplicates


def plain_groups(rows, length, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


def made_up_rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "x " * 5000)]
    for start in range(100, 1000, 100):
        text = draw.choices(words, k=120)
        for copy in range(14):  # each copy changes a few more words, so only some are linked
            changed = list(text)
            for place in draw.sample(range(120), copy):
                changed[place] = draw.choice(words)
            rows.append((start + copy, " ".join(changed)))
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, bands int")
    for length in (2, 5):
        group, sets = plain_groups(rows, length, 80)
        found = {r.doc_id: r for r in near_duplicates(docs, length).collect()}
        assert {i: r.component_id for i, r in found.items()} == group
        assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    repeated = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(repeated).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}

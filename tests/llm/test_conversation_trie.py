"""Tries of conversations against a plain dictionary of openings. All turns are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tripcast.llm.conversation_trie import prefix_trie, trie_report


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    children = Counter(path[:-1] for path in members if path)
    leaves, kept = Counter(), Counter()
    for path, names in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            kept[path[:depth]] += (len(names) - 1) * len(path[-1][1]) if path else 0
    ends = lambda path: sha256(",".join(str(n) for n in sorted(members[path]) if len(conversations[n]) == len(path)).encode()).hexdigest()
    return Counter(
        (min(names), len(path), min(members[path[:-1]]) if path else None, len(names), children[path], leaves[path], kept[path], ends(path))
        for path, names in members.items()
    )


def report(spark, conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    rows = [(name, place, role, text, "other") for name, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    return Counter(map(tuple, trie_report(turns, spark.createDataFrame([(n,) for n in conversations], "conv_id long")).collect()))


@pytest.mark.parametrize("shard", [3, 512])
def test_any_shards_give_the_same_trie(spark, monkeypatch, shard):
    monkeypatch.setattr("tripcast.llm.conversation_trie.SHARD_CONVERSATIONS", shard)
    draw = random.Random(shard)
    conversations = {n: [(draw.choice(["user", "tool"]), draw.choice(["a", "é🙂"])) for _ in range(draw.randint(0, 6))] for n in range(1, 120)}
    assert report(spark, conversations) == plain_trie(conversations)


def test_snapshots_of_one_growing_conversation(spark):
    conversations = {n: [("user", f"turn {i}") for i in range(n)] for n in range(1, 80)}
    assert report(spark, conversations) == plain_trie(conversations)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "x"), (2, 5, "user", ""), (2, 7, "", "x"), (2, 7, "", "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same = {1: [("user", ""), ("", "x")], 2: [("user", ""), ("", "x"), ("", "x")]}
    assert Counter(map(tuple, trie_report(turns).collect())) == plain_trie(same)
    nodes, ends = prefix_trie(turns.limit(0))
    assert nodes.collect() == [] and ends.collect() == []

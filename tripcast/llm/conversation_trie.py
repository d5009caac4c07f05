"""A trie of conversations: which openings they share, and how many tokens sharing saves.

A node stands for one sequence of opening turns; its members are the conversations that
begin with it. Each task takes shards of some hundred neighbouring conversations. A shard
is indexed vertically: every (position, turn) has a bitset of the conversations with that
turn there. Depth first, the members of a node are intersected with these bitsets, which
gives its children. The shards' nodes are then added up by their path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import saved

SHARD_CONVERSATIONS = 512
# A shard also ends after this many turns; a single conversation may have more.
SHARD_TURNS = 200_000
ROOT = bytes(16)

_PARTS = "node binary, parent binary, depth int, size long, conv_id long, lot long, n_convs long, ends array<long>"
_PARTS_ARROW = pa.schema(
    [
        ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("size", pa.int64()),
        ("conv_id", pa.int64()), ("lot", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.list_(pa.int64())),
    ]
)


def _places(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(shard: list[tuple[int, int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of some conversations, each given as (conv_id, lot, [(turn, size)]).

    A node is (node, parent, depth, size, smallest conv_id, smallest lot, members, conv_ids that end here).
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, (_, _, turns) in enumerate(shard):
        for place, (turn, _) in enumerate(turns):
            postings[place, turn] = postings.get((place, turn), 0) | 1 << i
        ended[len(turns)] = ended.get(len(turns), 0) | 1 << i
    ahead = [((1 << len(shard)) - 1, ROOT, None, 0, 0)]
    while ahead:
        members, node, parent, depth, size = ahead.pop()
        here = [shard[i] for i in _places(members)]
        ends = members & ended.get(depth, 0)
        yield node, parent, depth, size, min(c[0] for c in here), min(c[1] for c in here), len(here), [shard[i][0] for i in _places(ends)]
        rest = members ^ ends
        while rest:
            turn, turn_size = shard[(rest & -rest).bit_length() - 1][2][depth]
            child = rest & postings[depth, turn]
            ahead.append((child, blake2b(node + turn, digest_size=16).digest(), node, depth + 1, turn_size))
            rest ^= child


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard: list[tuple[int, int, list[tuple[bytes, int]]]] = []
    held = 0

    def indexed() -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in shard_nodes(shard):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PARTS_ARROW.types, strict=True)], schema=_PARTS_ARROW)
                rows.clear()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PARTS_ARROW.types, strict=True)], schema=_PARTS_ARROW)

    for batch in batches:
        for conv_id, lot, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "lot", "key", "size")), strict=True):
            if not shard or shard[-1][0] != conv_id:
                if len(shard) == SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield from indexed()
                    shard.clear()
                    held = 0
                shard.append((conv_id, lot, []))
            if turn is not None:
                shard[-1][2].append((turn, size))
                held += 1
    if shard:
        yield from indexed()


def _trie_parts(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every shard's nodes, from hashes of the turns; the texts themselves are not shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.struct(F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn")).alias("place"), key.alias("key"), F.length(text).cast("long").alias("size"))
    if conversations is not None:
        first = F.struct(F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"))
        rows = rows.union(conversations.select(conv_id, first, F.lit(None).cast("binary"), F.lit(0).cast("long")))
    # The lot, a one-to-one hash of conv_id, puts conversations in a random order.
    rows = rows.where("conv_id is not null").withColumn("lot", F.xxhash64("conv_id"))
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place", "key")
    return ordered.select("conv_id", "lot", "key", "size").mapInArrow(_index_shards, _PARTS)


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add n_leaves and saved_tokens, summed over each node's subtree.

    Nodes with the same smallest lot form a chain down the trie, and sums along a chain are
    running sums. A chain hangs on another one, so totals of whole chains are passed on from
    chain to chain. As lots are random, only about the logarithm of the number of
    conversations lies between any chain and the root, however conversations are numbered.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    hooks = saved(nodes.where("parent_lot <> lot").select("lot", F.col("parent_lot").alias("up"), (F.col("depth") - 1).alias("depth")), "hooks")
    totals = nodes.groupBy("lot").agg(*sums)
    arrived = None
    while True:
        passed = saved(totals.join(hooks, "lot").groupBy(F.col("up").alias("lot"), "depth").agg(*sums), "passed")
        if passed.isEmpty():
            break
        arrived = passed if arrived is None else arrived.union(passed)
        totals = passed.groupBy("lot").agg(*sums)
    if arrived is not None:
        extra = arrived.groupBy("lot", "depth").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        nodes = nodes.join(extra, ["lot", "depth"], "left")
    else:
        nodes = nodes.withColumns({"more_leaves": F.lit(0), "more_saved": F.lit(0)})
    below = Window.partitionBy("lot").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda own, more: F.sum(F.col(own) + F.coalesce(more, F.lit(0))).over(below)
    return nodes.withColumns({"n_leaves": whole("leaves", "more_leaves"), "saved_tokens": whole("saved", "more_saved")})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, as two tables: nodes and ends.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered by turn,
    null first; equal ones by a hash of their content, so rows stored twice are two turns. A
    null role or text is empty. Rows without conv_id are left out, other columns ignored.
    Ids in ``conversations`` (conv_id) that have no turns are members of the root alone.

    Nodes: node (a hash of the path), conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves, saved_tokens (code points that need not be
    stored again, in the whole subtree). Ends: node and conv_id, one row per conversation,
    for the node with all of its turns. Without any conversation both are empty.
    """
    parts = saved(_trie_parts(turns, conversations), "trie_parts")
    ends = parts.select("node", F.explode("ends").alias("conv_id"))
    merged = parts.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.min("lot").alias("lot"), F.sum("n_convs").alias("n_convs"))
    merged = saved(merged, "trie_nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("lot").alias("parent_lot"))
    nodes = merged.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "lot", "conv_id", "depth", "parent_conv_id", "parent_lot", "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    nodes = _subtree_sums(saved(nodes, "trie_links"))
    return nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if key == node:
                digest.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a fingerprint of the conversations that end at each.

    ends_sha256 is the SHA-256 of their ids, ascending and joined by commas. Ids are sorted by
    Spark and hashed as they stream by, so a node may have any number of them.
    """
    nodes, ends = prefix_trie(turns, conversations)
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digest_runs, "node binary, ends_sha256 string")
    found = nodes.withColumn("depth", F.col("depth").cast("long")).join(digests, "node", "left").drop("node")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())))

"""Groups of near-identical documents, by SuperMinHash signatures.

Two documents are linked if their sets of word shingles overlap by at least the
given similarity (intersection over union). A group is everything that chains of
links connect. Signatures only propose where to look; every link is confirmed on
the full sets.

1. Documents with equal sets form a class, and one of them stands for it.
2. A class gets a SuperMinHash signature, cut into bands. Classes that agree in a
   band share a bucket. With 40 bands of 6 ranks, a pair at similarity 0.8 shares
   none with a chance of 5 in a million.
3. Each bucket has a leader, the member found in the fullest buckets. Members are
   first compared with the leader that they share most buckets with.
4. Members of a bucket that are still outside its leader's group are compared with
   that whole group and with each other, in blocks of bounded size.

So a large group costs one comparison a member, not one a pair; only documents near
its edge are compared with all of it, and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.tables import saved
from tripcast.llm.text_hashing import chunks, hash_words, mix, shingle_sets

BANDS, RANKS_PER_BAND = 40, 6
# Sets are compared in blocks of at most about this many shingles on either side.
BLOCK_SHINGLES = 150_000

_UNSET = np.uint64(2**64 - 1)


def super_minhash(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures of many sets, one row of ``size`` ranks per set.

    Each element visits the places of a signature in a random order of its own and
    leaves rank ``step + fraction``; a place keeps the smallest. Ranks of one element
    are correlated, which lowers the variance of independent hashes. A rank of a later
    step never beats an earlier one, so a set is done once all its places are filled.
    The order is a Fisher-Yates shuffle, replayed from the swaps made so far.
    """
    sets = len(bounds) - 1
    ranks = np.full(sets * size, _UNSET, np.uint64)
    owners = np.repeat(np.arange(sets), np.diff(bounds))
    swaps: list[np.ndarray] = []
    for step in range(size):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = (step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)).astype(np.int32)
        place = swap.copy()
        for k in range(step - 1, -1, -1):
            place[swaps[k] == place] = k
        swaps.append(swap)
        np.minimum.at(ranks, owners * size + place, (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32)))
        open_sets = (ranks.reshape(sets, size) == _UNSET).any(axis=1)
        live = open_sets[owners]
        if not live.all():
            elements, owners, swaps = elements[live], owners[live], [s[live] for s in swaps]
    return ranks.reshape(sets, size)


def _bands(ranks: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band and set."""
    parts = ranks.reshape(len(ranks), BANDS, RANKS_PER_BAND)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(RANKS_PER_BAND):
        total = mix(total + parts[:, :, k])
    return total.view(np.int64)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                shingles, bounds = shingle_sets(hash_words(texts), shingle_words)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(seed)))]) for seed in (1, 2)]
                digests = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                bands = _bands(super_minhash(shingles, bounds, BANDS * RANKS_PER_BAND))
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.diff(bounds)),
                        *map(pa.array, digests),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1))),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, cut anew so that rows with one ``block`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        if held and (cut or held[-1].column("block")[-1].as_py() != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)] if cut else held)
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _compare(shingle_words: int, percent: int):
    """Confirm links between the probes and the members of each block, on full sets.

    Of the members of one group that a probe is linked to, one is enough to join it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            block, node, group, probe = (table.column(c).to_numpy() for c in ("block", "node", "component", "probe"))
            parts = [shingle_sets(hash_words(texts), shingle_words) for _, texts in chunks(table.column("text"))]
            sizes = np.concatenate([np.diff(b) for _, b in parts])
            shingles = mix(np.concatenate([s for s, _ in parts]) ^ np.repeat(block, sizes).view(np.uint64))
            owners = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(sizes)
            is_member = ~probe[owners]
            order = np.argsort(shingles[is_member], kind="stable")
            known, holder = shingles[is_member][order], owners[is_member][order]
            links = []
            for p in np.flatnonzero(probe):
                own = shingles[ends[p] - sizes[p] : ends[p]]
                low, high = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
                counts = high - low
                total = int(counts.sum())
                if not total:
                    continue
                at = np.arange(total) + np.repeat(low - np.cumsum(counts) + counts, counts)
                members, shared = np.unique(holder[at], return_counts=True)
                linked = members[(100 * shared >= percent * (sizes[p] + sizes[members] - shared)) & (group[members] != group[p])]
                linked = linked[np.unique(group[linked], return_index=True)[1]]
                links.append((np.full(len(linked), node[p]), node[linked]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links, strict=True)], ["a", "b"])

    return run


def _parts(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _links(probes: DataFrame, members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between probes and members of the same ``team`` (columns team, node, component, n_shingles).

    A team is dealt out as a grid of blocks: each member meets each probe in one of
    them, and no block holds more than a bounded part of either.
    """
    rows = probes.withColumn("probe", F.lit(True)).union(members.withColumn("probe", F.lit(False)))
    size = lambda probe: F.coalesce(F.sum(F.when(F.col("probe") == probe, F.col("n_shingles"))), F.lit(1))
    teams = rows.groupBy("team").agg(_parts(size(True)).alias("across"), _parts(size(False)).alias("down"))
    mine = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda x, y: F.xxhash64("team", x, y)
    dealt = rows.join(teams, "team").withColumn(
        "block",
        F.explode(
            F.when(F.col("probe"), F.transform(every("down"), lambda y: place(mine("across"), y))).otherwise(
                F.transform(every("across"), lambda x: place(x, mine("down")))
            )
        ),
    )
    return (
        dealt.select("block", "node", "component", "probe")
        .join(texts, "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_compare(shingle_words, percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Words lie between ASCII white space; A-Z count as a-z. ``component_id`` is the
    smallest doc_id of the group, whose document is ``kept``. A text of fewer words
    than a shingle is one shingle. Null and empty texts, and those without words, are
    linked with nothing and kept. Rows with the same doc_id count as one document for
    groups, so all of them are returned with one component. A row whose doc_id is null
    takes no part: its component is null, and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(
        docs.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    stands = filled.join(classes.select("set_a", "set_b", F.col("node").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
    rows = stands.select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("fullness")).where("fullness > 1")
    members = saved(rows.join(shared, "bucket"), "buckets")

    fame = members.groupBy("node").agg(F.sum("fullness").alias("fame"))
    ranked = members.join(fame, "node")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("fame", F.expr("-node").alias("minus"), "n_shingles")).alias("top"))
    led = saved(
        members.join(leaders, "bucket")
        .groupBy("node", "n_shingles", F.expr("-top.minus").alias("leader"), F.col("top.n_shingles").alias("leader_shingles"))
        .agg(F.count("*").alias("common")),
        "leaders",
    )
    chosen = (
        led.where("node <> leader")
        .groupBy("node", "n_shingles")
        .agg(F.max(F.struct("common", F.expr("-leader").alias("minus"), "leader_shingles")).alias("top"))
        .select("node", "n_shingles", F.expr("-top.minus").alias("leader"), F.col("top.leader_shingles").alias("leader_shingles"))
    )
    # Only texts that share a bucket are compared, so the others move once at most.
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.select("node").distinct(), "node", "left_semi")
    texts = saved(texts, "texts")
    first = _links(
        chosen.select(F.col("leader").alias("team"), F.col("leader").alias("node"), F.col("leader").alias("component"), F.col("leader_shingles").alias("n_shingles")).distinct(),
        chosen.select(F.col("leader").alias("team"), "node", F.col("node").alias("component"), "n_shingles"),
        texts, shingle_words, percent,
    )
    first = saved(first, "links")
    groups = saved(connected_components(first), "groups")

    named = lambda df, column, name: df.join(
        groups.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left"
    ).withColumn(name, F.coalesce(name, column))
    placed = named(named(led, "node", "component"), "leader", "team")
    outside = saved(placed.where("component <> team").select("team", "node", "component", "n_shingles").distinct(), "outside")
    core = named(led.select("node", "n_shingles").distinct(), "node", "component").select(F.col("component").alias("team"), "node", "component", "n_shingles")
    second = _links(outside, core.join(outside.select("team").distinct(), "team", "left_semi").union(outside), texts, shingle_words, percent)
    joined = connected_components(first.union(second))

    found = (
        filled.select("doc_id", "set_a", "set_b").distinct()
        .join(classes, ["set_a", "set_b"])
        .join(joined, "node", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents``, over shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)

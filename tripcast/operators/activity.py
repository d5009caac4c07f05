"""Per-user aggregation of the click log.

The log is a bag of rows keyed by user. Every per-user feature here is an
aggregate over that bag, so each query is: group by user (with map-side
partial aggregation, which shrinks a hot user to one partial row per input
partition before the shuffle), then join the one-row-per-user result to the
users it describes. Aggregating before joining keeps a user holding a third
of all rows from ever landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import vocab
from tripcast.session import run_folder


@dataclass(frozen=True)
class ShareSpec:
    """One share feature: rows matching a rule divided by all the user's rows.

    kind is 'equals' (one value), 'in' (a set of values) or 'contains' (a
    case-sensitive substring). ``propagate_nulls`` makes the share null when
    any of the user's values in that column is null.
    """

    name: str
    column: str
    kind: str
    values: tuple = field(default_factory=tuple)
    propagate_nulls: bool = False

    def match(self) -> Column:
        c = F.col(self.column)
        if self.kind == "equals":
            return c == self.values[0]
        if self.kind == "in":
            return c.isin(list(self.values))
        if self.kind == "contains":
            return c.contains(self.values[0])
        raise ValueError(f"unknown share kind {self.kind}")


def _equals(pairs, column, propagate=True):
    return [ShareSpec(n, column, "equals", (v,), propagate) for n, v in pairs]


def _sets(pairs, column):
    return [ShareSpec(n, column, "in", tuple(v)) for n, v in pairs]


def _contains(pairs, column):
    return [ShareSpec(n, column, "contains", (v,)) for n, v in pairs]


ACTION_TYPE_SHARES = _equals(vocab.ACTION_TYPE_EQUALS, "action_type") + _sets(vocab.ACTION_TYPE_SETS, "action_type")
ACTION_VALUE_SHARES = _equals(vocab.ACTION_EQUALS, "action")
ACTION_GROUP_SHARES = _contains(vocab.ACTION_CONTAINS, "action") + _sets(vocab.ACTION_SETS, "action")
DETAIL_SHARES = (
    _equals(vocab.DETAIL_EQUALS, "action_detail")
    + _contains(vocab.DETAIL_CONTAINS, "action_detail")
    + _sets(vocab.DETAIL_SETS, "action_detail")
)
DEVICE_SHARES = _equals(vocab.DEVICE_EQUALS, "device_type")
ALL_SHARES = ACTION_TYPE_SHARES + ACTION_VALUE_SHARES + ACTION_GROUP_SHARES + DETAIL_SHARES + DEVICE_SHARES

EQUALITY_SHARES = [s for s in ALL_SHARES if s.kind == "equals"]
SET_SHARES = [s for s in ALL_SHARES if s.kind == "in"]
PATTERN_SHARES = [s for s in ALL_SHARES if s.kind == "contains"]

# Column order of the 58 activity features.
ACTIVITY_COLUMNS = (
    ["sessions_nb"]
    + [s.name for s in ACTION_TYPE_SHARES]
    + [s.name for s in ACTION_VALUE_SHARES]
    + [s.name for s in ACTION_GROUP_SHARES]
    + [s.name for s in DETAIL_SHARES]
    + ["device_type_nb"]
    + [s.name for s in DEVICE_SHARES]
    + ["secs_min", "secs_max", "secs_med", "secs_range"]
)


def share_columns(specs: Sequence[ShareSpec], total: Column | None = None) -> list[Column]:
    """Aggregate expressions for share features; divide by all rows, nulls included."""
    n = F.count(F.lit(1)) if total is None else total
    out = []
    for spec in specs:
        share = F.count_if(F.coalesce(spec.match(), F.lit(False))) / n
        if spec.propagate_nulls:
            share = F.when(F.count_if(F.col(spec.column).isNull()) > 0, F.lit(None).cast("double")).otherwise(share)
        out.append(share.cast("double").alias(spec.name))
    return out


def distinct_with_null(column: str) -> Column:
    """Exact distinct count where null counts as one value."""
    return (F.count_distinct(F.col(column)) + F.max(F.col(column).isNull().cast("int"))).cast("long")


def min_max_range(value: str, prefix: str = "secs") -> list[Column]:
    lo, hi = F.min(value), F.max(value)
    return [lo.alias(f"{prefix}_min"), hi.alias(f"{prefix}_max"), (hi - lo).alias(f"{prefix}_range")]


def keyed(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows with a non-null key; a null key belongs to nobody."""
    return events.where(F.col(key).isNotNull())


def aggregate_activity(
    events: DataFrame,
    key: str = "user_id",
    shares: Sequence[ShareSpec] = ALL_SHARES,
    with_count: bool = True,
    with_devices: bool = True,
    with_secs_range: bool = True,
    device_column: str = "device_type",
    value_column: str = "secs_elapsed",
) -> DataFrame:
    """One row per key with count, shares, distinct devices and min/max/range.

    A single ``groupBy().agg()``: Spark computes partial aggregates on each
    input partition, so a hot key costs one partial row per partition in the
    shuffle. The distinct device count splits the first exchange by
    (key, device), which also spreads a hot key.
    """
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("sessions_nb"))
    aggs += share_columns(shares)
    if with_devices:
        aggs.append(distinct_with_null(device_column).alias("device_type_nb"))
    if with_secs_range:
        aggs += min_max_range(value_column)
    return keyed(events, key).groupBy(key).agg(*aggs)


# Exact median -------------------------------------------------------------

# Keys with at most this many distinct values get their median from one
# bounded aggregation; keys with more are narrowed down in rounds.
MEDIAN_MAX_DISTINCT = 65_536
# Number of equal-width value ranges a heavy key is split into per round.
MEDIAN_BUCKETS = 4_096

_PICK_KTH = """aggregate(
    array_sort(_vals),
    named_struct('acc', cast(0 as bigint), 'ans', cast(null as double)),
    (s, e) -> named_struct(
        'acc', s.acc + e.c,
        'ans', IF(s.ans IS NULL AND s.acc + e.c >= _k, e.v, s.ans)),
    s -> s.ans)"""


def exact_median(
    df: DataFrame,
    key: str,
    value: str,
    out: str = "median",
    max_distinct: int = MEDIAN_MAX_DISTINCT,
    buckets: int = MEDIAN_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Exact median of ``value`` per ``key``, skipping nulls.

    An even count averages the two middle values. Returns one row per
    non-null key; the median is null when all of the key's values are null.
    With ``weight``, each row stands for that many repeats of its value (a
    pre-counted table).

    The work never holds more than ``max_distinct`` values of one key in one
    task, however many rows the key has:

    1. Keys with more than ``max_distinct`` rows are found by counting. They
       are few by nature, so the rows of all others are told apart by a
       broadcast join and dealt by key once, for the weighted exact
       percentile, whose state is one entry per distinct value.
    2. Rows of the other keys are pre-aggregated to (key, value, count);
       repeats collapse map-side. This table is stored, and all later steps
       read it. Keys left with at most ``max_distinct`` values go as in 1.
    3. Heavier keys look for the two middle ranks by splitting their current
       value range into ``buckets`` equal-width ranges, counting rows per
       range (a distributed aggregation), and keeping the range that holds
       the rank. The range's distinct count falls every round; once it is
       at most ``max_distinct`` the rank is read off a sorted array.
    """
    raw = F.col(value).cast("double")
    v = F.when(F.isnan(raw), F.lit(None).cast("double")).otherwise(raw)
    times = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    # Null (and NaN) values stay, so a key whose values are all missing still gets a row, with a null median.
    rows = df.where(F.col(key).isNotNull()).select(key, v.alias("_v"), times.alias("_c"))

    def above_limit(table: DataFrame) -> DataFrame:
        return table.groupBy(key).agg(F.count("_v").alias("_d")).where(F.col("_d") > max_distinct).select(key).checkpoint(eager=True)

    def medians(light: DataFrame) -> DataFrame:
        return light.repartition(key).groupBy(key).agg(F.percentile("_v", 0.5, F.col("_c")).alias(out))

    long_keys = above_limit(rows)
    if long_keys.isEmpty():
        return medians(rows)
    short = medians(rows.join(F.broadcast(long_keys), key, "left_anti"))
    path = run_folder(df.sparkSession, "value-counts")
    counted = rows.join(F.broadcast(long_keys), key, "left_semi").groupBy(key, "_v").agg(F.sum("_c").alias("_c"))
    counted.write.mode("errorifexists").parquet(path)
    vals = df.sparkSession.read.parquet(path)
    heavy_keys = above_limit(vals)
    light = short.unionByName(medians(vals.join(F.broadcast(heavy_keys), key, "left_anti")))
    if heavy_keys.isEmpty():
        return light
    heavy_vals = vals.where(F.col("_v").isNotNull()).join(F.broadcast(heavy_keys), key, "left_semi")
    heavy_stats = heavy_vals.groupBy(key).agg(
        F.sum("_c").cast("long").alias("_n"), F.count("_v").alias("_d"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    targets = heavy_stats.select(
        key,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_t"), F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k")),
                F.struct(F.lit(1).alias("_t"), (F.floor(F.col("_n") / 2) + 1).cast("long").alias("_k")),
            )
        ).alias("t"),
        "_lo",
        "_hi",
        "_d",
    ).select(key, "t._t", "t._k", "_lo", "_hi", "_d")
    resolved = []
    while True:
        targets = targets.checkpoint(eager=True)
        done = targets.where(F.col("_d") <= max_distinct)
        if not done.isEmpty():
            resolved.append(_pick_rank(heavy_vals, done, key).checkpoint(eager=True))
        targets = targets.where(F.col("_d") > max_distinct)
        if targets.isEmpty():
            break
        targets = _narrow(heavy_vals, targets, key, buckets)
    picked = resolved[0]
    for extra in resolved[1:]:
        picked = picked.unionByName(extra)
    heavy = picked.groupBy(key).agg(((F.min("_ans") + F.max("_ans")) / 2).alias(out))
    return light.unionByName(heavy)


def _in_range(vals: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    return vals.join(targets, key).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))


def _narrow(vals: DataFrame, targets: DataFrame, key: str, buckets: int) -> DataFrame:
    rows = _in_range(vals, targets, key)
    half_lo, half_hi = F.col("_lo") / 2, F.col("_hi") / 2
    scaled = (F.col("_v") / 2 - half_lo) / (half_hi - half_lo) * buckets
    bucket = F.when(F.col("_hi") > F.col("_lo"), F.least(F.floor(scaled), F.lit(buckets - 1))).otherwise(0)
    per = rows.groupBy(key, "_t", "_k", bucket.alias("_b")).agg(
        F.sum("_c").alias("_bc"),
        F.count(F.lit(1)).alias("_bd"),
        F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"),
    )
    w = Window.partitionBy(key, "_t").orderBy("_b")
    per = per.withColumn("_cum", F.sum("_bc").over(w))
    return per.where((F.col("_cum") - F.col("_bc") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        key,
        "_t",
        (F.col("_k") - (F.col("_cum") - F.col("_bc"))).alias("_k"),
        F.col("_bmin").alias("_lo"),
        F.col("_bmax").alias("_hi"),
        F.col("_bd").alias("_d"),
    )


def _pick_rank(vals: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    rows = _in_range(vals, targets, key)
    return (
        rows.groupBy(key, "_t", "_k")
        .agg(F.collect_list(F.struct(F.col("_v").alias("v"), F.col("_c").alias("c"))).alias("_vals"))
        .select(key, "_t", F.expr(_PICK_KTH).alias("_ans"))
    )


def approx_median(df: DataFrame, key: str, value: str, out: str = "median", accuracy: int = 10_000) -> DataFrame:
    """Approximate median per key with a mergeable quantile sketch.

    Relative rank error is 1 / ``accuracy``; the sketch is partially
    aggregated per input partition, so memory per key is bounded.
    """
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out))
    )


def session_statistics(events: DataFrame, key: str = "user_id", max_distinct: int = MEDIAN_MAX_DISTINCT) -> DataFrame:
    """Per key: row count, distinct devices, and min/max/median/range of seconds."""
    base = aggregate_activity(events, key, shares=[])
    med = exact_median(events, key, "secs_elapsed", "secs_med", max_distinct=max_distinct)
    return base.join(med, key, "left").select(
        key, "sessions_nb", "device_type_nb", "secs_min", "secs_max", "secs_med", "secs_range"
    )


def activity_features(events: DataFrame, key: str = "user_id", max_distinct: int = MEDIAN_MAX_DISTINCT) -> DataFrame:
    """The 58 activity features per key, in ``ACTIVITY_COLUMNS`` order."""
    base = aggregate_activity(events, key)
    med = exact_median(events, key, "secs_elapsed", "secs_med", max_distinct=max_distinct)
    return base.join(med, key, "left").select(key, *ACTIVITY_COLUMNS)


# Counts that merge --------------------------------------------------------

# Distinct devices, the range and the median of seconds follow from these counts.
VALUE_KEYS = ["device_type", "secs_elapsed"]
# Columns of which one null makes some shares null.
_NULL_COLUMNS = sorted({s.column for s in ALL_SHARES if s.propagate_nulls})
MATCH_COUNTS = ["sessions_nb", *[s.name for s in ALL_SHARES], *[f"null_{c}" for c in _NULL_COLUMNS]]


def match_counts(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: all rows, the rows that match each share's rule, and null values.

    Tables of different parts of a log add up to that of the whole (``add_counts``).
    """
    rules = [F.count_if(F.coalesce(s.match(), F.lit(False))).alias(s.name) for s in ALL_SHARES]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in _NULL_COLUMNS]
    return keyed(events, key).groupBy(key).agg(F.count(F.lit(1)).alias("sessions_nb"), *rules, *nulls)


def value_counts(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows (``n``) per key, device type and seconds elapsed; these tables add up, too."""
    return keyed(events, key).groupBy(key, *VALUE_KEYS).agg(F.count(F.lit(1)).alias("n"))


def add_counts(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Add up two tables of counts with the same columns."""
    counts = [c for c in one.columns if c not in keys]
    return one.unionByName(other).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def statistics_from_counts(values: DataFrame, key: str = "user_id", max_distinct: int = MEDIAN_MAX_DISTINCT) -> DataFrame:
    """Distinct devices and the range and exact median of seconds per key, from ``value_counts``."""
    base = values.groupBy(key).agg(distinct_with_null("device_type").alias("device_type_nb"), *min_max_range("secs_elapsed"))
    return base.join(exact_median(values, key, "secs_elapsed", "secs_med", max_distinct, weight="n"), key, "left")


def features_from_counts(matches: DataFrame, values: DataFrame, key: str = "user_id") -> DataFrame:
    """The 58 activity features per key, as ``activity_features`` gives them for the whole log."""
    total = F.col("sessions_nb")
    shares = []
    for spec in ALL_SHARES:
        share = F.col(spec.name) / total
        if spec.propagate_nulls:
            share = F.when(F.col(f"null_{spec.column}") == 0, share)
        shares.append(share.alias(spec.name))
    return matches.select(key, total, *shares).join(statistics_from_counts(values, key), key).select(key, *ACTIVITY_COLUMNS)

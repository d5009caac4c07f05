"""Categorical encoding: level counts, rare-level pooling, one-hot, labels.

At a pooling share s at most 1/s levels per column can be kept. Fitting first
finds at most 2/s candidates per column, among them every level that can be
kept, with a frequent-items summary that tasks merge. It then counts only
those exactly and all others together. Neither the shuffle nor what comes
back to the driver grows with the number of distinct values.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import vocab


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, users): rows per level of each column, null a level."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
        ).alias("kv")
    )
    return stacked.groupBy(F.col("kv.column_name").alias("column_name"), F.col("kv.level").alias("level")).agg(
        F.count(F.lit(1)).alias("users")
    )


@dataclass
class ColumnLevels:
    """Fitted levels of one column."""

    kept: list[str]
    null_kept: bool
    has_rare: bool
    counts: dict = field(default_factory=dict)
    rare_users: int = 0

    def pooled_levels(self, rare_token: str, null_token: str) -> list[str]:
        levels = sorted(self.kept)
        if self.null_kept and null_token not in levels:
            levels.append(null_token)
        if self.has_rare and rare_token not in levels:
            levels.append(rare_token)
        return levels


@dataclass
class EncodingModel:
    """Kept levels per column, fitted once and reused for every scoring run."""

    columns: dict[str, ColumnLevels]
    rows: int
    threshold: float
    rare_token: str = vocab.RARE_TOKEN
    null_token: str = vocab.NULL_TOKEN
    # Numeric columns that no job declares; they are features as they are.
    numbers: list[str] = field(default_factory=list)

    # Applying ------------------------------------------------------------
    def pooled(self, name: str, c: Column | None = None) -> Column:
        """The column with rare levels replaced by the pooled token; nulls kept."""
        levels = self.columns[name]
        x = F.col(name) if c is None else c
        x = x.cast("string")
        frequent = x.isin(levels.kept) if levels.kept else F.lit(False)
        keep = F.when(x.isNull(), F.lit(levels.null_kept)).otherwise(frequent)
        return F.when(keep, x).otherwise(F.lit(self.rare_token))

    def filled(self, name: str, c: Column | None = None) -> Column:
        """Pooled, then a remaining null becomes the null token."""
        return F.coalesce(self.pooled(name, c), F.lit(self.null_token))

    def levels(self, name: str) -> list[str]:
        return self.columns[name].pooled_levels(self.rare_token, self.null_token)

    def indicator_columns(self, names: Sequence[str] | None = None) -> list[Column]:
        """Wide one-hot: one 0/1 column per level of each column, none dropped."""
        names = list(self.columns) if names is None else names
        used: set[str] = set()
        out = []
        for name in names:
            value = self.filled(name)
            for level in self.levels(name):
                out.append((value == F.lit(level)).cast("int").alias(feature_name(f"{name}_{level}", used)))
        return out

    def indicator_names(self, names: Sequence[str] | None = None) -> list[str]:
        names = list(self.columns) if names is None else names
        used: set[str] = set()
        return [feature_name(f"{n}_{lv}", used) for n in names for lv in self.levels(n)]

    def long_values(self, df: DataFrame, id_column: str, pooled_only: bool = False) -> DataFrame:
        """(id, column_name, value) per row and encoded column."""
        pick = self.pooled if pooled_only else self.filled
        return df.select(
            id_column,
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("column_name"), pick(n).alias("value")) for n in self.columns])
            ).alias("kv"),
        ).select(id_column, "kv.column_name", "kv.value")

    def long_indicators(self, df: DataFrame, id_column: str) -> DataFrame:
        """(id, column_name, level, value): one row per row, column and level."""
        pairs = []
        for n in self.columns:
            value = self.filled(n)
            for level in self.levels(n):
                pairs.append(
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.lit(level).alias("level"),
                        (value == F.lit(level)).cast("int").alias("value"),
                    )
                )
        return df.select(id_column, F.explode(F.array(*pairs)).alias("kv")).select(
            id_column, "kv.column_name", "kv.level", "kv.value"
        )

    def pooled_counts(self, spark: SparkSession) -> DataFrame:
        """(column_name, level, users) after pooling and null filling, from the fit."""
        rows = []
        for name, lv in self.columns.items():
            totals: dict[str, int] = {}
            for level, users in lv.counts.items():
                target = self.null_token if level is None else level
                totals[target] = totals.get(target, 0) + users
            if lv.rare_users:
                totals[self.rare_token] = totals.get(self.rare_token, 0) + lv.rare_users
            rows += [(name, level, int(users)) for level, users in totals.items()]
        return spark.createDataFrame(rows, "column_name string, level string, users bigint")

    # Storage -------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "rows": self.rows,
                "threshold": self.threshold,
                "rare_token": self.rare_token,
                "null_token": self.null_token,
                "numbers": self.numbers,
                "columns": {
                    n: {"kept": lv.kept, "null_kept": lv.null_kept, "has_rare": lv.has_rare} for n, lv in self.columns.items()
                },
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "EncodingModel":
        d = json.loads(text)
        cols = {n: ColumnLevels(v["kept"], v["null_kept"], v["has_rare"]) for n, v in d["columns"].items()}
        return cls(cols, d["rows"], d["threshold"], d["rare_token"], d["null_token"], d.get("numbers", []))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncodingModel":
        return cls.from_json(spark.read.json(path).first()["model"])


def frequent_level_counts(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """(column_name, level, other, users): exact counts of all levels that hold at least ``share`` of the rows.

    Some rarer levels may be among them. The remaining ones are one row per column, with ``other`` set.
    """
    names = [f"_c{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("string").alias(n) for c, n in zip(columns, names)])
    found = values.freqItems(names, share / 2).first()
    entries = []
    for column, name, items in zip(columns, names, found):
        listed = F.col(name).isNull() | F.col(name).isin([v for v in items if v is not None])
        entries.append(
            F.struct(F.lit(column).alias("column_name"), F.when(listed, F.col(name)).alias("level"), (~listed).alias("other"))
        )
    return values.select(F.explode(F.array(*entries)).alias("kv")).groupBy("kv.column_name", "kv.level", "kv.other").agg(
        F.count(F.lit(1)).alias("users")
    )


def fit_rare_pooling(
    df: DataFrame,
    columns: Sequence[str],
    share: float = vocab.RARE_SHARE,
    rare_token: str = vocab.RARE_TOKEN,
    null_token: str = vocab.NULL_TOKEN,
) -> EncodingModel:
    """Fit pooling: a level held by strictly fewer than share x rows is rare.

    Null is a level like any other. ``share`` must be at least 0.0002.
    """
    counts = frequent_level_counts(df, columns, share).collect() if columns else []
    rows = sum(r["users"] for r in counts if r["column_name"] == columns[0])
    threshold = share * rows
    model_cols = {c: ColumnLevels([], False, False, {}) for c in columns}
    for r in counts:
        lv = model_cols[r["column_name"]]
        if r["other"] or r["users"] < threshold:
            lv.has_rare = True
            lv.rare_users += r["users"]
            continue
        if r["level"] is None:
            lv.null_kept = True
        else:
            lv.kept.append(r["level"])
        lv.counts[r["level"]] = r["users"]
    for lv in model_cols.values():
        lv.kept.sort()
    return EncodingModel(model_cols, rows, threshold, rare_token, null_token)


_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def feature_name(raw: str, used: set[str] | None = None) -> str:
    """Lower snake case; a repeated name gets a numeric suffix."""
    name = _NON_WORD.sub("_", raw).strip("_").lower() or "x"
    if used is None:
        return name
    candidate, i = name, 2
    while candidate in used:
        candidate = f"{name}_{i}"
        i += 1
    used.add(candidate)
    return candidate


def label_dictionary(df: DataFrame, label: str) -> list[str]:
    """Distinct non-null labels in binary (code point) order; index = position."""
    labels = [r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct().collect()]
    return sorted(labels)


def label_index(labels: Sequence[str], label: str) -> Column:
    """Label text to its class index; unknown text gives null."""
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return F.try_element_at(mapping, F.col(label)) if labels else F.lit(None).cast("int")

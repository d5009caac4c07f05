"""Features from user columns that no job declares, made by the type of each column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.functions import vocab
from tripcast.operators.encoding import feature_name, fit_rare_pooling
from tripcast.operators.users import ID, LABEL, column_kinds
from tripcast.plans.features import with_holiday_flags


def discovered_features(users: DataFrame, holidays: DataFrame, path: str) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Write one feature row per row of ``users``, from every column but the id and the label.

    A number stays as it is. Text gives a 0/1 feature for each level that is left after
    rare ones are pooled, null being a level. A date gives its calendar features and the
    optional parts, and its weekday counts as text. Columns of other types are left out.

    Return the written table and (source column, feature, name in the table) for each
    feature. Feature names keep a level's exact text; names in the table are plain words.
    """
    kinds = column_kinds(users.schema)
    named = {f"c{i}": name for i, (name, _) in enumerate(kinds)}
    of_kind = {kind: [c for c, (_, k) in zip(named, kinds, strict=True) if k == kind] for kind in ("temporal", "categorical", "numeric")}
    quoted = {c: F.col(f"`{name.replace('`', '``')}`") for c, name in named.items()}
    rows = users.select(ID, LABEL, *(F.to_date(x).alias(c) if c in of_kind["temporal"] else x.alias(c) for c, x in quoted.items()))
    rows = with_holiday_flags(rows, holidays, {f"{c}_holiday": c for c in of_kind["temporal"]})

    parts = []
    for c in of_kind["temporal"]:
        parts += [
            cal.weekend_flag(c, vocab.PRESET_WEEKEND_DAYS).alias(f"{c}_weekend"),
            cal.day_of_month(c).alias(f"{c}_day"),
            cal.season_flag(c, vocab.SEASON_MONTHS).alias(f"{c}_season"),
            cal.weekday_category(c).alias(f"{c}_wday"),
            *cal.extra_parts(c, c),
        ]
    rows = rows.select("*", *parts)
    texts = of_kind["categorical"] + [f"{c}_wday" for c in of_kind["temporal"]]
    numbers = [c for c in rows.columns if c not in (ID, LABEL, *of_kind["temporal"], *texts)]
    encoding = fit_rare_pooling(rows, texts) if texts else None
    rows = rows.select(ID, LABEL, *numbers, *(encoding.filled(t).alias(t) for t in texts))

    def source_and_name(column: str) -> tuple[str, str]:
        source, _, part = column.partition("_")
        return named[source], named[source] + (f"_{part}" if part else "")

    made = [(*source_and_name(c), F.col(c)) for c in numbers]
    for t in texts:
        source, name = source_and_name(t)
        made += [(source, f"{name}_{level}", (F.col(t) == level).cast("int")) for level in encoding.levels(t)]
    used = {ID, LABEL}
    dictionary = [(source, name, feature_name(name, used)) for source, name, _ in made]
    columns = [value.cast("double").alias(stored) for (_, _, value), (_, _, stored) in zip(made, dictionary, strict=True)]
    rows.select(ID, LABEL, *columns).write.mode("errorifexists").parquet(path)
    return users.sparkSession.read.parquet(path), dictionary


def feature_totals(table: DataFrame, dictionary: list[tuple[str, str, str]]) -> DataFrame:
    """Per feature, how many rows have a value, and the values' sum (null if none has one)."""
    sums = table.agg(*(f(stored) for _, _, stored in dictionary for f in (F.count, F.sum))).first() if dictionary else ()
    rows = [(source, name, sums[2 * i], sums[2 * i + 1]) for i, (source, name, _) in enumerate(dictionary)]
    return table.sparkSession.createDataFrame(rows, "column_name string, feature string, users bigint, total double")

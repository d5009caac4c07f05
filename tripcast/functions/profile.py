"""Column expressions for repairing and flagging user profiles.

All functions return ``Column`` expressions, so they run inside Spark's
generated code and compose into one ``select``. Null handling follows the
profile rules: comparisons pass a null through as null, while membership
tests treat a null as "not a member" (0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_flag(predicate: Column) -> Column:
    """Boolean to 0/1; a null predicate stays null."""
    return predicate.cast("int")


def member_flag(c: str | Column, values: Sequence) -> Column:
    """1 when the value is in ``values``, else 0; a null value gives 0."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False)).cast("int")


def is_member(c: str | Column, values: Sequence) -> Column:
    """Null-safe membership test: a null value is not a member."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def out_of_range_flag(c: str | Column, low: float, high: float) -> Column:
    """1 when value < low or value > high; null stays null."""
    x = _col(c)
    return as_flag((x < low) | (x > high))


def equals_flag(c: str | Column, value) -> Column:
    return as_flag(_col(c) == value)


def at_least_flag(c: str | Column, bound) -> Column:
    return as_flag(_col(c) >= bound)


def repair_age(
    c: str | Column,
    low: float,
    high: float,
    birth_year_low: float,
    birth_year_high: float,
    base_year: float,
) -> Column:
    """Null implausible ages and turn birth years into ages.

    A value in [low, high] is kept; a value in [birth_year_low,
    birth_year_high) is read as a birth year and becomes base_year - value;
    anything else, null included, becomes null. Repaired values are not
    checked again.
    """
    x = _col(c)
    return (
        F.when((x >= low) & (x <= high), x)
        .when((x >= birth_year_low) & (x < birth_year_high), F.lit(base_year) - x)
        .otherwise(F.lit(None).cast("double"))
    )


def recode(c: str | Column, old: str, new: str) -> Column:
    """Replace one exact value; everything else, null included, passes."""
    x = _col(c)
    return F.when(x == old, F.lit(new)).otherwise(x)


def combination_flag(rules: Sequence[tuple[Column, Column]]) -> Column:
    """1 when any (left, right) predicate pair both hold, else 0; nulls are false."""
    expr = F.lit(False)
    for left, right in rules:
        expr = expr | (F.coalesce(left, F.lit(False)) & F.coalesce(right, F.lit(False)))
    return expr.cast("int")


def typical_flow_flag(method: str | Column, flow: str | Column, rules) -> Column:
    """Typical signup method x flow combinations; ``rules`` is [(methods, flow)]."""
    return combination_flag([(is_member(method, methods), _col(flow) == code) for methods, code in rules])


def typical_app_flag(app: str | Column, device: str | Column, rules) -> Column:
    """Typical signup app x device combinations; ``rules`` is [(app, devices)]."""
    return combination_flag([(_col(app) == name, is_member(device, devices)) for name, devices in rules])


def contains_flag(c: str | Column, text: str) -> Column:
    """1 when ``text`` occurs anywhere (case-sensitive); null stays null."""
    return as_flag(_col(c).contains(text))


def fold_synonyms(c: str | Column, families: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Fold variants into family names; other values, null included, pass through."""
    x = _col(c)
    expr = None
    for family, variants in families:
        cond = is_member(x, variants)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return x if expr is None else expr.otherwise(x)


def atypical_pair_flag(
    device: str | Column,
    browser: str | Column,
    unknown: str,
    allowed: Sequence[tuple[str, Sequence[str]]],
) -> Column:
    """0 when the browser is unknown or the (device, browser) pair is allowed, else 1.

    A null browser gives null; a null device only fails the allow-list.
    """
    b = _col(browser)
    ok = b == unknown
    for dev, browsers in allowed:
        ok = ok | (F.coalesce(_col(device) == dev, F.lit(False)) & b.isin(list(browsers)))
    return F.when(b.isNull(), F.lit(None).cast("int")).otherwise(F.when(ok, 0).otherwise(1))


def code_to_category(c: str | Column) -> Column:
    """A numeric code as plain decimal text; null stays null."""
    return _col(c).cast("long").cast("string")

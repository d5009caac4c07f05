"""Column expressions for parsing dates and deriving calendar features.

Parsing never raises on bad input: unreadable text or numbers give null,
so a single malformed row cannot fail a job (Spark runs with ANSI mode, so
the ``try_`` builders are used throughout).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.profile import member_flag

# Year-month-day text: four-digit year, one- or two-digit month and day,
# dash separated, nothing before or after.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """Strict year-month-day text to a date; anything else gives null."""
    x = _col(c)
    return F.when(x.rlike(YMD_PATTERN), F.try_to_date(x, "yyyy-M-d")).otherwise(
        F.lit(None).cast("date")
    )


def parse_compact_timestamp(c: str | Column) -> Column:
    """A 14-digit number yyyyMMddHHmmss to a timestamp without time zone.

    The digits are split arithmetically, so no text or floating-point round
    trip is involved and exact midnights stay valid. Numbers without exactly
    14 digits, or naming no real date and time, give null.
    """
    t = _col(c).cast("long")
    year = F.floor(t / F.lit(10**10)).cast("int")
    month = (F.floor(t / F.lit(10**8)) % 100).cast("int")
    day = (F.floor(t / F.lit(10**6)) % 100).cast("int")
    hour = (F.floor(t / F.lit(10**4)) % 100).cast("int")
    minute = (F.floor(t / F.lit(100)) % 100).cast("int")
    second = (t % 100).cast("int")
    valid = (t >= 10**13) & (t < 10**14) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    ).otherwise(F.lit(None).cast("timestamp_ntz"))


def timestamp_date(c: str | Column) -> Column:
    return F.to_date(_col(c))


def weekday_number(c: str | Column) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(c))


def weekday_category(c: str | Column) -> Column:
    """Weekday number as text ('1' Sunday to '7' Saturday)."""
    return F.dayofweek(_col(c)).cast("string")


def weekend_flag(c: str | Column, days: Sequence[int] = (1, 7)) -> Column:
    """1 when the weekday number (Sunday 1) is in ``days``; null date gives null.

    The default counts Saturday and Sunday.
    """
    return F.dayofweek(_col(c)).isin(list(days)).cast("int")


def season_flag(c: str | Column, months: Sequence[int]) -> Column:
    """1 when the month is in ``months``; a null date gives 0."""
    return member_flag(F.month(_col(c)), months)


def day_of_month(c: str | Column) -> Column:
    return F.dayofmonth(_col(c))


def week_block(c: str | Column) -> Column:
    """Seven-day blocks counted from 1 January (1 to 53), not ISO weeks."""
    return (F.floor((F.dayofyear(_col(c)) - 1) / 7) + 1).cast("int")


def day_difference(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole days from ``earlier`` to ``later``; null if either is null."""
    return F.datediff(_col(later), _col(earlier))


def pairwise_differences(dates: dict[str, str | Column]) -> list[Column]:
    """``d_<i>_<j>`` = i - j in days for every ordered pair of named dates."""
    out = []
    for i, ci in dates.items():
        for j, cj in dates.items():
            if i != j:
                out.append(day_difference(ci, cj).alias(f"d_{i}_{j}"))
    return out


def extra_parts(c: str | Column, prefix: str) -> list[Column]:
    """Optional calendar parts: year, quarter, month, week block, day of year, null flag."""
    d = _col(c)
    return [
        F.year(d).alias(f"{prefix}_year"),
        F.quarter(d).alias(f"{prefix}_quarter"),
        F.month(d).alias(f"{prefix}_month"),
        week_block(d).alias(f"{prefix}_week"),
        F.dayofyear(d).alias(f"{prefix}_yday"),
        d.isNull().cast("int").alias(f"{prefix}_na"),
    ]

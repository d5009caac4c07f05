"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def join_lookup(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` to a lookup table ``right``.

    ``right`` is counted first; it is broadcast only when it has at most
    ``max_broadcast_rows`` rows. Beyond that the join is left to the planner
    (a shuffle join, with adaptive execution splitting skewed keys), so a
    lookup that grows with the data never has to fit in one task.
    """
    if right.count() <= max_broadcast_rows:
        right = F.broadcast(right)
    return left.join(right, on=on, how=how)

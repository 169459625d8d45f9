"""Joins against small per-key tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    bound: DataFrame | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a per-key table that is usually small.

    ``bound`` is a cheap table whose row count bounds ``small`` (for example
    the runs table bounds any per-run aggregate).  Only when that count is
    under ``max_rows`` is ``small`` broadcast; otherwise the join is left to
    a shuffle join, where adaptive execution splits skewed keys.
    """
    rows = (bound if bound is not None else small).count()
    if rows <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)

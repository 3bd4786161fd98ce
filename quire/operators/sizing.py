"""Broadcasting only what is known to be small.

A broadcast copies a table into every executor, so it is used only after the
table's row count has been measured and found under a bound. Above the bound
the caller gets the table back unchanged and Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count replicated to executors for a lookup side.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else as is."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def collect_if_small(df: DataFrame, column: str, max_rows: int = BROADCAST_MAX_ROWS) -> list | None:
    """The values of ``column`` when ``df`` has at most ``max_rows`` rows, else None."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return [r[column] for r in rows]

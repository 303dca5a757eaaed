"""Size checks: which tables may be broadcast, and how many tasks a table needs.

A table is broadcast to every executor only after counting that it holds at most a given number of rows; above the bound the join is left to Spark's
shuffle join (which AQE can still split when one key is very large).

Jobs that sort or group whole rows get more tasks as their input grows, so that no task's memory does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for per-load tables (one row per load) and similar small sides.
MAX_BROADCAST_ROWS = 1_000_000

# Rows that one task sorts or groups; whole claim lines take about 100 MB then.
TASK_ROWS = 250_000


def at_most(df: DataFrame, rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``rows`` rows."""
    return df.count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, else unchanged."""
    return F.broadcast(df) if at_most(df, rows) else df


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks should share the rows of ``tables``: one for every ``TASK_ROWS``, and no fewer than can run at once."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-sum(t.count() for t in tables) // TASK_ROWS))

"""The work queue of loads waiting to be checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS


def pending_loads(queue: DataFrame) -> DataFrame:
    """Distinct loads with an active queue entry, in queue order.

    A load queued twice is listed once, with ``FirstID`` its smallest active ID and
    ``ActiveEntries`` its number of active entries. Keys compare exactly, so a
    tenant with a trailing space is a load of its own.
    """
    return (
        queue.where(F.col("IsActive") == 1)
        .groupBy(*LOAD_KEYS)
        .agg(F.min("ID").alias("FirstID"), F.count(F.lit(1)).alias("ActiveEntries"))
        .orderBy("FirstID")
    )

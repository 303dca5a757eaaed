"""Numbering the rows of groups in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number within its ``group`` from 0, in ascending ``order`` (nulls first).

    Rows are dealt to tasks by ranges of group and order, so a very large group is spread
    over many tasks. Each task numbers its own rows; what comes before them is known from the
    tasks' counts. A null is a group of its own. Rows equal in all of ``order`` that come in
    large numbers share a task, so ``order`` should tell rows apart.
    """
    keys = [group, *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper part of this id is the task's number, the lower part the row's number in the task.
    sorted_rows = stage(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    counts = sorted_rows.groupBy(F.col(group).alias("_group"), F.shiftright("_row", 33).alias("_task"))
    counts = counts.agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first"))
    counts = stage(counts.select("_group", "_task", "_offset"), "row-offsets")
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_row", 33) == F.col("_task"))
    numbered = sorted_rows.join(broadcast_if_small(counts), same)
    return numbered.select(*rows.columns, (F.col("_row") + F.col("_offset")).alias("place"))

"""Holes in per-group sequence numbers (claim lines of a claim).

After sorting a group's numbers (repeats kept), every pair of neighbours that differ
by more than one is a hole. Counting does not need the sort: holes = runs of
consecutive numbers - 1. Numbers are kept as the bits of one 64-bit mask for each block of 64
numbers; masks combine by OR, also before the shuffle, and a run starts at a bit whose
lower neighbour is missing. The last number of a block also tells the next block that it is there,
so blocks need not meet. The lines are read once, and a group with very many lines is spread
over many tasks. Listing each hole with its neighbour uses a window over the distinct numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import line_number
from claimcheck.functions.text import loose_text


def _distinct_numbers(
    lines: DataFrame, group_column: str, sequence_column: str, keys: Sequence[str], lenient: bool = False, loose: bool = False
) -> DataFrame:
    group = loose_text(F.col(group_column)) if loose else F.col(group_column)
    return (
        lines.select(*keys, group.alias("_group"), line_number(sequence_column, strict=not lenient).cast("long").alias("_n"))
        .where(F.col("_n").isNotNull())
        .distinct()
    )


def gap_counts(
    lines: DataFrame,
    group_column: str = "ClaimNumber",
    sequence_column: str = "ClaimLine",
    keys: Sequence[str] = LOAD_KEYS,
    lenient: bool = False,
    loose: bool = False,
) -> DataFrame:
    """Per load: ``Holes``, the number of holes over all groups. Loads without holes get 0;
    loads whose numbers are all NULL get no row. ``lenient`` skips unreadable numbers
    instead of failing (the caller counts them separately); ``loose`` groups ignoring case
    and trailing spaces."""
    group = loose_text(F.col(group_column)) if loose else F.col(group_column)
    numbers = lines.select(*keys, group.alias("_group"), line_number(sequence_column, strict=not lenient).cast("long").alias("_n"))
    block, bit = F.shiftright("_n", 6), F.col("_n").bitwiseAND(63).cast("int")
    own = F.struct(block.alias("_block"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mask"), F.lit(0).alias("_before"))
    following = F.struct((block + 1).alias("_block"), F.lit(0).cast("long").alias("_mask"), F.lit(1).alias("_before"))
    marks = F.when(bit == 63, F.array(own, following)).otherwise(F.array(own))
    blocks = numbers.where("_n IS NOT NULL").select(*keys, "_group", F.inline(marks)).groupBy(*keys, "_group", "_block")
    blocks = blocks.agg(F.bit_or("_mask").alias("_mask"), F.max("_before").cast("long").alias("_before"))
    lower_neighbours = F.shiftleft("_mask", 1).bitwiseOR(F.col("_before"))
    starts = F.bit_count(F.col("_mask").bitwiseAND(F.bitwise_not(lower_neighbours)))
    per_group = blocks.groupBy(*keys, "_group").agg((F.sum(starts) - 1).alias("_holes"))
    return per_group.groupBy(*keys).agg(F.sum("_holes").cast("long").alias("Holes"))


def gap_rows(
    lines: DataFrame,
    group_column: str = "ClaimNumber",
    sequence_column: str = "ClaimLine",
    keys: Sequence[str] = LOAD_KEYS,
) -> DataFrame:
    """One row per hole: the group, ``LineBefore`` (the number before the hole) and
    ``MissingLines`` (how many numbers are skipped)."""
    numbers = _distinct_numbers(lines, group_column, sequence_column, keys)
    order = Window.partitionBy(*keys, "_group").orderBy("_n")
    return (
        numbers.withColumn("_next", F.lead("_n").over(order))
        .where(F.col("_next") - F.col("_n") > 1)
        .select(
            *keys,
            F.col("_group").alias(group_column),
            F.col("_n").cast("int").alias("LineBefore"),
            (F.col("_next") - F.col("_n") - 1).cast("int").alias("MissingLines"),
        )
    )

"""Running totals over arrays inside a row, in Spark expressions whose time stays near the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(values: Column) -> Column:
    """``values`` cut into about as many blocks as each block has elements; an empty array gives one empty block."""

    def cut(v: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1))
        last = F.greatest(F.ceil(F.size(v) / width).cast("int"), F.lit(1)) - 1
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(v, k * width + 1, width))

    return bind(values, cut)


def running(values: Column, start: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers in ``values``, all those before it merged; ``start`` where there are none.

    ``merge`` must be associative and leave numbers as they are when merged with ``start``.
    Growing an array copies it each time, so blocks are gone through on their own, then their totals.
    """
    nothing = F.struct(F.lit(start).alias("so_far"), F.array().cast("array<int>").alias("before"))

    def go_through(numbers: Column) -> Column:
        step = lambda s, x: F.struct(merge(s["so_far"], x).alias("so_far"), F.array_append(s["before"], s["so_far"]).alias("before"))
        return F.aggregate(numbers, nothing, step)

    def join_up(blocks: Column) -> Column:
        earlier = go_through(F.transform(blocks, lambda b: b["so_far"]))["before"]
        return F.flatten(F.zip_with(blocks, earlier, lambda b, e: F.transform(b["before"], lambda x: merge(e, x))))

    return bind(F.transform(in_blocks(values), go_through), join_up)

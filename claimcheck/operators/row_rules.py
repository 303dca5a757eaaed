"""Evaluation of row rules: one boolean flag column per rule, counted in one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators.rules import LookupCheck, RowRule


def flag_column(index: int) -> str:
    return f"_flag{index}"


def error_column(index: int) -> str:
    return f"_errors{index}"


def flag_lines(lines: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """The lines with one non-NULL boolean column per rule (``_flag0``, ``_flag1``, ...)."""
    for i, rule in enumerate(rules):
        slot = flag_column(i)
        if isinstance(rule, LookupCheck):
            lines = rule.prepare(lines, slot)
        else:
            lines = lines.withColumn(slot, rule.flag(lines))
    return lines


def any_flag(rules: Sequence[RowRule]) -> Column:
    cols = [F.col(flag_column(i)) for i in range(len(rules))]
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def broken_rule_names(rules: Sequence[RowRule]) -> Column:
    """Names of the rules a flagged line breaks, sorted and distinct."""
    names = [F.when(F.col(flag_column(i)), F.lit(r.test_name)) for i, r in enumerate(rules)]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))


def unreadable_column(index: int) -> str:
    return f"_unreadable{index}"


def count_errors(
    flagged: DataFrame, rules: Sequence[RowRule], keys: Sequence[str] = LOAD_KEYS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Per group: ``TotalCount``, one error count per rule (``_errors0``, ...), the number
    of lines each rule could not read (``_unreadable0``, ... for rules that mark them)
    and any ``extra`` aggregates.

    A single hash aggregate with map-side partial aggregation, so a load holding a
    large share of all lines costs no more than any other.
    """
    unreadable = [
        F.count_if(r.unreadable()).alias(unreadable_column(i)) for i, r in enumerate(rules) if r.unreadable() is not None
    ]
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("TotalCount"),
        *[F.count_if(F.col(flag_column(i))).alias(error_column(i)) for i in range(len(rules))],
        *unreadable,
        *extra,
    )

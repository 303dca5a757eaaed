"""Null-aware lookup matching.

``value NOT IN (SELECT code FROM lookup)`` is evaluated as a left join of the lines
to the *distinct* codes plus two facts about the code set (is it empty, does it hold
a NULL). This fuses with the other row rules in one pass over the lines, never
multiplies rows, and never becomes a nested-loop join over codes. The code set is
broadcast only when its counted size is under a fixed bound; above it Spark plans a
shuffle join instead.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.functions.text import loose_text
from claimcheck.sources.lookups import code_set


def _source_column(src) -> Column:
    from claimcheck.operators.rules import _col

    return _col(src)


def rule_codes(rule) -> DataFrame:
    """The distinct codes a lookup rule matches against (normalised in loose mode)."""
    codes = code_set(rule.lookup, _source_column(rule.lookup_column))
    if rule.loose:
        codes = codes.select(loose_text(F.col("Code")).alias("Code")).distinct()
    return codes


def attach_matches(lines: DataFrame, rule, slot: str) -> DataFrame:
    """Join each source expression of a lookup rule to the code set and add the
    rule's error flag as column ``slot``."""
    codes = rule_codes(rule)
    stats = rule.code_stats()

    parts = []
    for i, src in enumerate(rule.sources):
        value = _source_column(src)
        if rule.loose:
            value = loose_text(value)
        key, hit = f"_{slot}_key{i}", f"_{slot}_hit{i}"
        side = codes.select(F.col("Code").alias(key), F.lit(True).alias(hit))
        if stats.broadcastable:
            side = F.broadcast(side)
        lines = lines.join(side, value == F.col(key), "left").drop(key)
        if stats.is_empty:
            parts.append(F.lit(True))
        elif stats.has_null:
            parts.append(F.lit(False))
        else:
            parts.append(value.isNotNull() & F.col(hit).isNull())
    flag = reduce(and_, parts)
    hits = [f"_{slot}_hit{i}" for i in range(len(rule.sources))]
    return lines.withColumn(slot, flag).drop(*hits)

"""Per-tenant duplicate keys.

Each tenant rule names the columns that identify a line for that tenant. The lines
are joined to the (small, size-checked) rule table on the tenant, each line gets its
key as a struct of the rule's columns, and key groups are counted with a partial
aggregate. One pass over the lines serves every rule, whatever
its key columns; a tenant with two rules is simply joined twice.

Key values compare raw: text exactly (``'10.0'`` differs from ``'10.00'``), dates as
``yyyy-MM-dd`` text, and NULLs equal each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS

# Largest rule table joined by broadcast; the rule table is configuration, and a
# larger one falls back to a shuffle join on the tenant column.
BROADCAST_MAX_RULES = 100_000

RULE_COLUMNS = ("RuleID", "HealthPlan", "TestName", "KeyColumns", "ThresholdPercentage")


def logged_test_name() -> Column:
    """A tenant rule's logged name: its ``TestName`` + ``'_'`` + its ``HealthPlan``."""
    return F.concat(F.col("TestName"), F.lit("_"), F.col("HealthPlan"))


def rules_broadcastable(rules: DataFrame) -> bool:
    return rules.count() <= BROADCAST_MAX_RULES


def _sized(rules: DataFrame, small: bool | None) -> DataFrame:
    if small is None:
        small = rules_broadcastable(rules)
    return F.broadcast(rules) if small else rules


def rule_assignment(loads: DataFrame, rules: DataFrame, small: bool | None = None) -> DataFrame:
    """Each load matched with the tenant rules whose ``HealthPlan`` equals its own exactly.

    ``small`` says whether the rule table may be broadcast; when unknown it is counted."""
    picked = rules.select(*RULE_COLUMNS)
    return loads.select(*LOAD_KEYS).join(_sized(picked, small), "HealthPlan", "inner")


def key_struct(columns: Sequence[str], key_names: Column, normalise: Callable[[str], Column] | None = None) -> Column:
    """A line's key for a rule: a struct with one field per candidate column, holding the
    (optionally normalised) value when the rule's ``key_names`` list the column and NULL
    otherwise. Grouping on it compares raw typed values, NULLs equal."""
    fields = []
    for c in columns:
        expr = normalise(c) if normalise else F.col(c)
        fields.append(F.when(F.array_contains(key_names, F.lit(c)), expr).alias(c))
    return F.struct(*fields) if fields else F.struct(F.lit(None).alias("_none"))


def key_values(columns: Sequence[str], key: Column, key_names: Column) -> Column:
    """The key's values as text in the rule's column order (dates ``yyyy-MM-dd``); names
    that are not columns give NULL."""
    pairs = []
    for c in columns:
        pairs.extend([F.lit(c), key.getField(c).cast("string")])
    if not pairs:
        return F.transform(key_names, lambda name: F.lit(None).cast("string"))
    values = F.create_map(*pairs)
    return F.transform(key_names, lambda name: F.try_element_at(values, name))


def key_column_names(rules: DataFrame) -> frozenset[str]:
    """Distinct column names used in any rule's key.

    The rule table is configuration (a few rows per tenant); its distinct column
    names are a short list read once while building the plan, so the line scan can
    be pruned to those columns.
    """
    return frozenset(r[0] for r in rules.select(F.explode("KeyColumns")).distinct().collect())


def duplicate_groups(
    lines: DataFrame,
    rules: DataFrame,
    normalise: Callable[[str], Column] | None = None,
    key_names: frozenset[str] | None = None,
    small: bool | None = None,
) -> DataFrame:
    """One row per repeated key group: load, ``RuleID``, ``TestName`` (suffixed), ``KeyValues``, ``LineCount``.

    Lines are grouped on a struct of raw values; the text ``KeyValues`` are built only
    for the groups that repeat."""
    names = key_column_names(rules) if key_names is None else key_names
    columns = [c for c in lines.columns if c in names]
    picked = rules.select("RuleID", "HealthPlan", "TestName", "KeyColumns")
    keyed = lines.join(_sized(picked, small), "HealthPlan", "inner").select(
        *LOAD_KEYS,
        "RuleID",
        logged_test_name().alias("TestName"),
        "KeyColumns",
        key_struct(columns, F.col("KeyColumns"), normalise).alias("_key"),
    )
    groups = (
        keyed.groupBy(*LOAD_KEYS, "RuleID", "TestName", "KeyColumns", "_key")
        .agg(F.count(F.lit(1)).alias("LineCount"))
        .where(F.col("LineCount") > 1)
    )
    return groups.select(
        *LOAD_KEYS,
        "RuleID",
        "TestName",
        key_values(columns, F.col("_key"), F.col("KeyColumns")).alias("KeyValues"),
        "LineCount",
    )


def duplicate_counts(
    lines: DataFrame,
    rules: DataFrame,
    normalise: Callable[[str], Column] | None = None,
    key_names: frozenset[str] | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Per load and tenant rule: ``DuplicateGroups``, the number of key groups with two or more lines."""
    return (
        duplicate_groups(lines, rules, normalise, key_names, small)
        .groupBy(*LOAD_KEYS, "RuleID")
        .agg(F.count(F.lit(1)).alias("DuplicateGroups"))
    )

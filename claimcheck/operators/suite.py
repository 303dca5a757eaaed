"""Evaluating a whole suite over many loads in a few shared passes.

* all row rules: one aggregate over the lines (lookups joined on the way);
* each gap rule: one aggregate of bit masks;
* each SQL rule: the user's query, counted per load;
* tenant duplicate rules: one aggregate over the lines of tenants that have rules.

The per-load counts are joined on the load keys (one row per load on each side) and
unpivoted into one verdict row per load and rule. Evaluating the suite together
gives the same rows as evaluating each rule alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck import LOAD_KEYS
from claimcheck.functions.text import loose_text
from claimcheck.functions.verdicts import THRESHOLD_TYPE, gate_failed, rounded_percentage, result_status
from claimcheck.operators.custom_sql import sql_error_counts
from claimcheck.operators.duplicates import duplicate_counts, logged_test_name
from claimcheck.operators.gaps import gap_counts
from claimcheck.functions.amounts import line_number_unreadable
from claimcheck.operators.row_rules import (
    any_flag,
    count_errors,
    error_column,
    flag_column,
    flag_lines,
    unreadable_column,
)
from claimcheck.operators.rules import Suite

VERDICT_COLUMNS = (
    "TestCategory",
    "HealthPlan",
    "ProcessID",
    "TestName",
    "TotalCount",
    "ErrorCount",
    "ThresholdPercentage",
    "ErrorPercentage",
    "ResultStatus",
    "GateFailed",
)


def with_verdicts(counts: DataFrame) -> DataFrame:
    """Add ``ErrorPercentage``, ``ResultStatus`` and ``GateFailed`` to rows carrying
    ``TotalCount``, ``ErrorCount`` and ``ThresholdPercentage``."""
    pct = rounded_percentage(F.col("ErrorCount"), F.col("TotalCount"))
    return (
        counts.withColumn("ErrorPercentage", pct)
        .withColumn("ResultStatus", result_status(F.col("ErrorPercentage"), F.col("ThresholdPercentage")))
        .withColumn(
            "GateFailed", gate_failed(F.col("ErrorCount"), F.col("TotalCount"), F.col("ThresholdPercentage"))
        )
    )


def _rule_struct(category: str, name: str, threshold, errors: Column, unreadable: Column | None = None) -> Column:
    return F.struct(
        F.lit(category).alias("TestCategory"),
        F.lit(name).alias("TestName"),
        F.lit(str(threshold)).cast(THRESHOLD_TYPE).alias("ThresholdPercentage"),
        F.coalesce(errors, F.lit(0)).cast("long").alias("ErrorCount"),
        F.coalesce(unreadable if unreadable is not None else F.lit(0), F.lit(0)).cast("long").alias("Unreadable"),
    )


def unreadable_flag(index: int) -> str:
    return f"_cannot_read{index}"


def violating_lines(lines: DataFrame, rules, detail_columns: Sequence[str]) -> DataFrame:
    """The lines that break a row rule or that a rule cannot read, with one flag column per
    rule (``_flag0``, ...), the unreadable markers and the given detail columns.

    Staging this table lets one pass over the lines serve both the error counts and the
    failure detail; clean lines are not kept."""
    flagged = flag_lines(lines, rules)
    markers = [
        r.unreadable().alias(unreadable_flag(i)) for i, r in enumerate(rules) if r.unreadable() is not None
    ]
    keep = any_flag(rules)
    for m in markers:
        keep = keep | F.coalesce(m, F.lit(False))
    return flagged.where(keep).select(
        *LOAD_KEYS,
        *[c for c in detail_columns if c not in LOAD_KEYS],
        *[flag_column(i) for i in range(len(rules))],
        *markers,
    )


def _counts_from_violations(lines: DataFrame, suite: Suite, violations: DataFrame, extra) -> DataFrame:
    rules = suite.row_rules
    totals = lines.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("TotalCount"), *extra)
    errors = violations.groupBy(*LOAD_KEYS).agg(
        *[F.count_if(F.col(flag_column(i))).alias(error_column(i)) for i in range(len(rules))],
        *[
            F.count_if(F.col(unreadable_flag(i))).alias(unreadable_column(i))
            for i, r in enumerate(rules)
            if r.unreadable() is not None
        ],
    )
    return totals.join(errors, list(LOAD_KEYS), "left")


def per_load_counts(
    lines: DataFrame, suite: Suite, loads: DataFrame | None = None, violations: DataFrame | None = None
) -> DataFrame:
    """One wide row per load: ``TotalCount`` and one error count per fixed rule.

    With ``loads`` given, exactly those loads are reported (loads without lines get
    zero counts); otherwise every load present in ``lines``. With ``violations`` (a
    staged ``violating_lines`` table of these lines) the row-rule counts come from it
    and only a narrow count of the lines is added.
    """
    rules = suite.row_rules
    extra = [
        F.count_if(line_number_unreadable(r.sequence_column)).alias(f"_gapunreadable{j}")
        for j, r in enumerate(suite.gap_rules)
        if r.lenient
    ]
    if violations is None:
        counts = count_errors(flag_lines(lines, rules), rules, extra=extra)
    else:
        counts = _counts_from_violations(lines, suite, violations, extra)
    base = counts if loads is None else loads.select(*LOAD_KEYS).distinct().join(counts, list(LOAD_KEYS), "left")
    for j, rule in enumerate(suite.gap_rules):
        holes = gap_counts(lines, rule.group_column, rule.sequence_column, lenient=rule.lenient, loose=rule.loose).withColumnRenamed(
            "Holes", f"_gap{j}"
        )
        base = base.join(holes, list(LOAD_KEYS), "left")
    for k, errors in enumerate(sql_error_counts(lines, suite.sql_rules)):
        base = base.join(errors.withColumnRenamed("_sql_errors", f"_sql{k}"), list(LOAD_KEYS), "left")
    return base.withColumn("TotalCount", F.coalesce(F.col("TotalCount"), F.lit(0)).cast("long"))


def fixed_rule_rows(base: DataFrame, suite: Suite, more: Column | None = None) -> DataFrame:
    """Unpivot the wide per-load counts into one row per load and fixed rule, and one for each rule in the array ``more``."""
    structs = [
        _rule_struct(
            r.category,
            r.test_name,
            r.threshold,
            F.col(error_column(i)),
            F.col(unreadable_column(i)) if r.unreadable() is not None else None,
        )
        for i, r in enumerate(suite.row_rules)
    ]
    structs += [
        _rule_struct(
            r.category, r.test_name, r.threshold, F.col(f"_gap{j}"), F.col(f"_gapunreadable{j}") if r.lenient else None
        )
        for j, r in enumerate(suite.gap_rules)
    ]
    structs += [_rule_struct(r.category, r.test_name, r.threshold, F.col(f"_sql{k}")) for k, r in enumerate(suite.sql_rules)]
    arrays = [a for a in (F.array(*structs) if structs else None, more) if a is not None]
    if not arrays:
        raise ValueError("the suite has no rules")
    return base.select(*LOAD_KEYS, "TotalCount", F.inline(F.concat(*arrays)))


def with_tenant_rules(base: DataFrame, lines: DataFrame, suite: Suite) -> DataFrame:
    """Add ``_tenant_rules`` to the per-load counts: an array with each rule of the load's tenant and its
    number of duplicate groups, ready to be unpivoted with the fixed rules."""
    tenant = suite.tenant_rules
    text = {f.name for f in lines.schema.fields if isinstance(f.dataType, T.StringType)}
    counts = duplicate_counts(
        lines,
        tenant.rules,
        normalise=(lambda c: loose_text(F.col(c)) if c in text else F.col(c)) if tenant.loose else None,
        key_names=tenant.key_column_names(),
        small=tenant.broadcastable(),
    )
    groups = F.map_from_entries(F.collect_list(F.struct("RuleID", "DuplicateGroups"))).alias("_groups")
    rules = tenant.rules.groupBy("HealthPlan").agg(F.collect_list(F.struct("RuleID", logged_test_name().alias("TestName"), "ThresholdPercentage")).alias("_rules"))
    base = base.join(F.broadcast(rules) if tenant.broadcastable() else rules, "HealthPlan", "left")
    base = base.join(counts.groupBy(*LOAD_KEYS).agg(groups), list(LOAD_KEYS), "left")

    def row(rule: Column) -> Column:
        return F.struct(
            F.lit(tenant.category).alias("TestCategory"),
            rule["TestName"].alias("TestName"),
            rule["ThresholdPercentage"].cast(THRESHOLD_TYPE).alias("ThresholdPercentage"),
            F.coalesce(F.try_element_at("_groups", rule["RuleID"]), F.lit(0)).cast("long").alias("ErrorCount"),
            F.lit(0).cast("long").alias("Unreadable"),
        )

    nothing = F.array().cast(f"array<struct<TestCategory:string,TestName:string,ThresholdPercentage:{THRESHOLD_TYPE},ErrorCount:bigint,Unreadable:bigint>>")
    return base.withColumn("_tenant_rules", F.coalesce(F.transform("_rules", row), nothing))


def evaluate(
    lines: DataFrame,
    suite: Suite,
    loads: DataFrame | None = None,
    with_evaluated: bool = False,
    violations: DataFrame | None = None,
) -> DataFrame:
    """Verdict rows (``VERDICT_COLUMNS``) for every load and rule of the suite.

    With ``with_evaluated``, an ``Evaluated`` column says whether the rule could read
    every line of the load; rules built leniently count unreadable lines instead of
    failing, and a load's rule with any unreadable line is not evaluated. ``violations``
    is an optional staged ``violating_lines`` table of ``lines`` to count row rules from."""
    base = per_load_counts(lines, suite, loads, violations)
    more = None
    if suite.tenant_rules is not None:
        base, more = with_tenant_rules(base, lines, suite), F.col("_tenant_rules")
    rows = fixed_rule_rows(base, suite, more)
    evaluated = [(F.col("Unreadable") == 0).alias("Evaluated")] if with_evaluated else []
    return with_verdicts(rows).select(*VERDICT_COLUMNS, *evaluated)


def failed_row_rules(verdicts: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """One row per load with at least one failed row rule, one boolean column per rule."""
    failed = verdicts.where((F.col("ResultStatus") == "FAIL") & F.col("TestName").isin(list(rule_names)))
    return failed.groupBy(*LOAD_KEYS).agg(
        *[F.max(F.col("TestName") == F.lit(n)).alias(f"_fail{i}") for i, n in enumerate(rule_names)]
    )


def failure_rows(
    lines: DataFrame | None,
    suite: Suite,
    verdicts: DataFrame,
    detail_columns: Sequence[str],
    broadcast_failed: bool = False,
    violations: DataFrame | None = None,
) -> DataFrame:
    """Every line that is an error of a row rule whose logged result is ``FAIL``.

    One row per line and failed rule it breaks (repeated lines repeated), carrying
    the load, ``ModelName``, the rule's category and name and the line's own values.
    Rules that pass give no rows even when they have errors. ``verdicts`` should be a
    materialised table; the per-load failure flags are joined by broadcast when
    ``broadcast_failed`` (the caller checks their size), else by a shuffle join that
    AQE splits when one load is very large. With ``violations`` (a staged
    ``violating_lines`` table) the lines are not flagged again.
    """
    rules = suite.row_rules
    if not rules:
        return None
    names = [r.test_name for r in rules]
    flags = failed_row_rules(verdicts, names)
    if broadcast_failed:
        flags = F.broadcast(flags)
    source = violations if violations is not None else flag_lines(lines, rules)
    flagged = source.join(flags, list(LOAD_KEYS), "inner")
    broken = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(flag_column(i)) & F.coalesce(F.col(f"_fail{i}"), F.lit(False)),
                    F.struct(F.lit(r.category).alias("TestCategory"), F.lit(r.test_name).alias("TestName")),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return flagged.select(*LOAD_KEYS, *detail_columns, F.explode(broken).alias("_rule")).select(
        *LOAD_KEYS,
        F.lit(suite.model_name).alias("ModelName"),
        F.col("_rule.TestCategory").alias("TestCategory"),
        F.col("_rule.TestName").alias("TestName"),
        *detail_columns,
    )

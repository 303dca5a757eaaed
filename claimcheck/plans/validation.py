"""Validation jobs over a data set folder.

Each job takes a ``SparkSession`` and the folder holding the tables, builds the
shipped claims suite and returns a DataFrame. The per-rule jobs return the same rows
as the whole-suite job restricted to one rule: evaluating a rule alone or in the
suite gives identical results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import parse_amount
from claimcheck.functions.text import strip_spaces
from claimcheck.functions.verdicts import gate_percentage
from claimcheck.operators import suite as suite_ops
from claimcheck.operators.duplicates import duplicate_groups, duplicate_counts, rule_assignment, logged_test_name
from claimcheck.operators.gaps import gap_rows
from claimcheck.operators.rules import Suite, TenantDuplicateRules
from claimcheck.plans import claims_suite as cs
from claimcheck.sources.schemas import DETAIL_LINE_COLUMNS
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

# Per-load tables up to this many loads are broadcast to the line scan.
BROADCAST_MAX_LOADS = 1_000_000

RULE_OUTPUT = (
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


def shipped_suite(ds: DataSet, with_tenant_rules: bool = True) -> Suite:
    return cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules if with_tenant_rules else None)


def validate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every load of the claim table checked with the whole shipped suite: one verdict
    row per load and rule (ten fixed rules plus the tenant's duplicate rules)."""
    ds = DataSet(spark, folder)
    return suite_ops.evaluate(ds.claims, shipped_suite(ds))


def collated_suite(spark: SparkSession, folder: str) -> DataFrame:
    """``validate_loads`` with every text comparison ignoring case and trailing spaces."""
    ds = DataSet(spark, folder)
    return suite_ops.evaluate(ds.claims, cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules, loose=True))


def _single_rule(spark: SparkSession, folder: str, test_name: str) -> DataFrame:
    ds = DataSet(spark, folder)
    suite = shipped_suite(ds, with_tenant_rules=False).only(test_name)
    return suite_ops.evaluate(ds.claims, suite).select(*RULE_OUTPUT)


def rule_place_bill_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines missing both place of service and bill type, per load, 5% threshold."""
    return _single_rule(spark, folder, cs.PLACE_BILL_NULL)


def rule_diag_all_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with all five diagnosis codes missing, per load, 5% threshold."""
    return _single_rule(spark, folder, cs.DIAG_ALL_NULL)


def rule_diag_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose primary and secondary diagnosis codes (dots removed) are both unknown, 1%."""
    return _single_rule(spark, folder, cs.DIAG_LOOKUP)


def rule_service_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose trimmed, five-character service code is unknown, 5% threshold."""
    return _single_rule(spark, folder, cs.SERVICE_CODE_LOOKUP)


def rule_paid_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Paid lines (PAID or P) with a negative paid amount, 5% threshold."""
    return _single_rule(spark, folder, cs.PAID_NEGATIVE)


def rule_denied_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Denied lines (DENIED or D) with a non-zero paid amount, 5% threshold."""
    return _single_rule(spark, folder, cs.DENIED_NONZERO)


def rule_reversed_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed lines (REVERSED or R) with a positive paid amount, 5% threshold."""
    return _single_rule(spark, folder, cs.REVERSED_POSITIVE)


def rule_zero_allowed_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a zero allowed amount but a non-zero paid amount, 5% threshold."""
    return _single_rule(spark, folder, cs.ZERO_ALLOWED_PAID)


def rule_zero_submitted_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a zero submitted amount but a non-zero paid amount, 5% threshold."""
    return _single_rule(spark, folder, cs.ZERO_SUBMITTED_PAID)


def rule_missing_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each claim's line numbering, per load, zero threshold."""
    return _single_rule(spark, folder, cs.MISSING_CLAIM_LINES)


def rule_tenant_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and duplicate rule of its tenant: key groups holding more than one line."""
    ds = DataSet(spark, folder)
    suite = Suite(tenant_rules=TenantDuplicateRules(ds.tenant_rules), model_name=cs.MODEL_NAME)
    return suite_ops.evaluate(ds.claims, suite).select(*RULE_OUTPUT)


def error_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load and rule pairs whose unrounded error share exceeds the threshold (exact
    comparison), with the unrounded percentage as a double."""
    verdicts = validate_loads(spark, folder)
    return verdicts.where(F.col("GateFailed")).select(
        *LOAD_KEYS, "TestName", gate_percentage(F.col("ErrorCount"), F.col("TotalCount")).alias("error_percentage")
    )


def failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offending lines of every row rule whose logged result is ``FAIL``, for every load."""
    ds = DataSet(spark, folder)
    suite = shipped_suite(ds, with_tenant_rules=False)
    row_suite = Suite(row_rules=suite.row_rules, model_name=suite.model_name)
    violations = stage(suite_ops.violating_lines(ds.claims, row_suite.row_rules, DETAIL_LINE_COLUMNS), "violations")
    verdicts = stage(suite_ops.evaluate(ds.claims, row_suite, violations=violations), "verdicts")
    failed_loads = verdicts.where(F.col("ResultStatus") == "FAIL").select(*LOAD_KEYS).distinct()
    small = failed_loads.count() <= BROADCAST_MAX_LOADS
    return suite_ops.failure_rows(
        None, row_suite, verdicts, DETAIL_LINE_COLUMNS, broadcast_failed=small, violations=violations
    )


def custom_sql_check(spark: SparkSession, folder: str) -> DataFrame:
    """A free-form SQL rule per load: lines paid before their service date, zero threshold."""
    ds = DataSet(spark, folder)
    suite = Suite(sql_rules=(cs.paid_before_service_rule(),), model_name=cs.MODEL_NAME)
    return suite_ops.evaluate(ds.claims, suite).select(*RULE_OUTPUT)


def claim_line_gap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every hole in claim-line numbering, per load and claim, with the number of missing lines."""
    ds = DataSet(spark, folder)
    rule = cs.gap_rule()
    return gap_rows(ds.claims, rule.group_column, rule.sequence_column)


def tenant_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated key group found by the tenant duplicate rules, with its line count."""
    ds = DataSet(spark, folder)
    return duplicate_groups(ds.claims, ds.tenant_rules).select(*LOAD_KEYS, "TestName", "KeyValues", "LineCount")


def tenant_rule_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each load matched with the tenant duplicate rules that apply to it."""
    ds = DataSet(spark, folder)
    loads = ds.claims.select(*LOAD_KEYS).distinct()
    return rule_assignment(loads, ds.tenant_rules).select(*LOAD_KEYS, "RuleID", logged_test_name().alias("TestName"))


def loose_lookup_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The two lookup rules with codes compared ignoring case and trailing spaces."""
    ds = DataSet(spark, folder)
    suite = Suite(row_rules=cs.lookup_rules(ds.diagnosis_codes, ds.service_codes, loose=True), model_name=cs.MODEL_NAME)
    return suite_ops.evaluate(ds.claims, suite).select(*RULE_OUTPUT)


def loose_status_amount_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The three status/amount rules with status compared ignoring case and trailing spaces."""
    ds = DataSet(spark, folder)
    suite = Suite(row_rules=cs.status_rules(loose=True), model_name=cs.MODEL_NAME)
    return suite_ops.evaluate(ds.claims, suite).select(*RULE_OUTPUT)


def normalised_key_column(name: str):
    """A key column in normalised form: text trimmed and upper-cased, the paid amount
    read as a decimal, dates and numbers unchanged."""
    if name == "ServicePaidAmount":
        return parse_amount(F.col(name))
    if name in ("DOSFrom", "PaidDate", "LoadedAt", "NCH_RecordID"):
        return F.col(name)
    return F.upper(strip_spaces(F.col(name)))


def normalized_tenant_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant duplicate rules with key values normalised before grouping, so
    formatting differences no longer hide duplicates."""
    ds = DataSet(spark, folder)
    lines = ds.claims
    counts = duplicate_counts(lines, ds.tenant_rules, normalise=normalised_key_column)
    totals = lines.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("TotalCount"))
    rows = (
        rule_assignment(totals, ds.tenant_rules)
        .join(counts, [*LOAD_KEYS, "RuleID"], "left")
        .join(totals, list(LOAD_KEYS))
        .select(
            *LOAD_KEYS,
            logged_test_name().alias("TestName"),
            "TotalCount",
            F.coalesce(F.col("DuplicateGroups"), F.lit(0)).cast("long").alias("ErrorCount"),
            F.col("ThresholdPercentage").cast("decimal(9,4)").alias("ThresholdPercentage"),
        )
    )
    return suite_ops.with_verdicts(rows).select(*RULE_OUTPUT)


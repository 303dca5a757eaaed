"""Suites written as configuration text.

The text is YAML (JSON is a subset of it). ``models`` lists tables with their ``tests``; each
test is one rule kind with its parameters. ``vars: profiling_columns`` lists the columns to
profile. Expressions and queries are Spark SQL; ``CAST(x AS money)`` reads text amounts. A query
reads the lines of one load as ``{{ model }}`` and any other table as ``{{ its name }}``.

    models:
      - name: claims
        tests:
          - column_null_check: {columns: "PlaceofService,BillType", threshold: 5, test_name: Place_Bill}
    vars:
      profiling_columns: [MemberID, DOSFrom]
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import yaml
from pyspark.sql import DataFrame, SparkSession

from claimcheck import LOAD_KEYS
from claimcheck.operators import suite as suite_ops
from claimcheck.operators.profile import profile_columns
from claimcheck.operators.rules import (
    MODEL_TOKEN,
    ConditionalCheck,
    GapCheck,
    LookupCheck,
    NullCheck,
    RowRule,
    SqlCheck,
    Suite,
    TenantDuplicateRules,
)
from claimcheck.plans import claims_suite as cs
from claimcheck.plans.queue_run import run_pending, seeded_store, summary_rows
from claimcheck.plans.validation import RULE_OUTPUT
from claimcheck.sources import schemas
from claimcheck.sources.tables import DataSet

Rule = RowRule | GapCheck | SqlCheck | TenantDuplicateRules

# The model token inside a quoted template expression, as templated projects write it.
_QUOTED_TOKEN = re.compile(r"\{\{\s*(['\"])\s*\{\{\s*model\s*\}\}\s*\1\s*\}\}")
_TABLE_TOKEN = re.compile(r"\{\{ (\w+) \}\}")
_MONEY_CAST = re.compile(r"CAST\(\s*(\w+)\s+AS\s+MONEY\s*\)", re.IGNORECASE)


@dataclass(frozen=True)
class Configuration:
    suite: Suite
    profiled: tuple[str, ...]


def _expression(value) -> str:
    amount = r"CAST(CASE TRIM(TRANSLATE(\1, '$,', '')) WHEN '' THEN '0' ELSE TRIM(TRANSLATE(\1, '$,', '')) END AS DECIMAL(19,4))"
    return _MONEY_CAST.sub(amount, str(value))


def _tenant_rules(spark: SparkSession, test_name: str, rules: list[dict]) -> TenantDuplicateRules:
    rows = [
        (i, r["HealthPlan"], r.get("RuleCategory", ""), test_name, list(r["columns"]), Decimal(str(r["threshold"])))
        for i, r in enumerate(rules, 1)
    ]
    return TenantDuplicateRules(spark.createDataFrame(rows, schemas.TENANT_RULES))


def read_rule(spark: SparkSession, kind: str, given: dict, table: Callable[[str], DataFrame]) -> Rule:
    """One rule from its kind and parameters; ``table`` finds a lookup table by its name."""
    name = given["test_name"]
    if kind == "column_null_check":
        return NullCheck(name, given["columns"], given["threshold"])
    if kind == "conditional_value_check":
        return ConditionalCheck(
            name,
            _expression(given["column"]),
            given["match_values"],
            _expression(given["check_column"]),
            given["check_condition"],
            given["threshold"],
        )
    if kind == "reference_table_check":
        sources = [_expression(s) for s in given["source_columns"]]
        return LookupCheck(name, sources, table(given["lookup_table"]), given["lookup_column"], given["threshold"])
    if kind == "data_integrity_check":
        sql = _expression(_QUOTED_TOKEN.sub(MODEL_TOKEN, given["sql"]))
        tables = {t: table(t) for t in set(_TABLE_TOKEN.findall(sql.replace(MODEL_TOKEN, "")))}
        return SqlCheck(name, sql, given["threshold"], tables)
    if kind == "client_specific_duplicate_check":
        return _tenant_rules(spark, name, given["rules"])
    raise ValueError(f"{name}: unknown kind of rule {kind!r}")


def read_configuration(spark: SparkSession, text: str, table: Callable[[str], DataFrame]) -> Configuration:
    """The suite and the profiled columns that a configuration text describes."""
    given = yaml.safe_load(text) or {}
    tests = [item for model in given.get("models", []) for test in model.get("tests", []) for item in test.items()]
    rules = [read_rule(spark, kind, parameters, table) for kind, parameters in tests]
    tenant = [r for r in rules if isinstance(r, TenantDuplicateRules)]
    if len(tenant) > 1:
        raise ValueError("put the duplicate rules of all tenants into one client_specific_duplicate_check")
    suite = Suite(
        row_rules=tuple(r for r in rules if isinstance(r, RowRule)),
        sql_rules=tuple(r for r in rules if isinstance(r, SqlCheck)),
        tenant_rules=tenant[0] if tenant else None,
        model_name=cs.MODEL_NAME,
    )
    return Configuration(suite, tuple(given.get("vars", {}).get("profiling_columns", [])))


def evaluate_configuration(lines: DataFrame, configuration: Configuration) -> DataFrame:
    """Verdict and profile rows of every load, in the summary log's layout."""
    verdicts = suite_ops.evaluate(lines, configuration.suite)
    profile = profile_columns(lines, configuration.profiled, cs.PROFILE_TEST_NAME)
    return summary_rows(verdicts, profile, configuration.suite.model_name).select(*schemas.SUMMARY_LOG.fieldNames())


# An intake team's own checks: rules of every kind and two profiled columns.
INTAKE_CHECKS = """
models:
  - name: claims
    tests:
      - column_null_check: {columns: MemberID, threshold: 2, test_name: Member_NullCheck}
      - conditional_value_check:
          column: PlaceofService
          match_values: ['21']
          check_column: BillType
          check_condition: IS NULL
          threshold: 5
          test_name: Inpatient_BillType_Check
      - reference_table_check:
          source_columns: ["REPLACE(DiagCode3, '.', '')"]
          lookup_table: diagnosis_codes
          lookup_column: DiagnosisCode_NoDec
          threshold: 1
          test_name: DX3_Lookup_Check
      - data_integrity_check:
          sql: |
            WITH numbered AS (
              SELECT ClaimNumber, CAST(CASE TRIM(ClaimLine) WHEN '' THEN '0' ELSE TRIM(ClaimLine) END AS BIGINT) AS Line
              FROM {{ model }}
              WHERE ClaimLine IS NOT NULL
            )
            SELECT ClaimNumber, MissingLines
            FROM (
              SELECT ClaimNumber, LEAD(Line) OVER (PARTITION BY ClaimNumber ORDER BY Line) - Line - 1 AS MissingLines
              FROM numbered
            )
            WHERE MissingLines > 0
          threshold: 0
          test_name: Missing_ClaimLines_Check
vars:
  profiling_columns: [PlaceofService, BillType]
"""

# Checks that look at a load's lines more than once, or for what another table lacks.
WHOLE_LOAD_CHECKS = """
models:
  - name: claims
    tests:
      - data_integrity_check:
          sql: |
            SELECT line.NCH_RecordID
            FROM {{ model }} AS line
            LEFT JOIN {{ service_codes }} AS code
              ON code.ServiceCode = LEFT(TRIM(line.ServiceCode), 5) AND code.EffectiveDate <= line.DOSFrom
            WHERE code.ServiceCode IS NULL
          threshold: 5
          test_name: Service_Unlisted_Check
      - data_integrity_check:
          sql: |
            SELECT DISTINCT claim.ClaimNumber
            FROM {{ model }} AS claim
            WHERE claim.ClaimNumber IS NOT NULL AND NOT EXISTS (
              SELECT 1
              FROM {{ model }} AS line
              WHERE line.ClaimNumber = claim.ClaimNumber
                AND CAST(CASE TRIM(line.ClaimLine) WHEN '' THEN '0' ELSE TRIM(line.ClaimLine) END AS INT) = 1
            )
          threshold: 5
          test_name: First_Line_Missing_Check
      - data_integrity_check:
          sql: |
            SELECT ClaimNumber, ClaimLine
            FROM {{ model }}
            WHERE CAST(AllowedAmount AS money) > 10 * (SELECT AVG(CAST(AllowedAmount AS money)) FROM {{ model }})
          threshold: 1
          test_name: High_Allowed_Check
"""


def intake_checks(tenants: list[str]) -> str:
    """The intake team's configuration, with the same duplicate rule for each of the tenants."""
    given = yaml.safe_load(INTAKE_CHECKS)
    rules = [{"HealthPlan": t, "columns": ["ClaimNumber", "DOSFrom", "ServiceCode"], "threshold": 7} for t in tenants]
    given["models"][0]["tests"].append({"client_specific_duplicate_check": {"rules": rules, "test_name": "Service_Duplicate_Check"}})
    return yaml.safe_dump(given)


def configured_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The intake team's checks, read from configuration text, for every load."""
    inputs = intake_inputs(spark, folder)
    return evaluate_configuration(inputs.claims, inputs.configuration)


def sql_rules_with_subqueries(spark: SparkSession, folder: str) -> DataFrame:
    """SQL rules with an outer join, ``NOT EXISTS`` and a scalar subquery, for every load."""
    ds = DataSet(spark, folder)
    return suite_ops.evaluate(ds.claims, read_configuration(spark, WHOLE_LOAD_CHECKS, ds.table).suite).select(*RULE_OUTPUT)


@dataclass
class ConfiguredInputs:
    """What a queue run needs to check loads with a configuration instead of the shipped suite."""

    claims: DataFrame
    configuration: Configuration

    @property
    def profiled(self) -> tuple[str, ...]:
        return self.configuration.profiled

    def suite(self) -> Suite:
        return self.configuration.suite


def intake_inputs(spark: SparkSession, folder: str) -> ConfiguredInputs:
    """The intake team's checks for the lines of a folder."""
    ds = DataSet(spark, folder)
    tenants = [r[0] for r in ds.claims.select(LOAD_KEYS[0]).distinct().orderBy(LOAD_KEYS[0]).collect()]
    return ConfiguredInputs(ds.claims, read_configuration(spark, intake_checks(tenants), ds.table))


def configured_queue_run(spark: SparkSession, folder: str) -> DataFrame:
    """The summary log after the pending loads were checked and logged with the intake team's configuration."""
    store = seeded_store(spark, folder)
    run_pending(intake_inputs(spark, folder), store)
    return store.summary_log()

"""Suites from configuration text, loose comparison of the whole suite, suggested rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimcheck.operators import suite as suite_ops
from claimcheck.operators.rules import SqlCheck, Suite
from claimcheck.plans import claims_suite as cs
from claimcheck.plans import configuration, rule_suggestions
from claimcheck.plans.configuration import read_configuration
from claimcheck.sources.tables import DataSet

SHIPPED_AS_TEXT = """
models:
  - name: claims
    tests:
      - column_null_check: {columns: "PlaceofService,BillType", threshold: 5, test_name: PlaceofService_BillType_NullCheck}
      - reference_table_check:
          source_columns: ["LEFT(LTRIM(RTRIM(ServiceCode)), 5)"]
          lookup_table: service_codes
          lookup_column: ServiceCode
          threshold: 5
          test_name: ServiceCode_Lookup_Check
      - conditional_value_check:
          column: "CAST(AllowedAmount as money)"
          match_values: [0]
          check_column: "CAST(ServicePaidAmount as money)"
          check_condition: "!= 0"
          threshold: 5
          test_name: Zero_AllowedAmount_NonZero_PaidAmount_Check
      - data_integrity_check:
          sql: |
            WITH line AS (
              SELECT ClaimNumber, INT(ClaimLine) AS Number, LAG(INT(ClaimLine)) OVER (PARTITION BY ClaimNumber ORDER BY INT(ClaimLine)) AS Before
              FROM {{ '{{ model }}' }}
            )
            SELECT ClaimNumber FROM line WHERE Number > Before + 1
          threshold: 0
          test_name: Missing_ClaimLines_Check
      - client_specific_duplicate_check:
          rules:
            - {HealthPlan: PlanA, columns: [ClaimNumber, ClaimLine], threshold: 0}
            - {HealthPlan: PlanB, columns: [ClaimNumber, ClaimLine, DOSFrom, PaidDate, ServicePaidAmount], threshold: 0}
          test_name: Client_Specific_Duplicate_Check
vars:
  profiling_columns: [MemberID]
"""


def _rows(df):
    return sorted(map(str, df.collect()))


def test_suite_from_text_equals_the_shipped_rules(spark, claims, diagnosis_codes, service_codes, tenant_rules):
    tables = {"service_codes": service_codes}
    read = read_configuration(spark, SHIPPED_AS_TEXT, tables.__getitem__)
    assert read.profiled == ("MemberID",)
    ours = suite_ops.evaluate(claims, read.suite)
    names = [r.test_name for r in read.suite.fixed_rules]
    shipped = suite_ops.evaluate(claims, cs.claims_suite(diagnosis_codes, service_codes, tenant_rules))
    tenant = F.col("TestCategory") == "client_specific_check"
    assert _rows(ours) == _rows(shipped.where(F.col("TestName").isin(names) | tenant))


def test_unknown_kind_of_rule_is_refused(spark):
    text = "models: [{tests: [{no_such_check: {test_name: X}}]}]"
    with pytest.raises(ValueError, match="no_such_check"):
        read_configuration(spark, text, {}.__getitem__)


def test_sql_rule_never_mixes_loads(claims):
    # Claim C1 is in two loads of PlanA; within one load its lines are counted apart.
    rule = SqlCheck("Big_Claims", "SELECT ClaimNumber FROM {{ model }} GROUP BY ClaimNumber HAVING COUNT(*) > 3", 0)
    assert {r.ErrorCount for r in suite_ops.evaluate(claims, Suite(sql_rules=(rule,))).where("HealthPlan = 'PlanA'").collect()} == {0}


def test_configured_gaps_equal_the_gap_rule(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ds = DataSet(spark, folder)
    columns = ["HealthPlan", "ProcessID", "TotalCount", "ErrorCount", "ResultStatus"]
    ours = configuration.configured_suite(spark, folder).where(F.col("TestName") == cs.MISSING_CLAIM_LINES).select(columns)
    assert _rows(ours) == _rows(suite_ops.evaluate(ds.claims, Suite(gap_rules=(cs.gap_rule(),))).select(columns))


def test_loose_suite_ignores_case_and_trailing_spaces(claims, diagnosis_codes, service_codes, tenant_rules):
    def verdicts(lines):
        return _rows(suite_ops.evaluate(lines, cs.claims_suite(diagnosis_codes, service_codes, tenant_rules, loose=True)))

    odd = F.col("NCH_RecordID") % 2 == 1
    changed = claims
    for c in ("ClaimStatus", "ClaimNumber", "PrimaryDiagCode", "SecondaryDiagCode"):
        changed = changed.withColumn(c, F.when(odd, F.concat(F.lower(c), F.lit("  "))).otherwise(F.col(c)))
    assert verdicts(changed) == verdicts(claims)


def test_suggested_rules_equal_a_plain_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = DataSet(spark, folder).claims
    rows = [r.asDict() for r in lines.collect()]
    loads = {}
    for r in rows:
        loads.setdefault((r["HealthPlan"], r["ProcessID"]), []).append(r)
    order = sorted(loads, key=lambda k: (min(r["LoadedAt"] for r in loads[k]), *k))
    history, later = order[: len(order) * 80 // 100], order[len(order) * 80 // 100 :]

    expected = {}
    for column, kind in lines.dtypes:
        if column in ("HealthPlan", "ProcessID"):
            continue
        tests = {"null": (None, lambda v: v is None)}
        values = Counter(r[column] for k in history for r in loads[k] if r[column] is not None)
        allowed = sorted(v for v, n in values.items() if n * 100 >= values.total())
        if kind == "string" and allowed and sum(values[v] for v in allowed) * 10 >= values.total() * 9:
            tests["values"] = (allowed, lambda v, allowed=allowed: v is not None and v not in allowed)
        for name, (listed, broken) in tests.items():
            errors = {k: sum(broken(r[column]) for r in loads[k]) for k in order}

            def failing(keys, t, errors=errors):
                return sum(errors[k] * 10000 > t * len(loads[k]) for k in keys)

            threshold = next(t for t in range(10001) if failing(history, t) * 20 <= len(history))
            if threshold < 10000:
                expected[column, name] = (listed, threshold, len(later), failing(later, threshold))
    found = {
        (r.ColumnName, r.Kind): (r.AllowedValues, int(r.ThresholdPercentage * 100), r.HeldOutLoads, r.HeldOutFailures)
        for r in rule_suggestions.suggest_column_rules(spark, folder).collect()
    }
    assert found == expected

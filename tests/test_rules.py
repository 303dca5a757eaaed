"""Rule semantics on the hand-checkable fixture lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimcheck.operators import suite as suite_ops
from claimcheck.operators.gaps import gap_rows
from claimcheck.operators.profile import profile_columns
from claimcheck.plans import claims_suite as cs
from claimcheck.sources import schemas


@pytest.fixture(scope="module")
def suite(diagnosis_codes, service_codes, tenant_rules):
    return cs.claims_suite(diagnosis_codes, service_codes, tenant_rules)


@pytest.fixture(scope="module")
def verdicts(claims, suite):
    rows = suite_ops.evaluate(claims, suite).collect()
    return {(r.HealthPlan, r.ProcessID, r.TestName): r for r in rows}


def test_every_rule_fails_once_in_the_first_load(verdicts):
    load = {k[2]: v for k, v in verdicts.items() if k[:2] == ("PlanA", "P1")}
    assert len(load) == 11
    expected = {name: 1 for name in cs.ROW_RULE_NAMES}
    expected[cs.MISSING_CLAIM_LINES] = 2
    expected["Client_Specific_Duplicate_Check_PlanA"] = 1
    assert {k: v.ErrorCount for k, v in load.items()} == expected
    assert all(v.TotalCount == 10 for v in load.values())
    assert all(v.ResultStatus == "FAIL" for v in load.values())


def test_other_loads(verdicts):
    p2 = {k[2]: v for k, v in verdicts.items() if k[:2] == ("PlanA", "P2")}
    assert {v.ErrorCount for v in p2.values()} == {0} and len(p2) == 11
    b1 = {k[2]: v for k, v in verdicts.items() if k[:2] == ("PlanB", "P1")}
    assert b1["Client_Specific_Duplicate_Check_PlanB"].ErrorCount == 1
    assert sum(v.ErrorCount for v in b1.values()) == 1
    c1 = {k[2]: v for k, v in verdicts.items() if k[:2] == ("PlanC", "P1")}
    assert len(c1) == 10, "a tenant without a duplicate rule logs no duplicate row"
    assert sum(v.ErrorCount for v in c1.values()) == 0


def test_fused_suite_equals_rule_by_rule(claims, suite, verdicts):
    for name in cs.SHIPPED_RULE_NAMES:
        alone = suite_ops.evaluate(claims, suite.only(name)).collect()
        for r in alone:
            assert verdicts[(r.HealthPlan, r.ProcessID, r.TestName)] == r


def test_failure_rows_follow_the_logged_verdict(claims, suite):
    row_suite = suite_ops.Suite(row_rules=suite.row_rules)
    v = suite_ops.evaluate(claims, row_suite)
    detail = suite_ops.failure_rows(claims, row_suite, v, schemas.DETAIL_LINE_COLUMNS).collect()
    assert len(detail) == 9
    got = {(r.TestName, r.NCH_RecordID) for r in detail}
    assert got == {
        (cs.PLACE_BILL_NULL, 3),
        (cs.DIAG_ALL_NULL, 7),
        (cs.DIAG_LOOKUP, 3),
        (cs.SERVICE_CODE_LOOKUP, 3),
        (cs.PAID_NEGATIVE, 2),
        (cs.DENIED_NONZERO, 4),
        (cs.REVERSED_POSITIVE, 7),
        (cs.ZERO_ALLOWED_PAID, 4),
        (cs.ZERO_SUBMITTED_PAID, 7),
    }


def test_gap_rows_count_holes_not_missing_lines(claims):
    rows = {(r.ProcessID, r.ClaimNumber, r.LineBefore, r.MissingLines) for r in gap_rows(claims).collect()}
    assert rows == {("P1", "C1", 2, 7), ("P1", "C4", 1, 1)}


@pytest.mark.parametrize(
    "extra, expected",
    [(["A011", "B022", "B022", None], 0), ([], 10)],
    ids=["null-code-disables-rule", "empty-list-fails-every-line"],
)
def test_lookup_null_and_empty_code_lists(spark, claims, service_codes, extra, expected):
    import datetime as dt

    codes = spark.createDataFrame([(c, c, "made-up", dt.date(2020, 1, 1), None) for c in extra], schemas.DIAGNOSIS_CODES)
    rule = cs.lookup_rules(codes, service_codes)[0]
    v = suite_ops.evaluate(claims.where("HealthPlan = 'PlanA' AND ProcessID = 'P1'"), suite_ops.Suite(row_rules=(rule,)))
    assert v.first().ErrorCount == expected


def test_lookup_flag_matches_sql_not_in(spark, claims, diagnosis_codes, service_codes):
    rule = cs.lookup_rules(diagnosis_codes, service_codes)[0]
    ours = suite_ops.evaluate(claims, suite_ops.Suite(row_rules=(rule,))).select(*cs_keys(), "ErrorCount")
    claims.createOrReplaceTempView("t_claims")
    diagnosis_codes.createOrReplaceTempView("t_diag")
    sql = spark.sql(
        """SELECT HealthPlan, ProcessID, COUNT_IF(
               replace(PrimaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM t_diag)
               AND replace(SecondaryDiagCode, '.', '') NOT IN (SELECT DiagnosisCode_NoDec FROM t_diag)) AS ErrorCount
           FROM t_claims GROUP BY HealthPlan, ProcessID"""
    )
    assert sorted(ours.collect()) == sorted(sql.collect())


def cs_keys():
    return ("HealthPlan", "ProcessID")


def test_profile_of_first_load(claims):
    rows = profile_columns(claims.where("HealthPlan = 'PlanA' AND ProcessID = 'P1'"), cs.PROFILED_COLUMNS).collect()
    got = {r.TestName.split("_", 1)[1]: (r.NullCount, r.DistinctCount, r.MinValue, r.MaxValue) for r in rows}
    assert got == {
        "MemberID": (2, 3, "M1", "M3"),
        "DOSFrom": (0, 5, "2024-01-05", "2024-01-09"),
        "PaidDate": (4, 3, "2024-02-01", "2024-02-03"),
        "ServiceCode": (1, 4, " 1000225 ", "99999"),
        "ClaimStatus": (1, 6, "D", "REVERSED"),
        "LineOfBusiness": (1, 2, "GOLD", "SILVER"),
        "ServicePaidAmount": (2, 6, "-25.00", "9.50"),
        "PrimaryDiagCode": (2, 3, "A01.1", "Z99.8"),
    }
    assert all(r.TotalCount == 10 for r in rows)


def test_profile_of_a_load_without_lines(spark, claims):
    loads = spark.createDataFrame([("PlanC", "P9")], "HealthPlan string, ProcessID string")
    rows = profile_columns(claims.limit(0), cs.PROFILED_COLUMNS, loads=loads).collect()
    assert len(rows) == 8
    assert all((r.TotalCount, r.NullCount, r.NullPercentage, r.DistinctCount) == (0, 0, 0.0, 0) for r in rows)
    assert all(r.MinValue is None and r.MaxValue is None for r in rows)


def test_empty_load_gets_passing_rows(spark, claims, suite):
    loads = spark.createDataFrame([("PlanA", "P9")], "HealthPlan string, ProcessID string")
    rows = suite_ops.evaluate(claims.limit(0), suite, loads=loads).collect()
    assert len(rows) == 11
    assert all((r.TotalCount, r.ErrorCount, r.ErrorPercentage, r.ResultStatus, r.GateFailed) == (0, 0, Decimal("0.00"), "PASS", False) for r in rows)


def test_rules_reject_bad_configuration():
    with pytest.raises(ValueError):
        cs.NullCheck("x", "", 5)
    with pytest.raises(ValueError):
        cs.ConditionalCheck("x", "ClaimStatus", [], "ServicePaidAmount", "< 0", 5)
    with pytest.raises(ValueError):
        suite_ops.Suite(row_rules=(cs.NullCheck("x", "A", 5), cs.NullCheck("x", "B", 5)))


def test_text_condition_and_sql_expression(spark, claims):
    rule = cs.ConditionalCheck("neg", "ClaimStatus", ["PAID", "P"], "CAST(ServicePaidAmount AS DECIMAL(19,4))", "< 0", 5)
    v = suite_ops.evaluate(claims.where(F.col("HealthPlan") == "PlanA"), suite_ops.Suite(row_rules=(rule,)))
    assert {(r.ProcessID, r.ErrorCount) for r in v.collect()} == {("P1", 1), ("P2", 0)}

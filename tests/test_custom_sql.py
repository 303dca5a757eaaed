"""SQL rules: both ways of running them agree, also on queries that only one of them accepts."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimcheck.operators import custom_sql
from claimcheck.operators.rules import SqlCheck
from claimcheck.plans.configuration import WHOLE_LOAD_CHECKS, read_configuration, sql_rules_with_subqueries
from claimcheck.plans.reference import reference_sql
from claimcheck.sources import schemas
from tests.reference_check import differences


def _counts(df):
    return {(r.HealthPlan, r.ProcessID): r._sql_errors for r in df.collect() if r._sql_errors}


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM {{ model }} WHERE MemberID RLIKE '^.{2,}$'",
        "SELECT ClaimNumber FROM {{ model }} GROUP BY ClaimNumber HAVING COUNT(*) > 1;",
        "WITH a AS (SELECT DISTINCT ClaimNumber FROM {{ model }}) SELECT 1 FROM a",
        "SELECT MAX(ClaimLine) FROM {{ model }}",
        "SELECT a.ClaimNumber, b.ClaimNumber FROM {{ model }} AS a JOIN {{ model }} AS b ON a.ClaimNumber = b.ClaimNumber",
        "SELECT * FROM {{ model }} WHERE NCH_RecordID >= (SELECT AVG(NCH_RecordID) FROM {{ model }})",
        "SELECT * FROM {{ model }} a WHERE NOT EXISTS (SELECT 1 FROM {{ model }} b WHERE b.ClaimNumber = a.ClaimNumber AND b.ClaimLine < a.ClaimLine)",
        """SELECT * FROM {{ model }} a WHERE ClaimNumber IN (
             SELECT ClaimNumber FROM {{ model }} b WHERE NCH_RecordID = (SELECT MAX(NCH_RecordID) FROM {{ model }}))""",
        "SELECT 1 FROM {{ model }} a WHERE (SELECT COUNT(*) FROM {{ model }} b WHERE b.NCH_RecordID > a.NCH_RecordID) = 0",
    ],
)
def test_both_ways_agree(claims, sql):
    rule = SqlCheck("Any", sql, 0)
    found = _counts(custom_sql.count_load_by_load(custom_sql.store_by_load(claims), rule))
    assert found and found == _counts(custom_sql.count_all_loads(claims, rule))


def test_queries_over_a_whole_load_equal_each_load_alone(spark, claims, monkeypatch):
    monkeypatch.setattr(custom_sql, "LOADS_PER_JOB", 2)
    odd = claims.unionByName(claims.where("ProcessID = 'P1'").withColumn("HealthPlan", F.lit("")))
    odd = odd.unionByName(claims.limit(3).withColumn("HealthPlan", F.lit("it's \\ é ")))
    known = spark.createDataFrame([("PAID",)], "Status string")
    sql = """
        SELECT a.* FROM {{ model }} a LEFT JOIN {{ known }} k ON k.Status = a.ClaimStatus
        WHERE k.Status IS NULL OR NOT EXISTS (SELECT 1 FROM {{ model }} b WHERE b.ClaimNumber = a.ClaimNumber AND b.ClaimLine <> a.ClaimLine)
           OR a.NCH_RecordID = (SELECT MAX(NCH_RecordID) FROM {{ model }})"""
    missing = "SELECT k.Status FROM {{ known }} k LEFT JOIN {{ model }} a ON k.Status = a.ClaimStatus AND a.ClaimLine = '2' WHERE a.ClaimStatus IS NULL"
    rule, untied = (SqlCheck("Any", query, 0, {"known": known}) for query in (sql, missing))
    with pytest.raises(AnalysisException):
        custom_sql.count_all_loads(odd, untied)
    known.createOrReplaceTempView("known_alone")
    found = [(sql, _counts(custom_sql.count_all_loads(odd, rule)))]
    found.append((sql, _counts(custom_sql.count_load_by_load(custom_sql.store_by_load(odd), rule))))
    found.append((missing, _counts(custom_sql.sql_error_counts(odd, [untied])[0])))
    for plan, process in odd.select("HealthPlan", "ProcessID").distinct().collect():
        odd.where((F.col("HealthPlan") == plan) & (F.col("ProcessID") == process)).createOrReplaceTempView("alone")
        for query, counts in found:
            alone = spark.sql(query.replace("{{ model }}", "alone").replace("{{ known }}", "known_alone")).count()
            assert counts.get((plan, process), 0) == alone, (plan, process, query)
    assert custom_sql.count_load_by_load(custom_sql.store_by_load(odd.limit(0)), rule).count() == 0


def test_whole_load_checks_need_no_query_for_each_load(spark, claims, monkeypatch):
    def refuse(lines):
        raise AssertionError("the lines were stored to run the query load by load")

    monkeypatch.setattr(custom_sql, "store_by_load", refuse)
    codes = spark.createDataFrame([], schemas.SERVICE_CODES)
    rules = read_configuration(spark, WHOLE_LOAD_CHECKS, {"service_codes": codes}.get).suite.sql_rules
    assert len(custom_sql.sql_error_counts(claims, rules)) == 3


def test_faulty_queries_are_refused(claims):
    with pytest.raises(AnalysisException):
        custom_sql.sql_error_counts(claims, [SqlCheck("Any", "SELECT no_such_column FROM {{ model }}", 0)])


def test_rules_with_subqueries_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert differences(sql_rules_with_subqueries(spark, folder), reference_sql("sql_rules_with_subqueries"), folder) == ([], [])

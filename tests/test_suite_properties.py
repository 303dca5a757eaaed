"""Suite-level properties on the shipped data sets, dirt included."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators import suite as suite_ops
from claimcheck.plans import claims_suite as cs
from claimcheck.sources.tables import DataSet


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fused_suite_equals_rule_by_rule_on_data_set(spark, data_dir):
    ds = DataSet(spark, f"{data_dir}/sf0.001")
    suite = cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules)
    fused = suite_ops.evaluate(ds.claims, suite)
    for name in cs.SHIPPED_RULE_NAMES:
        alone = suite_ops.evaluate(ds.claims, suite.only(name))
        assert _rows(alone) == _rows(fused.where(F.col("TestName") == name))
    tenants_only = suite_ops.Suite(tenant_rules=suite.tenant_rules)
    assert _rows(suite_ops.evaluate(ds.claims, tenants_only)) == _rows(
        fused.where(F.col("TestCategory") == "client_specific_check")
    )


def test_a_load_alone_equals_its_rows_among_all_loads(spark, data_dir):
    ds = DataSet(spark, f"{data_dir}/sf0.01")
    suite = cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules)
    everything = suite_ops.evaluate(ds.claims, suite)
    picked = [tuple(r) for r in ds.claims.select(*LOAD_KEYS).distinct().orderBy(*LOAD_KEYS).limit(3).collect()]
    for hp, pid in picked:
        one = spark.createDataFrame([(hp, pid)], "HealthPlan string, ProcessID string")
        lines = ds.claims.where((F.col("HealthPlan") == hp) & (F.col("ProcessID") == pid))
        alone = suite_ops.evaluate(lines, suite, loads=one)
        assert _rows(alone) == _rows(everything.where((F.col("HealthPlan") == hp) & (F.col("ProcessID") == pid)))


def test_violating_lines_give_the_same_counts(spark, data_dir):
    from claimcheck.sources.schemas import DETAIL_LINE_COLUMNS
    from claimcheck.staging import stage

    ds = DataSet(spark, f"{data_dir}/sf0.001")
    suite = cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules, lenient=True)
    violations = stage(suite_ops.violating_lines(ds.claims, suite.row_rules, DETAIL_LINE_COLUMNS), "violations")
    direct = suite_ops.evaluate(ds.claims, suite, with_evaluated=True)
    staged = suite_ops.evaluate(ds.claims, suite, with_evaluated=True, violations=violations)
    assert _rows(direct) == _rows(staged)

"""Physical-plan properties: no Python in the hot path, filters pushed to the scan, no
nested-loop joins over codes, and only referenced columns read."""

from __future__ import annotations

from claimcheck.operators import suite as suite_ops
from claimcheck.plans import claims_suite as cs
from claimcheck.sources.tables import DataSet, read_claims


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suite_plan_has_no_python_and_no_nested_loops(spark, data_dir):
    ds = DataSet(spark, f"{data_dir}/sf0.001")
    plan = _plan(suite_ops.evaluate(ds.claims, cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_suite_reads_the_lines_three_times(spark, data_dir):
    ds = DataSet(spark, f"{data_dir}/sf0.001")
    plan = _plan(suite_ops.evaluate(ds.claims, cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ProcessID" in line]
    assert len(scans) == 3


def test_scoped_scan_pushes_filters(spark, data_dir):
    df = read_claims(spark, f"{data_dir}/sf0.001", "LanternCrestWA", "000021260")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(HealthPlan), IsNotNull(ProcessID), EqualTo(HealthPlan,LanternCrestWA)" in plan


def test_row_rules_read_only_needed_columns(spark, data_dir):
    ds = DataSet(spark, f"{data_dir}/sf0.001")
    suite = suite_ops.Suite(row_rules=cs.null_rules())
    plan = _plan(suite_ops.evaluate(ds.claims, suite))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "LoadedAt" not in scan and "ServiceCode" not in scan


def test_partitioned_claims_read_back_and_prune(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from claimcheck.plans.scans import write_partitioned_by_load
    from claimcheck.sources import schemas

    folder = f"{data_dir}/sf0.001"
    lines = DataSet(spark, folder).claims
    copy = tmp_path / "copy"
    copy.mkdir()
    write_partitioned_by_load(lines, str(copy / "claim_lines.parquet"))
    back = DataSet(spark, str(copy)).claims
    assert back.columns == schemas.CLAIM_LINES.fieldNames()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    one = back.where((F.col("HealthPlan") == "LanternCrestWA") & (F.col("ProcessID") == "000021260"))
    assert "PartitionFilters: [isnotnull(HealthPlan" in one._jdf.queryExecution().executedPlan().toString()

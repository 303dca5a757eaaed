"""Only changed loads are evaluated again, and the stored results equal a full evaluation."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimcheck.plans.queue_run import RunInputs, process_loads
from claimcheck.plans.revalidation import revalidate, revalidate_changed_loads
from claimcheck.session import fresh_folder
from claimcheck.sinks.store import LogStore
from claimcheck.sources import schemas
from claimcheck.sources.tables import DataSet
from tests.fixtures import fixture_rows


def _store(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG, schemas.BATCH_QUEUE)]
    return LogStore.create(spark, fresh_folder(spark, "test_store"), *empty)


def _log(store):
    return sorted(map(str, store.summary_log().collect()))


def test_only_affected_loads_are_evaluated(spark, diagnosis_codes, service_codes, tenant_rules):
    store = _store(spark)
    claims = lambda rows: spark.createDataFrame(rows, schemas.CLAIM_LINES)

    def changed(rows, codes=service_codes, rules=tenant_rules):
        inputs = RunInputs(claims(rows), diagnosis_codes, codes, rules)
        found = {(r.HealthPlan, r.ProcessID): (r.LinesBefore, r.Lines) for r in revalidate(inputs, store).collect()}
        full = _store(spark)
        process_loads(inputs, full, store.summary_log().select("HealthPlan", "ProcessID"), log_run=False, deactivate=False)
        # Rows of a rule that no longer exists stay in the log.
        gone = set(_log(store)) - set(_log(full))
        assert set(_log(full)) <= set(_log(store)) and all(rules is not tenant_rules and "Duplicate_Check_PlanB" in row for row in gone)
        return found

    rows = fixture_rows()
    assert changed(rows) == {("PlanA", "P1"): (0, 10), ("PlanA", "P2"): (0, 1), ("PlanB", "P1"): (0, 4), ("PlanC", "P1"): (0, 2)}
    assert changed(rows[::-1]) == {}
    # A repeated line, a value that moves to another column, and a load without its only line.
    moved = fixture_rows({12: {"BillType": "11", "PlaceofService": None}})
    assert changed([r for r in moved if r[0] != 11] + moved[-1:]) == {("PlanC", "P1"): (2, 3), ("PlanB", "P1"): (4, 4), ("PlanA", "P2"): (1, 0)}
    now = [r for r in moved if r[0] != 11] + moved[-1:]
    assert changed(now, rules=tenant_rules.where("HealthPlan = 'PlanA'")).keys() == {("PlanB", "P1")}
    fewer = tenant_rules.where("HealthPlan = 'PlanA'")
    assert len(changed(now, codes=service_codes.limit(1), rules=fewer)) == 3


def test_results_of_loads_with_new_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = revalidate_changed_loads(spark, folder)
    lines = DataSet(spark, folder).claims
    cutoff = lines.agg(F.max("LoadedAt") - F.expr("INTERVAL 720 HOURS")).first()[0]
    new = {r[:2]: r["count"] for r in lines.where(F.col("LoadedAt") > cutoff).groupBy("HealthPlan", "ProcessID").count().collect()}
    assert new and {(r.HealthPlan, r.ProcessID): r.NewLines for r in found.collect()} == new
    full = _store(spark)
    process_loads(RunInputs.from_folder(spark, folder), full, spark.createDataFrame(list(new), "HealthPlan string, ProcessID string"), log_run=False, deactivate=False)
    assert sorted(map(str, found.drop("NewLines").collect())) == _log(full)

"""The queue and log sequence: run, rerun, reactivate, repair a line and rerun."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimcheck.plans import claims_suite as cs
from claimcheck.plans import queue_run
from claimcheck.session import fresh_folder
from claimcheck.sinks.store import LogStore
from claimcheck.sources import schemas
from tests.fixtures import fixture_rows


def _queue(spark, active):
    rows = [(1, "PlanA", "P1", active[0]), (2, "PlanA", "P2", 0), (3, "PlanB", "P1", active[1]), (4, "PlanC", "P1", active[2]), (5, "PlanC", "P9", active[3])]
    return spark.createDataFrame(rows, schemas.BATCH_QUEUE)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _counts(store):
    return (
        store.summary_log().count(),
        store.failure_detail().count(),
        store.run_log().count(),
        store.queue().where("IsActive = 1").count(),
    )


def _reactivate(store, ids):
    run = store.begin()
    store.change_entries(run, store.queue().where(F.col("ID").isin(ids)), active=1)
    store.complete(run)


def test_queue_sequence(spark, diagnosis_codes, service_codes, tenant_rules):
    claims = spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES)
    store = LogStore.create(
        spark,
        fresh_folder(spark, "test_store"),
        _empty(spark, schemas.SUMMARY_LOG),
        _empty(spark, schemas.FAILURE_DETAIL),
        _empty(spark, schemas.RUN_LOG),
        _queue(spark, [1, 1, 1, 1]),
    )
    inputs = queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules)

    statuses = {(r.HealthPlan, r.ProcessID): r.ValidationStatus for r in queue_run.run_pending(inputs, store).collect()}
    assert statuses == {("PlanA", "P1"): "FAIL", ("PlanB", "P1"): "FAIL", ("PlanC", "P1"): "SUCCESS", ("PlanC", "P9"): "SUCCESS"}
    assert _counts(store) == (74, 9, 4, 0)
    empty_load = store.summary_log().where("ProcessID = 'P9' AND TestCategory = 'column_profile'").collect()
    assert all(r.TotalCount == 0 and r.MinValue is None and r.MaxValue is None for r in empty_load)
    runs = store.run_log().collect()
    assert all(r.RunStartTime <= r.RunEndTime for r in runs)

    assert queue_run.run_pending(inputs, store).count() == 0
    assert _counts(store) == (74, 9, 4, 0)

    _reactivate(store, [1])
    queue_run.run_pending(inputs, store).collect()
    assert _counts(store) == (74, 9, 5, 0)

    repaired = spark.createDataFrame(fixture_rows({3: {"BillType": "131"}}), schemas.CLAIM_LINES)
    inputs = queue_run.RunInputs(repaired, diagnosis_codes, service_codes, tenant_rules)
    _reactivate(store, [1])
    queue_run.run_pending(inputs, store).collect()
    assert _counts(store) == (74, 8, 6, 0)
    r1 = store.summary_log().where(f"HealthPlan = 'PlanA' AND ProcessID = 'P1' AND TestName = '{cs.PLACE_BILL_NULL}'").first()
    assert r1.ResultStatus == "PASS"
    assert store.failure_detail().where(f"TestName = '{cs.PLACE_BILL_NULL}'").count() == 0


def test_resume_after_stop_equals_uninterrupted_run(spark, diagnosis_codes, service_codes, tenant_rules):
    claims = spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES)
    inputs = queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules)

    def new_store():
        return LogStore.create(
            spark,
            fresh_folder(spark, "test_store"),
            _empty(spark, schemas.SUMMARY_LOG),
            _empty(spark, schemas.FAILURE_DETAIL),
            _empty(spark, schemas.RUN_LOG),
            _queue(spark, [1, 1, 1, 1]),
        )

    whole = new_store()
    queue_run.run_pending(inputs, whole).collect()
    for stop_after in queue_run.STEPS[:3]:
        stopped = new_store()

        def stop(step, at=stop_after):
            if step == at:
                raise queue_run.StopRequested(step)

        try:
            queue_run.run_pending(inputs, stopped, stop_hook=stop)
        except queue_run.StopRequested:
            pass
        while queue_run.next_queued_load(stopped.queue()) is not None:
            queue_run.run_pending(inputs, stopped).collect()
        assert sorted(stopped.summary_log().collect()) == sorted(whole.summary_log().collect())
        assert sorted(stopped.failure_detail().collect()) == sorted(whole.failure_detail().collect())
        assert sorted(stopped.queue().collect()) == sorted(whole.queue().collect())


@pytest.mark.parametrize("table", ["failure_detail", "summary_log", "queue_changes"])
def test_stop_inside_a_write_leaves_the_logs_as_they_were(spark, monkeypatch, diagnosis_codes, service_codes, tenant_rules, table):
    inputs = queue_run.RunInputs(spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES), diagnosis_codes, service_codes, tenant_rules)
    empty = [_empty(spark, s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG)]
    store = LogStore.create(spark, fresh_folder(spark, "test_store"), *empty, _queue(spark, [1, 1, 1, 1]))
    write = LogStore.write

    def half_write(self, run, name, rows):
        write(self, run, name, rows.limit(1) if name == table else rows)
        if name == table:
            raise queue_run.StopRequested(name)

    with monkeypatch.context() as patched:
        patched.setattr(LogStore, "write", half_write)
        with pytest.raises(queue_run.StopRequested):
            queue_run.run_pending(inputs, store)
    assert _counts(store) == (0, 0, 0, 4)
    queue_run.run_pending(inputs, store)
    assert _counts(store) == (74, 9, 4, 0)


def test_drain_processes_one_load_per_round_in_queue_order(spark, diagnosis_codes, service_codes, tenant_rules):
    claims = spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES)
    rows = [(9, "PlanB", "P1", 1), (3, "PlanA", "P1", 1), (7, "PlanB", "P1", 1), (1, "PlanA", "P2", 0)]
    store = LogStore.create(
        spark,
        fresh_folder(spark, "test_store"),
        _empty(spark, schemas.SUMMARY_LOG),
        _empty(spark, schemas.FAILURE_DETAIL),
        _empty(spark, schemas.RUN_LOG),
        spark.createDataFrame(rows, schemas.BATCH_QUEUE),
    )
    rounds = queue_run.drain_queue(queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules), store)
    assert [(s, h, p) for s, h, p, _, _ in rounds] == [(1, "PlanA", "P1"), (2, "PlanB", "P1")]
    assert store.queue().where("IsActive = 1").count() == 0
    assert store.run_log().count() == 2


def _waiting_store(spark, loads):
    """A store with empty logs and one active queue entry for each load, the last load first."""
    queue = [(len(loads) - k, *load, 1) for k, load in enumerate(loads)]
    empty = [_empty(spark, s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG)]
    return LogStore.create(spark, fresh_folder(spark, "test_store"), *empty, spark.createDataFrame(queue, schemas.BATCH_QUEUE))


def test_drain_leaves_the_tables_of_a_run_over_all_loads(spark, diagnosis_codes, service_codes, tenant_rules):
    claims = spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES)
    inputs = queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules)
    loads = sorted({(r["HealthPlan"], r["ProcessID"]) for r in claims.select("HealthPlan", "ProcessID").collect()})
    drained, whole = _waiting_store(spark, loads), _waiting_store(spark, loads)
    stops = []

    def stop(step):
        stops.append(step)
        if stops.count("round") == 2:
            raise queue_run.StopRequested(step)

    with pytest.raises(queue_run.StopRequested):
        queue_run.drain_queue(inputs, drained, stop_hook=stop)
    done = drained.queue().where("IsActive = 0").select("HealthPlan", "ProcessID").collect()
    assert sorted(map(tuple, done)) == loads[-2:]
    assert {tuple(r) for r in drained.summary_log().select("HealthPlan", "ProcessID").collect()} == set(loads[-2:])
    rounds = queue_run.drain_queue(inputs, drained)
    assert [r[1:3] for r in rounds] == loads[-3::-1]
    queue_run.run_pending(inputs, whole)
    for table in ("summary_log", "failure_detail", "queue"):
        assert sorted(getattr(drained, table)().collect(), key=str) == sorted(getattr(whole, table)().collect(), key=str)


def test_drain_reads_the_lines_once_for_all_waiting_loads(spark, monkeypatch, diagnosis_codes, service_codes, tenant_rules):
    loads = [("PlanA", f"P{k}") for k in range(1, 41)]
    inputs = queue_run.RunInputs(spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES), diagnosis_codes, service_codes, tenant_rules)
    store, reads = _waiting_store(spark, loads), []
    lines_of = queue_run.lines_of
    monkeypatch.setattr(queue_run, "lines_of", lambda *args: reads.append(1) or lines_of(*args))
    rounds = queue_run.drain_queue(inputs, store)
    assert [r[:3] for r in rounds] == [(k + 1, *load) for k, load in enumerate(reversed(loads))]
    assert len(reads) == 1
    assert store.queue().where("IsActive = 1").isEmpty() and store.run_log().count() == 40


def test_run_times_are_whole_seconds(spark):
    now = queue_run._now()
    assert now.microsecond == 0 and now.tzinfo == dt.timezone.utc


def test_unreadable_amount_spoils_only_its_rules_and_load(spark, diagnosis_codes, service_codes, tenant_rules):
    # Made up for the test: an amount that cannot be read as money.
    claims = spark.createDataFrame(fixture_rows({11: {"ServicePaidAmount": "twelve"}}), schemas.CLAIM_LINES)
    store = LogStore.create(
        spark,
        fresh_folder(spark, "test_store"),
        _empty(spark, schemas.SUMMARY_LOG),
        _empty(spark, schemas.FAILURE_DETAIL),
        _empty(spark, schemas.RUN_LOG),
        spark.createDataFrame([(1, "PlanA", "P1", 1), (2, "PlanA", "P2", 1), (3, "PlanC", "P1", 1)], schemas.BATCH_QUEUE),
    )
    inputs = queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules)
    statuses = {(r.HealthPlan, r.ProcessID): r.ValidationStatus for r in queue_run.run_pending(inputs, store).collect()}
    assert statuses == {("PlanA", "P1"): "FAIL", ("PlanA", "P2"): "FAIL", ("PlanC", "P1"): "SUCCESS"}
    logged = {r.TestName for r in store.summary_log().where("HealthPlan = 'PlanA' AND ProcessID = 'P2'").collect()}
    amount_rules = {cs.PAID_NEGATIVE, cs.DENIED_NONZERO, cs.REVERSED_POSITIVE, cs.ZERO_ALLOWED_PAID, cs.ZERO_SUBMITTED_PAID}
    assert not (logged & amount_rules)
    assert {cs.PLACE_BILL_NULL, cs.MISSING_CLAIM_LINES, "ColumnProfile_ServicePaidAmount"} <= logged
    assert store.summary_log().where("HealthPlan = 'PlanA' AND ProcessID = 'P1'").count() == 19
    assert store.queue().where("IsActive = 1").count() == 0


def test_strict_run_raises_and_writes_nothing(spark, diagnosis_codes, service_codes, tenant_rules):
    # Made up for the test: an amount that cannot be read as money.
    claims = spark.createDataFrame(fixture_rows({11: {"ServicePaidAmount": "twelve"}}), schemas.CLAIM_LINES)
    empty = [_empty(spark, s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG)]
    store = LogStore.create(spark, fresh_folder(spark, "test_store"), *empty, _queue(spark, (1, 1, 1, 0)))
    inputs = queue_run.RunInputs(claims, diagnosis_codes, service_codes, tenant_rules)
    with pytest.raises(queue_run.UnreadableValues, match="PlanA/P2"):
        queue_run.process_loads(inputs, store, claims.select("HealthPlan", "ProcessID"), strict=True)
    assert _counts(store)[:3] == (0, 0, 0)

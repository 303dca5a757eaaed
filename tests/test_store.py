"""The log store: folding keeps what readers see, runners share a queue, stops lose nothing."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimcheck.plans import queue_run
from claimcheck.plans.configuration import configured_suite, intake_inputs
from claimcheck.session import fresh_folder
from claimcheck.sinks import store as store_module
from claimcheck.sinks.store import LoadsTaken, LogStore
from claimcheck.sources import schemas
from tests.fixtures import fixture_rows

QUEUE = [(1, "PlanA", "P1", 1), (2, "PlanA", "P2", 1), (3, "PlanB", "P1", 1), (4, "PlanC", "P1", 1), (5, "PlanA", "P1", 1)]


@pytest.fixture
def new_store(spark):
    def make(queue=QUEUE):
        empty = [spark.createDataFrame([], s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG)]
        return LogStore.create(spark, fresh_folder(spark, "test_store"), *empty, spark.createDataFrame(queue, schemas.BATCH_QUEUE))

    return make


def _tables(store):
    return [sorted(map(str, t.collect())) for t in (store.summary_log(), store.failure_detail(), store.run_log(), store.queue())]


def _small_run(spark, store, rng):
    """A made-up run: evaluates some rules of a load, with or without offending lines, and changes a queue entry."""
    run, plan = store.begin(), rng.choice("AB")
    keys = [(plan, "P1", "claims", rule) for rule in rng.sample(["r1", "r2", "r3"], 2)]
    frame = lambda rows: spark.createDataFrame(rows, "HealthPlan string, ProcessID string, ModelName string, TestName string, ErrorCount long")
    rows = frame([(*k, rng.randrange(99)) for k in keys]).coalesce(1)
    store.write(run, "cleared_detail", rows)
    store.write(run, "failure_detail", rows.limit(rng.randint(0, 2)))
    store.write(run, "summary_log", rows)
    store.change_entries(run, store.queue().where(f"ID = {rng.randint(1, 5)}"), rng.randint(0, 1))
    return run


def test_folded_runs_read_the_same(spark, new_store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD", 3)
    store, plain, rng, again = new_store(), new_store(), random.Random(2), random.Random(2)
    monkeypatch.setattr(plain, "fold", lambda: None)
    for _ in range(10):
        store.complete(_small_run(spark, store, rng))
        plain.complete(_small_run(spark, plain, again))
    assert _tables(store) == _tables(plain)
    read = lambda s: {f.split("RunID=")[1].split("/")[0] for f in s.summary_log().inputFiles()}
    assert len(read(store)) <= 3 and len(read(plain)) >= 10


def test_stop_while_folding_loses_nothing(spark, new_store, monkeypatch):
    store, rng = new_store(), random.Random(5)
    for _ in range(4):
        store.complete(_small_run(spark, store, rng))
    before = _tables(store)
    monkeypatch.setattr(store_module, "FOLD", 4)
    with monkeypatch.context() as patched:
        patched.setattr(store, "_completion", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.fold()
    assert _tables(store) == before
    # Two folds of the same runs: the second finds them replaced and changes nothing.
    runs = store_module._visible(store.journal.read())
    store.fold()
    with monkeypatch.context() as patched:
        patched.setattr(store, "_foldable", lambda _: {r: v for r, v in runs.items() if v["level"] == 0})
        store.fold()
    assert _tables(store) == before


def test_claims_are_exclusive_and_end(new_store):
    store = new_store()
    loads = lambda df: {tuple(r) for r in df.collect()}
    first = loads(store.claim_pending("first", most=2))
    assert first == {("PlanA", "P1"), ("PlanA", "P2")}
    assert loads(store.claim_pending("second")) == {("PlanB", "P1"), ("PlanC", "P1")}
    assert loads(store.claim_pending("third")) == set()
    store.release("first")
    assert loads(store.claim_pending("fourth", lease=0.01)) == first
    time.sleep(0.02)
    assert loads(store.claim_pending("fifth")) == first
    with pytest.raises(LoadsTaken):
        store.complete("fourth")
    store.complete("fifth")


def test_overlapping_runs_do_each_load_once(spark, new_store, diagnosis_codes, service_codes, tenant_rules):
    inputs = queue_run.RunInputs(spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES), diagnosis_codes, service_codes, tenant_rules)
    alone, shared = new_store(), new_store()
    queue_run.run_pending(inputs, alone)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda _: queue_run.run_pending(inputs, shared, most=1), range(2)))
    for table in ("summary_log", "failure_detail", "queue"):
        assert sorted(map(str, getattr(shared, table)().collect())) == sorted(map(str, getattr(alone, table)().collect()))
    assert sorted(r[2:4] for r in shared.run_log().collect()) == [("PlanA", "P1"), ("PlanA", "P2"), ("PlanB", "P1"), ("PlanC", "P1")]


def test_configured_run_logs_its_own_rules(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store, inputs = queue_run.seeded_store(spark, folder), intake_inputs(spark, folder)
    old = {tuple(r) for r in store.summary_log().collect()}
    statuses = {r[:2]: r.ValidationStatus for r in queue_run.run_pending(inputs, store).collect()}
    logged = store.summary_log().collect()
    new = {tuple(r) for r in configured_suite(spark, folder).collect() if r[:2] in statuses}
    assert new and new <= {tuple(r) for r in logged}
    keys = {r[:3] + r[4:5] for r in new}
    assert {r for r in old if r[:3] + r[4:5] not in keys} <= {tuple(r) for r in logged}
    failed = {r[:2] for r in new if r[3] != "column_profile" and r[6] * 100 > r[7] * r[5]}
    assert {load for load, status in statuses.items() if status == "FAIL"} == failed
    before = _tables(store)
    run = store.begin()
    store.change_entries(run, store.queue().join(spark.createDataFrame(list(statuses), "HealthPlan string, ProcessID string"), ["HealthPlan", "ProcessID"]).select("ID", "HealthPlan", "ProcessID", "IsActive"), 1)
    store.complete(run)
    queue_run.run_pending(inputs, store)
    assert _tables(store)[:2] == before[:2]

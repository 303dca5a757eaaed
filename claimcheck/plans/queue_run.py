"""Working through the queue of pending loads.

All pending loads are profiled and validated together in one set of grouped jobs
(not one load at a time): the claim lines are semi-joined to the pending load list,
the suite and the profile are evaluated per load, and the results are written to the
log store. They become visible together once all are written, so a run that stops
midway, even inside a write, leaves the logs as they were and its loads pending.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators import suite as suite_ops
from claimcheck.operators.profile import profile_columns
from claimcheck.operators.rules import Suite
from claimcheck.plans import claims_suite as cs
from claimcheck.session import fresh_folder
from claimcheck.sinks.store import LEASE_SECONDS, LogStore
from claimcheck.sources.queue import pending_loads
from claimcheck.sources.schemas import DETAIL_LINE_COLUMNS
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

# Pending-load lists up to this many loads are broadcast to the line scan; longer
# lists are shuffle-joined (the list is counted before the choice is made).
BROADCAST_MAX_LOADS = 1_000_000

# Pending lists up to this many loads are also pushed to the scan as IN filters.
PUSHDOWN_MAX_LOADS = 1_000

STEPS = ("detail", "summary", "run_log", "queue", "complete")
PROFILE_CATEGORY = "column_profile"


class StopRequested(Exception):
    """Raised by a stop hook to interrupt a run between two writes."""


@dataclass
class RunInputs:
    """Everything a queue run reads besides the log store."""

    claims: DataFrame
    diagnosis_codes: DataFrame
    service_codes: DataFrame
    tenant_rules: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RunInputs:
        ds = DataSet(spark, folder)
        return cls(ds.claims, ds.diagnosis_codes, ds.service_codes, ds.tenant_rules)

    def suite(self) -> Suite:
        """The shipped suite, built once so facts counted while planning are reused across runs.

        It is lenient: a line whose amount or line number cannot be read makes only the
        rules reading it unevaluated for that load (the load's validation then fails and
        those rules' earlier log rows stay), instead of stopping the whole run."""
        if "_suite" not in self.__dict__:
            self.__dict__["_suite"] = cs.claims_suite(
                self.diagnosis_codes, self.service_codes, self.tenant_rules, lenient=True
            )
        return self.__dict__["_suite"]

    profiled = cs.PROFILED_COLUMNS


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def lines_of(claims: DataFrame, loads: DataFrame, small: bool | None = None, count: int | None = None) -> DataFrame:
    """The claim lines of the listed loads (exact key match), the list broadcast when short.

    ``small`` says whether the load list may be broadcast; when unknown it is counted.
    When the list is very short (``count`` up to ``PUSHDOWN_MAX_LOADS``) its tenants and
    load numbers are also given to the scan as ``IN`` filters, a superset of the wanted
    lines that Parquet row-group statistics and partition pruning can use; the semi
    join keeps the exact pairs."""
    keys = loads.select(*LOAD_KEYS).distinct()
    if small is None:
        small = keys.count() <= BROADCAST_MAX_LOADS
    if count is not None and count <= PUSHDOWN_MAX_LOADS:
        pairs = keys.collect()
        claims = claims.where(
            F.col("HealthPlan").isin(sorted({p[0] for p in pairs})) & F.col("ProcessID").isin(sorted({p[1] for p in pairs}))
        )
    return claims.join(F.broadcast(keys) if small else keys, list(LOAD_KEYS), "left_semi")


def summary_rows(verdicts: DataFrame, profile: DataFrame, model_name: str, with_gate: bool = False) -> DataFrame:
    """Suite verdicts and profile rows in the summary-log layout; the other group's columns are NULL."""
    rule_rows = verdicts.select(
        *(["GateFailed", "Evaluated"] if with_gate else []),
        *LOAD_KEYS,
        F.lit(model_name).alias("ModelName"),
        "TestCategory",
        "TestName",
        "TotalCount",
        "ErrorCount",
        "ThresholdPercentage",
        "ErrorPercentage",
        "ResultStatus",
    )
    profile_rows = profile.select(
        *LOAD_KEYS,
        F.lit(model_name).alias("ModelName"),
        F.lit(PROFILE_CATEGORY).alias("TestCategory"),
        "TestName",
        "TotalCount",
        "NullCount",
        "NullPercentage",
        "DistinctCount",
        "MinValue",
        "MaxValue",
    )
    return rule_rows.unionByName(profile_rows, allowMissingColumns=True)


def run_results(verdicts: DataFrame, profile: DataFrame, model_name: str) -> DataFrame:
    """Verdict and profile rows in the summary-log layout plus ``GateFailed`` and
    ``Evaluated`` (NULL on profile rows), so one staged table serves the summary, the
    detail and the statuses."""
    return summary_rows(verdicts, profile, model_name, with_gate=True)


def run_statuses(loads: DataFrame, results: DataFrame) -> DataFrame:
    """Per load: ``ProfilingStatus`` (its profile rows were computed) and ``ValidationStatus``
    (``FAIL`` when any rule's gate failed or a rule could not be evaluated), from the
    staged run results."""
    per_load = results.groupBy(*LOAD_KEYS).agg(
        (F.bool_or("GateFailed") | F.bool_or(~F.col("Evaluated"))).alias("_failed"),
        F.bool_or(F.col("TestCategory") == PROFILE_CATEGORY).alias("_profiled"),
    )
    return (
        loads.select(*LOAD_KEYS)
        .distinct()
        .join(per_load, list(LOAD_KEYS), "left")
        .select(
            *LOAD_KEYS,
            F.when(F.coalesce(F.col("_profiled"), F.lit(False)), "SUCCESS").otherwise("FAIL").alias("ProfilingStatus"),
            F.when(F.coalesce(F.col("_failed"), F.lit(False)), "FAIL").otherwise("SUCCESS").alias("ValidationStatus"),
        )
    )


class UnreadableValues(ValueError):
    """Amounts or line numbers that a rule needs are not numbers."""


@dataclass
class RunResult:
    """What a run produced: one status row per load and the suite's verdict rows."""

    statuses: DataFrame
    verdicts: DataFrame


def process_loads(
    inputs: RunInputs,
    store: LogStore,
    loads: DataFrame,
    log_run: bool = True,
    deactivate: bool = True,
    stop_hook: Callable[[str], None] | None = None,
    strict: bool = False,
    run: str | None = None,
    complete: bool = True,
) -> RunResult:
    """Profile and validate the listed loads, update the log store, and return one
    status row per load (``HealthPlan, ProcessID, ProfilingStatus, ValidationStatus``)
    together with the verdict rows.

    ``stop_hook`` is called with each step name after that step's write; raising
    ``StopRequested`` from it interrupts the run at that point. With ``strict``, a rule that
    could not read its values raises ``UnreadableValues`` before anything is written.
    ``run`` is the ID of a run that has claimed the loads; by default a new one. Without
    ``complete``, the results are written but stay invisible until the caller completes the run or its loads.
    """
    started = _now()
    pending = stage(loads.select(*LOAD_KEYS).distinct(), "pending")
    pending_count = pending.count()
    return _process(inputs, store, pending, pending_count, started, log_run, deactivate, stop_hook, strict, run, complete)


def process_listed_loads(
    inputs: RunInputs,
    store: LogStore,
    keys: list[tuple[str, str]],
    log_run: bool = True,
    deactivate: bool = True,
    stop_hook: Callable[[str], None] | None = None,
    strict: bool = False,
) -> RunResult:
    """``process_loads`` for a short list of loads given as ``(HealthPlan, ProcessID)``
    pairs, as a per-load run has them; the list needs no staging or counting."""
    started = _now()
    distinct = sorted(set(keys))
    pending = inputs.claims.sparkSession.createDataFrame(distinct, "HealthPlan string, ProcessID string")
    return _process(inputs, store, pending, len(distinct), started, log_run, deactivate, stop_hook, strict)


def _process(
    inputs: RunInputs,
    store: LogStore,
    pending: DataFrame,
    pending_count: int,
    started: dt.datetime,
    log_run: bool,
    deactivate: bool,
    stop_hook: Callable[[str], None] | None,
    strict: bool,
    run: str | None = None,
    complete: bool = True,
) -> RunResult:
    suite = inputs.suite()
    if pending_count == 0:
        empty = pending.select(*LOAD_KEYS, F.lit("").alias("ProfilingStatus"), F.lit("").alias("ValidationStatus"))
        return RunResult(empty, suite_ops.evaluate(inputs.claims.limit(0), suite, loads=pending))
    small = pending_count <= BROADCAST_MAX_LOADS
    lines = lines_of(inputs.claims, pending, small, pending_count)

    # One pass flags every line; the lines breaking a row rule are kept for the counts
    # and the failure detail, so the lines are not flagged a second time.
    violations = stage(suite_ops.violating_lines(lines, suite.row_rules, DETAIL_LINE_COLUMNS), "violations")
    verdicts = suite_ops.evaluate(lines, suite, loads=pending, with_evaluated=True, violations=violations)
    profile = profile_columns(lines, inputs.profiled, cs.PROFILE_TEST_NAME, loads=pending)
    results = stage(run_results(verdicts, profile, suite.model_name), "run_results")
    is_rule = F.col("TestCategory") != PROFILE_CATEGORY
    if strict and (unread := results.where(is_rule & ~F.col("Evaluated")).select(*LOAD_KEYS, "TestName").limit(5).collect()):
        raise UnreadableValues("values that cannot be read, for example in " + "; ".join("/".join(map(str, r)) for r in unread))
    verdicts = results.where(is_rule).select(*suite_ops.VERDICT_COLUMNS)
    evaluated = results.where(~is_rule | F.col("Evaluated"))
    run = run or store.begin()

    # Loads with a failed rule are a subset of the pending loads, so the same bound holds.
    row_suite = Suite(row_rules=suite.row_rules, model_name=suite.model_name)
    detail = suite_ops.failure_rows(
        None, row_suite, evaluated.where(is_rule), DETAIL_LINE_COLUMNS, broadcast_failed=small, violations=violations
    )
    cleared = evaluated.where(is_rule & F.col("TestName").isin([r.test_name for r in suite.fixed_rules])).select(
        *LOAD_KEYS, "ModelName", "TestName"
    )
    store.write(run, "cleared_detail", cleared)
    store.write(run, "failure_detail", detail)
    _step(stop_hook, "detail")

    store.write(run, "summary_log", evaluated)
    _step(stop_hook, "summary")

    statuses = run_statuses(pending, results)
    if log_run:
        finished = max(_now(), started)
        store.write(
            run,
            "run_log",
            statuses.select(
                F.lit(started).cast("timestamp").alias("RunStartTime"),
                F.lit(finished).cast("timestamp").alias("RunEndTime"),
                *LOAD_KEYS,
                "ProfilingStatus",
                "ValidationStatus",
            ),
        )
    _step(stop_hook, "run_log")
    if deactivate:
        store.deactivate(run, pending)
    _step(stop_hook, "queue")
    if complete:
        store.complete(run)
        _step(stop_hook, "complete")
    return RunResult(statuses, verdicts)


def _step(hook: Callable[[str], None] | None, name: str) -> None:
    if hook is not None:
        hook(name)


def run_pending(
    inputs: RunInputs, store: LogStore, stop_hook: Callable[[str], None] | None = None, most: int | None = None, lease: float = LEASE_SECONDS
) -> DataFrame:
    """Process every load with an active queue entry (each once) and return their statuses.

    Several runners may work on one store. Each takes loads that no other has: all at once, or ``most``
    at a time, again and again until none is free. When a run fails, its loads are free at once; when its
    process dies, after ``lease`` seconds."""
    done = []
    while True:
        run = store.begin()
        loads = store.claim_pending(run, most, lease)
        try:
            result = process_loads(inputs, store, loads, stop_hook=stop_hook, run=run)
        except BaseException:
            store.release(run)
            raise
        done.append(result.statuses)
        if most is None or loads.isEmpty():
            return reduce(DataFrame.unionByName, done)


def drain_queue(inputs: RunInputs, store: LogStore, stop_hook: Callable[[str], None] | None = None) -> list[tuple]:
    """Process pending loads one per round, in order of each load's smallest active ID,
    until no entry is active. Returns ``(step, HealthPlan, ProcessID, ProfilingStatus,
    ValidationStatus)`` per round.

    The lines of all waiting loads are checked together before their rounds, so that they are read once and
    not once a load. A round then logs the results of one load and deactivates its entries. After a
    stop, the loads of finished rounds are done and all others pending. Entries that become active
    meanwhile have their rounds after the waiting ones; loads that another runner has are left to it.
    ``stop_hook`` is called with ``"round"`` after each round, too.
    """
    done = []
    while True:
        run = store.begin()
        loads = store.claim_pending(run)
        if loads.isEmpty():
            return done
        try:
            statuses = process_loads(inputs, store, loads, stop_hook=stop_hook, run=run, complete=False).statuses
            waiting = pending_loads(store.queue()).join(statuses, list(LOAD_KEYS)).orderBy("FirstID")
            number = -1
            for load in waiting.select(*LOAD_KEYS, "ProfilingStatus", "ValidationStatus").collect():
                number = store.complete_load(run, (load["HealthPlan"], load["ProcessID"]), number + 1)
                done.append((len(done) + 1, *load))
                _step(stop_hook, "round")
        finally:
            store.release(run)
        store.fold()


def seeded_store(spark: SparkSession, folder: str) -> LogStore:
    """A new log store in a fresh folder of the state root, holding copies of the data
    set's summary log, failure detail, run log and queue."""
    ds = DataSet(spark, folder)
    return LogStore.create(spark, fresh_folder(spark, "logstore"), ds.summary_log, ds.failure_detail, ds.run_log, ds.queue)


# ---- jobs over a data set folder ---------------------------------------------
# Each job copies the folder's log tables into a fresh store under the state root,
# runs, and returns the table the job is about, read back from the store.


def process_pending_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and validate every pending load, log results and runs, mark the loads done;
    one status row per processed load."""
    store = seeded_store(spark, folder)
    return run_pending(RunInputs.from_folder(spark, folder), store)


def refreshed_summary_log(spark: SparkSession, folder: str) -> DataFrame:
    """The summary log after processing the pending loads."""
    store = seeded_store(spark, folder)
    run_pending(RunInputs.from_folder(spark, folder), store)
    return store.summary_log()


def refreshed_failure_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The failure detail after processing the pending loads."""
    store = seeded_store(spark, folder)
    run_pending(RunInputs.from_folder(spark, folder), store)
    return store.failure_detail()


def appended_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after processing the pending loads: one new row per load."""
    store = seeded_store(spark, folder)
    run_pending(RunInputs.from_folder(spark, folder), store)
    return store.run_log()


def deactivated_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The work queue after processing: every entry of a processed load inactive."""
    store = seeded_store(spark, folder)
    run_pending(RunInputs.from_folder(spark, folder), store)
    return store.queue()


def backfill_summary_log(spark: SparkSession, folder: str) -> DataFrame:
    """Re-evaluate every load of the claim table, whatever the queue says, replacing its
    summary and failure-detail rows; returns the summary log."""
    store = seeded_store(spark, folder)
    inputs = RunInputs.from_folder(spark, folder)
    process_loads(inputs, store, inputs.claims.select(*LOAD_KEYS).distinct(), log_run=False, deactivate=False)
    return store.summary_log()


def validate_and_log_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every load validated with the whole suite, summary rows upserted and failure detail
    replaced in a store; returns the verdict rows."""
    store = seeded_store(spark, folder)
    inputs = RunInputs.from_folder(spark, folder)
    loads = inputs.claims.select(*LOAD_KEYS).distinct()
    return process_loads(inputs, store, loads, log_run=False, deactivate=False, strict=True).verdicts


def next_queued_load(queue: DataFrame) -> tuple[str, str] | None:
    """The load of the active queue entry with the smallest ID."""
    head = queue.where(F.col("IsActive") == 1).orderBy("ID").select(*LOAD_KEYS).limit(1).collect()
    return (head[0][0], head[0][1]) if head else None


def validate_single_load(
    spark: SparkSession, folder: str, healthplan: str | None = None, processid: str | None = None
) -> DataFrame:
    """Validate one load (exact tenant and load number; by default the next queued load)
    with the whole suite, upserting its summary rows and replacing its detail."""
    store = seeded_store(spark, folder)
    load = next_queued_load(store.queue()) if healthplan is None or processid is None else (healthplan, processid)
    result = process_listed_loads(
        RunInputs.from_folder(spark, folder), store, [load] if load else [], log_run=False, deactivate=False, strict=True
    )
    return result.verdicts


def resume_after_stop(spark: SparkSession, folder: str, stop_after: str = "summary") -> DataFrame:
    """A queue run stopped after the given write step, then restarted on the tables it
    left until no entry is active; returns the final summary log."""
    store = seeded_store(spark, folder)
    inputs = RunInputs.from_folder(spark, folder)

    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRequested(step)

    try:
        run_pending(inputs, store, stop_hook=stop)
    except StopRequested:
        pass
    while next_queued_load(store.queue()) is not None:
        run_pending(inputs, store)
    return store.summary_log()


def overlapping_queue_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Two queue runs at the same time on one store: every pending load's statuses, and how often it was run."""
    store, inputs = seeded_store(spark, folder), RunInputs.from_folder(spark, folder)
    earlier = store.run_log()
    half = -(-pending_loads(store.queue()).count() // 2)
    with ThreadPoolExecutor(2) as runners:
        for runner in [runners.submit(run_pending, inputs, store, most=max(half, 1)) for _ in range(2)]:
            runner.result()
    attempts = store.run_log().exceptAll(earlier).groupBy(*LOAD_KEYS)
    return attempts.agg(F.min("ProfilingStatus").alias("ProfilingStatus"), F.min("ValidationStatus").alias("ValidationStatus"), F.count("*").alias("Attempts"))


def drain_queue_until_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Pending loads processed one per round in queue order until none is active."""
    store = seeded_store(spark, folder)
    rounds = drain_queue(RunInputs.from_folder(spark, folder), store)
    return spark.createDataFrame(
        rounds, "Step int, HealthPlan string, ProcessID string, ProfilingStatus string, ValidationStatus string"
    )

"""The log store: summary log, failure detail, run log and work queue as Parquet tables.

Nothing already written is ever changed. Each run writes its rows into folders of its own
(``<table>/RunID=<run>``), so its cost follows the loads it evaluated and not the history.
One record in the store's journal, written last, makes all of them visible at once. A run
that stops at any point, also inside a write, leaves no trace in the tables that readers
see: its loads stay pending and another run does them again.

A run may also make its loads visible one by one (``complete_load``), each with a record of its own that
counts as a run. All of them share the run's folders; readers take from these the loads that have a record.

Readers put the runs together:

* ``summary_log``: per log key, the rows of the latest run that has the key;
* ``failure_detail``: rows not cleared by a later run (a run lists in ``cleared_detail`` the
  log keys it evaluated, whether they have new detail or not);
* ``run_log``: the rows of all runs;
* ``batch_queue``: the imported entries with the latest change of ``IsActive``;
* ``load_states``: per load, the latest fingerprints of what it was checked with;
* ``column_values``: how many lines have each value of a profiled column, summed over runs.

**Folding.** ``FOLD`` runs that follow each other are merged into one, ``FOLD`` merged ones into a
larger one, and so on. Readers open the merged runs and the few since, never the whole history,
and each row is rewritten only a few times in all. A stop while folding loses nothing: the old
runs count until the journal says that the merged one replaces them.

**Several runners.** Runs take pending loads for themselves (``claim_pending``), each load one run at
a time. A run gives its loads back when it fails; those of a run that vanished are free again
when its lease ends. Should it still be alive then, its results are refused.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck import LOAD_KEYS
from claimcheck.session import join_path
from claimcheck.sinks.journal import Journal
from claimcheck.sources import schemas
from claimcheck.sources.queue import pending_loads

LOG_KEY = ("HealthPlan", "ProcessID", "ModelName", "TestName")
ENTRY_KEY = ("ID", *LOAD_KEYS)

FOLD = 32
# Imported tables count as folded this often, so that small runs never rewrite them.
IMPORTED_LEVEL = 4
LEASE_SECONDS = 12 * 3600

_LOAD = T.StructType([schemas.SUMMARY_LOG[k] for k in LOAD_KEYS])
_RUN_ID, _RUN_NUMBER = T.StructField("RunID", T.StringType()), T.StructField("RunNumber", T.LongType())
_STATE = T.StructType([*_LOAD, T.StructField("Lines", T.LongType()), *(T.StructField(c, T.LongType()) for c in ("LinesLow", "LinesHigh", "Rules"))])
_VALUES = T.StructType([*_LOAD, T.StructField("ColumnName", T.StringType()), T.StructField("Value", T.StringType()), T.StructField("Lines", T.LongType())])
_TABLES = {
    "summary_log": schemas.SUMMARY_LOG,
    "failure_detail": schemas.FAILURE_DETAIL,
    "cleared_detail": T.StructType([schemas.SUMMARY_LOG[k] for k in LOG_KEY]),
    "run_log": schemas.RUN_LOG,
    "batch_queue": schemas.BATCH_QUEUE,
    "queue_changes": schemas.BATCH_QUEUE,
    "claimed_loads": _LOAD,
    "load_states": _STATE,
    "column_values": _VALUES,
}


class LoadsTaken(RuntimeError):
    """Raised when a run completes after its lease ended and another run took its loads."""


class LogStore:
    """The log tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(spark, self.path("journal"))
        self._written: dict[str, list[str]] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        summary_log: DataFrame,
        failure_detail: DataFrame,
        run_log: DataFrame,
        queue: DataFrame,
    ) -> LogStore:
        """Lay out a new store from existing log tables (for example a first import)."""
        store = cls(spark, root)
        store.journal.create()
        run = store.begin()
        tables = {"summary_log": summary_log, "failure_detail": failure_detail, "run_log": run_log, "batch_queue": queue}
        for name, rows in tables.items():
            store.write(run, name, rows)
        store.journal.add(lambda records: store._completion(run, IMPORTED_LEVEL))
        return store

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    # ---- writing -------------------------------------------------------------

    def begin(self) -> str:
        """The ID of a new run. What is written under it stays invisible until ``complete``."""
        return f"run-{uuid.uuid4().hex}"

    def write(self, run: str, name: str, rows: DataFrame) -> None:
        """Write the run's rows of one table; columns that ``rows`` lacks become NULL."""
        _conform(rows, _TABLES[name]).write.mode("errorifexists").parquet(join_path(self.path(name), f"RunID={run}"))
        self._written.setdefault(run, []).append(name)

    def complete(self, run: str) -> None:
        """Make everything written by the run visible, with a single small record; then fold, if it is time."""

        def decide(records: list[dict]) -> dict:
            if any(run in r.get("freed", []) for r in records):
                raise LoadsTaken(f"{run} ended after its lease; another run has its loads")
            return self._completion(run, 0)

        self.journal.add(decide)
        self.fold()

    def complete_load(self, run: str, load: tuple[str, str], since: int = 0) -> int:
        """Make visible what the run has written about one load, and nothing else; returns the number of its record.

        The lease is checked in the records from number ``since`` on."""

        def decide(records: list[dict]) -> dict:
            if any(run in r.get("freed", []) for r in records[since:]):
                raise LoadsTaken(f"{run} went on after its lease; another run has its loads")
            return {**self._completion(run, 0), "run": self.begin(), "part_of": run, "load": list(load)}

        return self.journal.add(decide)["number"]

    def _completion(self, run: str, level: int) -> dict:
        return {"kind": "complete", "run": run, "level": level, "tables": self._written.get(run, [])}

    def deactivate(self, run: str, done_loads: DataFrame) -> None:
        """Set ``IsActive = 0`` on every active queue entry of the finished loads (by load key)."""
        self.change_entries(run, self.queue().join(done_loads.select(*LOAD_KEYS).distinct(), list(LOAD_KEYS), "left_semi"), 0)

    def change_entries(self, run: str, entries: DataFrame, active: int) -> None:
        """Set ``IsActive`` of the given queue entries; call it once in a run."""
        changed = entries.where(F.col("IsActive") != active).withColumn("IsActive", F.lit(active))
        self.write(run, "queue_changes", changed.distinct())

    # ---- sharing the queue ---------------------------------------------------

    def claim_pending(self, run: str, most: int | None = None, lease: float = LEASE_SECONDS) -> DataFrame:
        """The pending loads that no other run has, now taken by ``run``: all, or the first ``most`` in queue order.

        They are the run's until it completes or is released, or until ``lease`` seconds have passed."""
        taken = [self._loads([])]

        def decide(records: list[dict]) -> dict | None:
            now, held = time.time(), _claims(records)
            freed = [r for r, claim in held.items() if claim["until"] <= now]
            others = self._loads([claim["loads"] for r, claim in held.items() if r not in freed])
            free = pending_loads(self._queue(_visible(records))).join(others, list(LOAD_KEYS), "left_anti")
            if most is not None:
                free = free.orderBy("FirstID").limit(most)
            loads = self.begin()
            self.write(loads, "claimed_loads", free)
            taken[0] = self._loads([loads])
            return None if taken[0].isEmpty() else {"kind": "claim", "run": run, "loads": loads, "until": now + lease, "freed": freed}

        self.journal.add(decide)
        return taken[0]

    def release(self, run: str) -> None:
        """Give back the loads of a run that will not complete."""
        self.journal.add(lambda records: {"kind": "release", "run": run} if run in _claims(records) else None)

    def _loads(self, claims: list[str]) -> DataFrame:
        return self._rows("claimed_loads", {c: {"number": 0, "tables": ["claimed_loads"]} for c in claims}).select(*LOAD_KEYS)

    # ---- folding -------------------------------------------------------------

    def fold(self) -> None:
        """Merge runs that were folded equally often wherever there are ``FOLD`` of them."""
        while some := self._foldable(_visible(self.journal.read())):
            run, latest = self.begin(), max(r["number"] for r in some.values())
            for name in {t for r in some.values() for t in r["tables"]}:
                self.write(run, name, self._merged(name, some))
            record = self._completion(run, 1 + max(r["level"] for r in some.values()))

            def decide(records: list[dict], some=some, record=record, latest=latest) -> dict | None:
                return {**record, "folds": list(some), "at": latest} if some.keys() <= _visible(records).keys() else None

            if self.journal.add(decide) is None:
                return

    @staticmethod
    def _foldable(runs: dict[str, dict]) -> dict[str, dict]:
        for level in {r["level"] for r in runs.values()}:
            some = {run: r for run, r in runs.items() if r["level"] == level}
            if len(some) >= FOLD:
                return some
        return {}

    def _merged(self, name: str, runs: dict[str, dict]) -> DataFrame:
        """The rows of one table that ``runs`` together leave, as if one run had written them."""
        if name == "summary_log":
            return self._summary_log(runs)
        if name == "load_states":
            return self._latest(name, LOAD_KEYS, runs)
        if name == "column_values":
            return self._column_values(runs)
        if name == "failure_detail":
            return self._failure_detail(runs)
        if name == "queue_changes":
            return self._changes(runs).withColumnRenamed("_changed", "IsActive")
        rows = self._rows(name, runs).drop("RunNumber")
        return rows.distinct() if name == "cleared_detail" else rows

    # ---- reading -------------------------------------------------------------

    def _rows(self, name: str, runs: dict[str, dict]) -> DataFrame:
        """The rows that ``runs`` wrote, with their ``RunNumber``; only these runs' folders are opened."""
        runs = {run: r for run, r in runs.items() if name in r["tables"]}
        whole = {run: r["number"] for run, r in runs.items() if "load" not in r}
        loads = [(r["part_of"], *r["load"], r["number"]) for r in runs.values() if "load" in r]
        found = []
        if whole:
            numbers = F.create_map(*chain.from_iterable((F.lit(run), F.lit(number).cast("long")) for run, number in whole.items()))
            found.append(self._written_by(name, whole).withColumn("RunNumber", numbers[F.col("RunID")]))
        if loads:
            numbers = self.spark.createDataFrame(loads, T.StructType([_RUN_ID, *_LOAD, _RUN_NUMBER]))
            found.append(self._written_by(name, {run for run, *_ in loads}).join(F.broadcast(numbers), ["RunID", *LOAD_KEYS]))
        columns = [*_TABLES[name].fieldNames(), "RunNumber"]
        if not found:
            return self.spark.createDataFrame([], T.StructType([*_TABLES[name].fields, _RUN_NUMBER]))
        return reduce(DataFrame.unionByName, (rows.select(*columns) for rows in found))

    def _written_by(self, name: str, runs: Iterable[str]) -> DataFrame:
        """All rows in the folders of ``runs``, with their ``RunID``."""
        paths = [join_path(self.path(name), f"RunID={run}") for run in runs]
        schema = T.StructType([*_TABLES[name].fields, _RUN_ID])
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)

    def _latest(self, name: str, key: tuple[str, ...], runs: dict[str, dict]) -> DataFrame:
        """Per key, the rows of the latest run that has it."""
        latest = F.max("RunNumber").over(Window.partitionBy(*key))
        rows = self._rows(name, runs).withColumn("_latest", latest).where(F.col("RunNumber") == F.col("_latest"))
        return rows.select(*_TABLES[name].fieldNames())

    def _column_values(self, runs: dict[str, dict]) -> DataFrame:
        return self._rows("column_values", runs).groupBy(*_VALUES.fieldNames()[:-1]).agg(F.sum("Lines").alias("Lines"))

    def _summary_log(self, runs: dict[str, dict]) -> DataFrame:
        return self._latest("summary_log", LOG_KEY, runs)

    def _failure_detail(self, runs: dict[str, dict]) -> DataFrame:
        cleared = self._rows("cleared_detail", runs).groupBy(*LOG_KEY).agg(F.max("RunNumber").alias("_cleared"))
        rows = self._rows("failure_detail", runs).join(cleared, list(LOG_KEY), "left")
        return rows.where(F.coalesce("_cleared", F.lit(-1)) <= F.col("RunNumber")).select(*schemas.FAILURE_DETAIL.fieldNames())

    def _changes(self, runs: dict[str, dict]) -> DataFrame:
        return self._rows("queue_changes", runs).groupBy(*ENTRY_KEY).agg(F.max_by("IsActive", "RunNumber").alias("_changed"))

    def _queue(self, runs: dict[str, dict]) -> DataFrame:
        rows = self._rows("batch_queue", runs).join(self._changes(runs), list(ENTRY_KEY), "left")
        return rows.select(*ENTRY_KEY, F.coalesce("_changed", "IsActive").alias("IsActive"))

    def summary_log(self) -> DataFrame:
        return self._summary_log(_visible(self.journal.read()))

    def failure_detail(self) -> DataFrame:
        return self._failure_detail(_visible(self.journal.read()))

    def run_log(self) -> DataFrame:
        return self._rows("run_log", _visible(self.journal.read())).select(*schemas.RUN_LOG.fieldNames())

    def column_values(self) -> DataFrame:
        return self._column_values(_visible(self.journal.read()))

    def load_states(self) -> DataFrame:
        return self._latest("load_states", LOAD_KEYS, _visible(self.journal.read()))

    def queue(self) -> DataFrame:
        return self._queue(_visible(self.journal.read()))


def _visible(records: list[dict]) -> dict[str, dict]:
    """The completed runs that no later one replaces. A merged run counts from the latest of its runs."""
    runs = {}
    for record in records:
        if record["kind"] == "complete":
            for folded in record.get("folds", []):
                del runs[folded]
            runs[record["run"]] = {**record, "number": record.get("at", record["number"])}
    return runs


def _claims(records: list[dict]) -> dict[str, dict]:
    """The claims of runs that neither completed nor gave their loads back."""
    held = {}
    for record in records:
        for run in (record["run"], *record.get("freed", [])):
            held.pop(run, None)
        if record["kind"] == "claim":
            held[record["run"]] = record
    return held


def _conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``rows`` to a log schema; absent columns become NULL."""
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )

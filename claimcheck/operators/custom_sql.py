"""Free-form SQL checks: the rows a user query returns are its errors.

A query is written for one load. There are two ways to run it for many:

* **All loads in one query.** Where Spark can tie the query to a list of loads, it carries the load
  keys through the query's grouping, windows and joins. A subquery over the lines, as in ``EXISTS``, is
  tied to the load of the lines around it. The cost follows the lines, not the loads.
* **Load by load.** Some queries can't be tied to such a list, for example those that outer-join the lines to
  another table's rows. The lines are then stored by load once, and the query runs for each load on that load's
  lines only: ``LOADS_PER_JOB`` loads in a job, ``JOBS`` jobs at a time. The cost grows with the
  number of loads, so this suits queue runs better than a whole history.

Both give the same counts. The query's tokens are replaced as plain text, so other braces,
such as a regular expression's quantifier, stay as written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators.rules import MODEL_TOKEN, SqlCheck
from claimcheck.session import fresh_folder, join_path
from claimcheck.sizing import tasks_for

LOADS_PER_JOB = 16
JOBS = 4
# Loads are stored in this many folders at most, however many there are.
STORED_PARTS = 1024


@contextmanager
def _views(tables: dict[str, DataFrame]) -> Iterator[dict[str, str]]:
    """Temporary views of ``tables`` under names of their own, by token; they are dropped at the end."""
    names = {token: f"claimcheck_{uuid.uuid4().hex[:12]}" for token in tables}
    try:
        for token, name in names.items():
            tables[token].createOrReplaceTempView(name)
        yield names
    finally:
        for name in names.values():
            next(iter(tables.values())).sparkSession.catalog.dropTempView(name)


def _query(rule: SqlCheck, views: dict[str, str], one_load: str) -> str:
    """The rule's query with its tokens replaced; ``one_load`` reads the lines of one load."""
    query = rule.sql.strip().rstrip(";").replace(MODEL_TOKEN, one_load)
    for token in rule.tables:
        query = query.replace("{{ " + token + " }}", views[token])
    return query


def sql_error_counts(lines: DataFrame, rules: Sequence[SqlCheck]) -> list[DataFrame]:
    """For each rule, per load: ``_sql_errors``, the number of rows its query returns for that load."""
    stored = cache(lambda: store_by_load(lines))
    counts = []
    for rule in rules:
        try:
            counts.append(count_all_loads(lines, rule))
        except AnalysisException:
            counts.append(count_load_by_load(stored(), rule))
    return counts


def count_all_loads(lines: DataFrame, rule: SqlCheck) -> DataFrame:
    """The counts from one query, as a lateral subquery of the list of loads.

    Raises ``AnalysisException`` where Spark can't run the rule's query so."""
    with _views({MODEL_TOKEN: lines, **rule.tables}) as views:
        view = views[MODEL_TOKEN]
        load = {k: f"_load_{k}" for k in LOAD_KEYS}
        named = ", ".join(f"{k} AS {name}" for k, name in load.items())
        # The load's names are columns of the lines too, so a subquery finds them in the query right around it.
        same = " AND ".join(f"{view}.{k} = {name}" for k, name in load.items())
        query = _query(rule, views, f"(SELECT *, {named} FROM {view} WHERE {same})")
        return lines.sparkSession.sql(
            f"SELECT {', '.join(f'_load.{name} AS {k}' for k, name in load.items())}, COUNT(*) AS _sql_errors\n"
            f"FROM (SELECT DISTINCT {named} FROM {view}) AS _load, LATERAL (\n{query}\n) AS _errors\n"
            f"GROUP BY {', '.join(f'_load.{name}' for name in load.values())}"
        )


def store_by_load(lines: DataFrame) -> DataFrame:
    """``lines`` written by load and read back, with the column ``_part`` that tells a load's folder."""
    part = F.pmod(F.xxhash64(*LOAD_KEYS), F.lit(STORED_PARTS)).cast("int").alias("_part")
    # Ranges over whole rows cut a very large load across tasks.
    stored = lines.select("*", part).repartitionByRange(tasks_for(lines), "_part", *LOAD_KEYS, F.xxhash64(*lines.columns))
    folder = fresh_folder(lines.sparkSession, "lines-by-load")
    stored.sortWithinPartitions("_part", *LOAD_KEYS).write.partitionBy("_part").parquet(folder)
    return lines.sparkSession.read.schema(stored.schema).parquet(folder)


def count_load_by_load(stored: DataFrame, rule: SqlCheck) -> DataFrame:
    """The counts from running the rule's query on each load alone, over lines from ``store_by_load``."""
    spark, folder = stored.sparkSession, fresh_folder(stored.sparkSession, "sql-error-counts")
    columns = ", ".join(f"`{c}`" for c in stored.columns if c != "_part")

    def literal(key: str | None) -> str:
        return f"CAST({'NULL' if key is None else f"X'{key.encode().hex()}'"} AS STRING)"

    with _views({MODEL_TOKEN: stored, **rule.tables}) as views:

        def count(job: int, loads: tuple) -> None:
            counts = []
            for *keys, part in loads:
                same = " AND ".join(f"{k} <=> {literal(v)}" for k, v in zip(LOAD_KEYS, keys, strict=True))
                one_load = f"(SELECT {columns} FROM {views[MODEL_TOKEN]} WHERE _part = {part} AND {same})"
                named = ", ".join(f"{literal(v)} AS {k}" for k, v in zip(LOAD_KEYS, keys, strict=True))
                counts.append(f"SELECT {named}, COUNT(*) AS _sql_errors FROM (\n{_query(rule, views, one_load)}\n) AS _errors")
            spark.sql("\nUNION ALL\n".join(counts)).coalesce(1).write.parquet(join_path(folder, f"job={job}"))

        loads = stored.select(*LOAD_KEYS, "_part").distinct().toLocalIterator()
        with ThreadPoolExecutor(JOBS) as pool:
            running = [pool.submit(count, job, some) for job, some in enumerate(batched(loads, LOADS_PER_JOB))]
        for job in running:
            job.result()
    if not running:
        return stored.select(*LOAD_KEYS, F.lit(0).cast("long").alias("_sql_errors")).limit(0)
    keys = ", ".join(f"{k} string" for k in LOAD_KEYS)
    return spark.read.schema(f"{keys}, _sql_errors long, job int").parquet(folder).drop("job")

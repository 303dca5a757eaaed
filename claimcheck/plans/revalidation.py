"""Checking again only the loads whose results may have changed.

Every load's lines are summed up in a fingerprint that does not depend on their order, and so are the
rules that apply to it: the code lists and its tenant's duplicate rules. The log store keeps
the fingerprints beside the results, written by the same run. A later run computes them anew in one
pass and evaluates only loads where they differ: lines were added, changed or removed, a code list
changed, or the tenant's rules did. A load that lost all its lines is logged with zero counts.
Summary rows of a rule that no longer exists stay, as after any run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.plans.queue_run import RunInputs, process_loads
from claimcheck.session import fresh_folder
from claimcheck.sinks.store import LogStore
from claimcheck.sizing import broadcast_if_small
from claimcheck.sources import schemas
from claimcheck.staging import stage

EARLIER_RUN_DAYS = 30
_HALF = (1 << 32) - 1


def row_hash(df: DataFrame) -> Column:
    """A hash of whole rows of ``df``. Nulls count: a value that moves to another column changes the hash."""
    nulls = F.concat(*(F.when(F.isnull(c), "1").otherwise("0") for c in df.columns))
    return F.xxhash64(nulls, *df.columns)


def _sums(value: Column) -> tuple[Column, Column]:
    """Two sums that do not depend on the order of rows; equal rows add up instead of cancelling out."""
    low, high = value.bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(value, 32)
    return F.coalesce(F.sum(low), F.lit(0)).alias("LinesLow"), F.coalesce(F.sum(high), F.lit(0)).alias("LinesHigh")


def table_hash(df: DataFrame) -> int:
    """A hash of a table's distinct rows in any order."""
    return df.distinct().agg(F.xxhash64(F.count("*"), *_sums(row_hash(df)))).first()[0]


def load_states(inputs: RunInputs) -> DataFrame:
    """Per load, its number of lines and the fingerprints of its lines and rules."""
    lines = inputs.claims
    states = lines.groupBy(*LOAD_KEYS).agg(F.count("*").alias("Lines"), *_sums(row_hash(lines)))
    codes = F.lit(table_hash(inputs.diagnosis_codes.select("DiagnosisCode_NoDec"))), F.lit(table_hash(inputs.service_codes.select("ServiceCode")))
    rules = inputs.tenant_rules.groupBy("HealthPlan").agg(F.xxhash64(F.count("*"), *_sums(row_hash(inputs.tenant_rules))).alias("_own"))
    return states.join(broadcast_if_small(rules), "HealthPlan", "left").withColumn("Rules", F.xxhash64(*codes, F.coalesce("_own", F.lit(0)))).drop("_own")


def revalidate(inputs: RunInputs, store: LogStore) -> DataFrame:
    """Evaluate the loads that changed since the store's last evaluation and replace their results.

    Returns these loads with ``Lines`` and ``LinesBefore``, 0 for a load that was or is not there.
    The first run on a store evaluates every load."""
    before = store.load_states().withColumnsRenamed({c: f"{c}Before" for c in ("Lines", "LinesLow", "LinesHigh", "Rules")})
    both = load_states(inputs).join(before, list(LOAD_KEYS), "full")
    same = [F.coalesce(c, F.lit(0)).eqNullSafe(F.coalesce(f"{c}Before", F.lit(0))) for c in ("Lines", "LinesLow", "LinesHigh")]
    # Rules don't matter to a load that has no lines left.
    same.append(F.col("Rules").eqNullSafe(F.col("RulesBefore")) | F.isnull("Lines"))
    unchanged = same[0] & same[1] & same[2] & same[3]
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("Lines", "LinesLow", "LinesHigh", "LinesBefore")}
    changed = stage(both.where(~unchanged).withColumns(counts), "changed-loads")
    if not changed.isEmpty():
        run = store.begin()
        store.write(run, "load_states", changed)
        process_loads(inputs, store, changed, log_run=False, deactivate=False, run=run)
    return changed.select(*LOAD_KEYS, "Lines", "LinesBefore")


def revalidate_changed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """New summary rows of the loads that got lines in the table's last 30 days, after an earlier run over all lines before.

    ``NewLines`` is the number of lines that each load got since."""
    inputs = RunInputs.from_folder(spark, folder)
    empty = [spark.createDataFrame([], s) for s in (schemas.SUMMARY_LOG, schemas.FAILURE_DETAIL, schemas.RUN_LOG, schemas.BATCH_QUEUE)]
    store = LogStore.create(spark, fresh_folder(spark, "logstore"), *empty)
    latest = inputs.claims.agg(F.max(F.unix_micros("LoadedAt"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(latest - EARLIER_RUN_DAYS * 86_400_000_000))
    revalidate(RunInputs(inputs.claims.where(F.col("LoadedAt") <= cutoff), inputs.diagnosis_codes, inputs.service_codes, inputs.tenant_rules), store)
    changed = revalidate(inputs, store).select(*LOAD_KEYS, (F.col("Lines") - F.col("LinesBefore")).alias("NewLines"))
    return store.summary_log().join(broadcast_if_small(changed), list(LOAD_KEYS)).select(*schemas.SUMMARY_LOG.fieldNames(), "NewLines")

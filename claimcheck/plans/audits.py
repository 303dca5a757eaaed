"""Audits of the claim table, the queue and the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from claimcheck import LOAD_KEYS
from claimcheck.functions.text import loose_text, utc_date
from claimcheck.plans import claims_suite as cs
from claimcheck.plans.reports import per_load_join
from claimcheck.sizing import broadcast_if_small, tasks_for
from claimcheck.sources.schemas import CLAIM_LINES
from claimcheck.sources.tables import DataSet

LATE_AFTER_SECONDS = 3600
KNOWN_STATUSES = (*cs.PAID_STATUSES, *cs.DENIED_STATUSES, *cs.REVERSED_STATUSES)
PLACEHOLDER_SERVICE_DATE = "1900-01-01"
PLACEHOLDER_PAID_DATE = "9999-12-31"


def _micros(ts) -> F.Column:
    return F.unix_micros(ts)


# ---- claim table ---------------------------------------------------------------


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: first and last arrival, lines, lines more than an hour after the first,
    and the whole seconds between first and last arrival."""
    lines = DataSet(spark, folder).claims
    first = lines.groupBy(*LOAD_KEYS).agg(F.min("LoadedAt").alias("FirstLoadedAt"))
    late = _micros(F.col("LoadedAt")) - _micros(F.col("FirstLoadedAt")) > LATE_AFTER_SECONDS * 1_000_000
    g = per_load_join(lines.select(*LOAD_KEYS, "LoadedAt"), first).groupBy(*LOAD_KEYS, "FirstLoadedAt").agg(
        F.max("LoadedAt").alias("LastLoadedAt"), F.count(F.lit(1)).alias("Lines"), F.count_if(late).alias("LateLines")
    )
    delay = F.floor((_micros(F.col("LastLoadedAt")) - _micros(F.col("FirstLoadedAt"))) / 1_000_000).cast("long")
    return g.select(*LOAD_KEYS, "FirstLoadedAt", "LastLoadedAt", "Lines", "LateLines", delay.alias("MaxDelaySeconds"))


def date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: lines paid before service, paid after the load arrived (UTC date of its
    first line), with placeholder dates, and without a service date."""
    lines = DataSet(spark, folder).claims
    first = lines.groupBy(*LOAD_KEYS).agg(utc_date(F.min("LoadedAt")).alias("_load_date"))
    j = per_load_join(lines.select(*LOAD_KEYS, "DOSFrom", "PaidDate"), first)
    return j.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("PaidDate") < F.col("DOSFrom")).alias("PaidBeforeService"),
        F.count_if(F.col("PaidDate") > F.col("_load_date")).alias("PaidAfterLoad"),
        F.count_if(
            (F.col("DOSFrom") == F.lit(PLACEHOLDER_SERVICE_DATE).cast("date"))
            | (F.col("PaidDate") == F.lit(PLACEHOLDER_PAID_DATE).cast("date"))
        ).alias("PlaceholderDates"),
        F.count_if(F.col("DOSFrom").isNull()).alias("MissingService"),
    )


def status_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw claim status value (NULL included) with its line count and whether it is
    one of the six known codes exactly, or only when case and trailing spaces are ignored."""
    lines = DataSet(spark, folder).claims
    g = lines.groupBy("ClaimStatus").agg(F.count(F.lit(1)).alias("Lines"))
    exact = F.coalesce(F.col("ClaimStatus").isin(list(KNOWN_STATUSES)), F.lit(False))
    loose = F.coalesce(loose_text(F.col("ClaimStatus")).isin([s.lower() for s in KNOWN_STATUSES]), F.lit(False))
    return g.select("ClaimStatus", "Lines", exact.alias("ExactMatch"), loose.alias("LooseMatch"))


def _grouped(lines: DataFrame, *keys: str) -> GroupedData:
    """``lines`` grouped by keys that few lines share: as nearly every line is a group, tasks get a fixed number of lines."""
    return lines.repartition(tasks_for(lines), *keys).groupBy(*keys)


def cross_load_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines of a tenant (same claim number and line text) found in two or more loads."""
    lines = DataSet(spark, folder).claims.select("HealthPlan", "ClaimNumber", "ClaimLine", "ProcessID", "LoadedAt")
    g = _grouped(lines, "HealthPlan", "ClaimNumber", "ClaimLine").agg(
        F.countDistinct("ProcessID").alias("Loads"),
        F.count(F.lit(1)).alias("Lines"),
        F.min("LoadedAt").alias("FirstLoadedAt"),
        F.max("LoadedAt").alias("LastLoadedAt"),
    )
    return g.where(F.col("Loads") >= 2)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored more than once with all columns identical, with their copy count."""
    g = _grouped(DataSet(spark, folder).claims, *CLAIM_LINES.fieldNames()).agg(F.count(F.lit(1)).alias("Copies"))
    return g.where(F.col("Copies") > 1).select(*LOAD_KEYS, "NCH_RecordID", "ClaimNumber", "ClaimLine", "Copies")


# ---- queue -----------------------------------------------------------------------


def _load_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("Lines"))


def queue_claims_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Queued loads without lines, and loads with lines that were never queued."""
    ds = DataSet(spark, folder)
    queued = ds.queue.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("QueueEntries"))
    present = _load_lines(ds.claims)
    j = queued.join(present, list(LOAD_KEYS), "full_outer")
    issue = F.when(F.col("Lines").isNull(), "queued_without_lines").when(F.col("QueueEntries").isNull(), "lines_never_queued")
    return j.withColumn("Issue", issue).where(F.col("Issue").isNotNull()).select(
        *LOAD_KEYS,
        "Issue",
        F.coalesce(F.col("QueueEntries"), F.lit(0)).cast("long").alias("QueueEntries"),
        F.coalesce(F.col("Lines"), F.lit(0)).cast("long").alias("Lines"),
    )


def queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: pending loads and entries, the oldest pending entry, and pending loads without lines."""
    ds = DataSet(spark, folder)
    active = ds.queue.where(F.col("IsActive") == 1)
    present = ds.claims.select(*LOAD_KEYS).distinct().withColumn("_has_lines", F.lit(True))
    pending = active.groupBy(*LOAD_KEYS).agg(F.count(F.lit(1)).alias("_entries"), F.min("ID").alias("_first"))
    pending = pending.join(present, list(LOAD_KEYS), "left")
    return pending.groupBy("HealthPlan").agg(
        F.count(F.lit(1)).alias("PendingLoads"),
        F.sum("_entries").cast("long").alias("PendingEntries"),
        F.min("_first").alias("OldestPendingID"),
        F.count_if(F.col("_has_lines").isNull()).alias("EmptyLoads"),
    )


def loads_needing_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Loads whose results are out of date: lines landed after their last run ended, or
    never run and not pending in the queue."""
    ds = DataSet(spark, folder)
    last = ds.run_log.groupBy(*LOAD_KEYS).agg(F.max("RunEndTime").alias("LastRunEnd"))
    pending = ds.queue.where(F.col("IsActive") == 1).select(*LOAD_KEYS).distinct().withColumn("_pending", F.lit(True))
    lines = ds.claims.select(*LOAD_KEYS, "LoadedAt")
    with_last = lines.join(broadcast_if_small(last), list(LOAD_KEYS), "left")
    g = with_last.groupBy(*LOAD_KEYS).agg(
        F.max("LastRunEnd").alias("LastRunEnd"), F.count_if(F.col("LoadedAt") > F.col("LastRunEnd")).alias("LateLines")
    )
    g = g.join(pending, list(LOAD_KEYS), "left")
    reason = F.when(F.col("LastRunEnd").isNotNull() & (F.col("LateLines") > 0), "late_lines").when(
        F.col("LastRunEnd").isNull() & F.col("_pending").isNull(), "never_run"
    )
    return g.withColumn("Reason", reason).where(F.col("Reason").isNotNull()).select(
        *LOAD_KEYS, "LastRunEnd", F.col("LateLines").cast("long").alias("LateLines"), "Reason"
    )


# ---- stored logs -----------------------------------------------------------------


def _fail_first(column: str) -> F.Column:
    return F.when(F.col(column) == "FAIL", 1).otherwise(0)


def latest_run_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each run load's most recent run (by start, then end, FAIL before SUCCESS) and its run count."""
    runs = DataSet(spark, folder).run_log
    latest = F.max_by(
        F.struct("RunStartTime", "RunEndTime", "ProfilingStatus", "ValidationStatus"),
        F.struct("RunStartTime", "RunEndTime", _fail_first("ValidationStatus"), _fail_first("ProfilingStatus")),
    )
    g = runs.groupBy(*LOAD_KEYS).agg(latest.alias("_l"), F.count(F.lit(1)).alias("Runs"))
    return g.select(*LOAD_KEYS, "_l.RunStartTime", "_l.RunEndTime", "_l.ProfilingStatus", "_l.ValidationStatus", "Runs")


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: runs, loads run, failures, clock anomalies, mean and longest duration."""
    runs = DataSet(spark, folder).run_log
    negative = F.col("RunEndTime") < F.col("RunStartTime")
    seconds = (F.unix_micros("RunEndTime") - F.unix_micros("RunStartTime")) / 1_000_000
    return runs.groupBy("HealthPlan").agg(
        F.count(F.lit(1)).alias("Runs"),
        F.countDistinct("ProcessID").alias("LoadsRun"),
        F.count_if(F.col("ValidationStatus") == "FAIL").alias("FailedValidations"),
        F.count_if(F.col("ProfilingStatus") == "FAIL").alias("FailedProfiles"),
        F.count_if(negative).alias("NegativeDurations"),
        F.avg(F.when(~negative, seconds)).cast("double").alias("AvgDurationSeconds"),
        F.max(F.when(~negative, seconds)).cast("long").alias("MaxDurationSeconds"),
    )


def failure_detail_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored failure detail per load and rule: rows, distinct claims and members."""
    detail = DataSet(spark, folder).failure_detail
    return detail.groupBy(*LOAD_KEYS, "ModelName", "TestName").agg(
        F.min("TestCategory").alias("TestCategory"),
        F.count(F.lit(1)).alias("DetailRows"),
        F.countDistinct("ClaimNumber").alias("Claims"),
        F.countDistinct("MemberID").alias("Members"),
    ).select(*LOAD_KEYS, "ModelName", "TestName", "TestCategory", "DetailRows", "Claims", "Members")


def failing_rules_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the rules whose stored result is FAIL (sorted, distinct) and their number."""
    log = DataSet(spark, folder).summary_log
    g = log.where(F.col("ResultStatus") == "FAIL").groupBy(*LOAD_KEYS).agg(
        F.array_sort(F.collect_set("TestName")).alias("FailingTests")
    )
    return g.select(*LOAD_KEYS, F.size("FailingTests").cast("long").alias("FailCount"), "FailingTests")


def stale_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows no current rule or profile column would write (for example renamed rules)."""
    ds = DataSet(spark, folder)
    log = ds.summary_log
    fixed = [*cs.SHIPPED_RULE_NAMES, *[f"{cs.PROFILE_TEST_NAME}_{c}" for c in cs.PROFILED_COLUMNS]]
    tenant_names = ds.tenant_rules.select(
        "HealthPlan", F.concat(F.col("TestName"), F.lit("_"), F.col("HealthPlan")).alias("TestName")
    ).distinct().withColumn("_current", F.lit(True))
    j = log.join(broadcast_if_small(tenant_names), ["HealthPlan", "TestName"], "left")
    return j.where(~F.col("TestName").isin(fixed) & F.col("_current").isNull()).select(
        *LOAD_KEYS, "ModelName", "TestCategory", "TestName"
    )


def orphan_failure_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-detail groups whose summary row is missing or no longer says FAIL."""
    ds = DataSet(spark, folder)
    key = [*LOAD_KEYS, "ModelName", "TestName"]
    groups = ds.failure_detail.groupBy(*key).agg(F.count(F.lit(1)).alias("DetailRows"))
    status = ds.summary_log.groupBy(*key).agg(F.max("ResultStatus").alias("SummaryStatus"))
    j = groups.join(status, key, "left")
    return j.where(F.col("SummaryStatus").isNull() | (F.col("SummaryStatus") != "FAIL")).select(
        *key, "DetailRows", "SummaryStatus"
    )


def tenant_rule_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the tenant duplicate-rule table: tenants without lines, unknown or
    empty key columns, and repeated names within a tenant."""
    ds = DataSet(spark, folder)
    rules = ds.tenant_rules
    tenants = ds.claims.select("HealthPlan").distinct().withColumn("_known", F.lit(True))
    known_columns = F.array(*[F.lit(c) for c in CLAIM_LINES.fieldNames()])
    no_tenant = rules.join(tenants, "HealthPlan", "left").where(F.col("_known").isNull()).select(
        "RuleID", F.lit("no_matching_tenant").alias("Issue"), F.lit(None).cast("string").alias("Detail")
    )
    unknown = rules.select("RuleID", F.explode("KeyColumns").alias("Detail")).where(
        ~F.array_contains(known_columns, F.col("Detail")) | F.col("Detail").isNull()
    ).select("RuleID", F.lit("unknown_column").alias("Issue"), "Detail")
    empty = rules.where(F.size("KeyColumns") == 0).select(
        "RuleID", F.lit("empty_key").alias("Issue"), F.lit(None).cast("string").alias("Detail")
    )
    by_name = Window.partitionBy("HealthPlan", "TestName")
    repeated = rules.withColumn("_n", F.count(F.lit(1)).over(by_name)).where(F.col("_n") > 1).select(
        "RuleID", F.lit("duplicate_test_name").alias("Issue"), F.lit(None).cast("string").alias("Detail")
    )
    return no_tenant.unionByName(unknown).unionByName(empty).unionByName(repeated).distinct()

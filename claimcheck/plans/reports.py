"""Reports over the suite's results and the claim lines.

Verdict-based reports start from the suite's verdict rows (one per load and rule) and
aggregate them further; they never go back to individual lines. Line-based reports
use the row-rule flags computed in the same single pass as the suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import parse_amount
from claimcheck.functions.text import utc_date
from claimcheck.functions.verdicts import gate_failed, rounded_percentage, result_status
from claimcheck.operators import suite as suite_ops
from claimcheck.operators.row_rules import any_flag, broken_rule_names, flag_column, flag_lines
from claimcheck.plans import claims_suite as cs
from claimcheck.plans.validation import shipped_suite, validate_loads
from claimcheck.session import fresh_folder
from claimcheck.sizing import broadcast_if_small
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

# Broadcast bound for per-load tables joined back to the lines.
BROADCAST_MAX_LOADS = 1_000_000

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def per_load_join(lines: DataFrame, per_load: DataFrame) -> DataFrame:
    """Join a one-row-per-load table back to the lines: by broadcast when its counted
    size allows, else a shuffle join that AQE's skew handling splits for very large loads.
    The table is staged, so that counting it does not work it out twice."""
    return lines.join(broadcast_if_small(stage(per_load, "per-load"), BROADCAST_MAX_LOADS), list(LOAD_KEYS), "inner")


def flagged_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, tuple]:
    """The claim lines with one flag column per shipped row rule, and those rules."""
    ds = DataSet(spark, folder)
    rules = shipped_suite(ds, with_tenant_rules=False).row_rules
    return flag_lines(ds.claims, rules), rules


# ---- verdict-based reports -------------------------------------------------------


def load_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load: rules evaluated, rules failed, gate failures and the worst rule."""
    v = validate_loads(spark, folder)
    rate = F.col("ErrorCount").cast("double") / F.when(F.col("TotalCount") > 0, F.col("TotalCount").cast("double"))
    ranked = v.withColumn("_rate", F.coalesce(rate, F.lit(0.0)))
    order = Window.partitionBy(*LOAD_KEYS).orderBy(F.col("_rate").desc(), F.col("TestName").asc())
    top = ranked.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").select(
        *LOAD_KEYS, F.col("TestName").alias("WorstTestName"), F.col("ErrorPercentage").alias("WorstErrorPercentage")
    )
    counts = v.groupBy(*LOAD_KEYS).agg(
        F.max("TotalCount").alias("TotalCount"),
        F.count(F.lit(1)).alias("RulesEvaluated"),
        F.count_if(F.col("ResultStatus") == "FAIL").alias("RulesFailed"),
        F.count_if(F.col("GateFailed")).alias("GateFailures"),
    )
    return counts.join(top, list(LOAD_KEYS)).select(
        *LOAD_KEYS, "TotalCount", "RulesEvaluated", "RulesFailed", "GateFailures", "WorstTestName", "WorstErrorPercentage"
    )


def tenant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and rule across its loads: loads, failed loads, summed counts, pooled rate."""
    v = validate_loads(spark, folder)
    g = v.groupBy("HealthPlan", "TestName").agg(
        F.count(F.lit(1)).alias("Loads"),
        F.count_if(F.col("ResultStatus") == "FAIL").alias("FailedLoads"),
        F.sum("TotalCount").cast("long").alias("TotalCount"),
        F.sum("ErrorCount").cast("long").alias("ErrorCount"),
    )
    return g.withColumn("PooledErrorPercentage", rounded_percentage(F.col("ErrorCount"), F.col("TotalCount")))


def load_months(lines: DataFrame) -> DataFrame:
    """Each load's arrival month: first day of the UTC month of its earliest line."""
    return lines.groupBy(*LOAD_KEYS).agg(F.min("LoadedAt").alias("_first")).select(
        *LOAD_KEYS, F.trunc(utc_date(F.col("_first")), "month").alias("LoadMonth")
    )


def tenant_monthly_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, arrival month and rule: loads, summed counts and the pooled percentage."""
    v = validate_loads(spark, folder)
    months = load_months(DataSet(spark, folder).claims)
    g = (
        v.join(months, list(LOAD_KEYS))
        .groupBy("HealthPlan", "LoadMonth", "TestName")
        .agg(
            F.count(F.lit(1)).alias("Loads"),
            F.sum("TotalCount").cast("long").alias("TotalCount"),
            F.sum("ErrorCount").cast("long").alias("ErrorCount"),
        )
    )
    return g.withColumn("ErrorPercentage", rounded_percentage(F.col("ErrorCount"), F.col("TotalCount")))


def load_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per load with the logged status of each of the ten shipped rules."""
    ds = DataSet(spark, folder)
    v = suite_ops.evaluate(ds.claims, shipped_suite(ds, with_tenant_rules=False))
    cols = [F.max(F.when(F.col("TestName") == n, F.col("ResultStatus"))).alias(f"R{i + 1}") for i, n in enumerate(cs.SHIPPED_RULE_NAMES)]
    wide = v.groupBy(*LOAD_KEYS).agg(*cols, F.count_if(F.col("ResultStatus") == "FAIL").alias("FailedRules"))
    return wide.select(*LOAD_KEYS, *[f"R{i + 1}" for i in range(len(cs.SHIPPED_RULE_NAMES))], "FailedRules")


def error_rate_anomalies(spark: SparkSession, folder: str, min_loads: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Loads whose error rate for a rule is more than ``sigmas`` population standard
    deviations from the tenant's mean rate for that rule (tenants with ``min_loads`` or more)."""
    v = validate_loads(spark, folder).where(F.col("TotalCount") > 0)
    v = v.withColumn("ErrorRate", F.col("ErrorCount").cast("double") / F.col("TotalCount").cast("double"))
    stats = v.groupBy("HealthPlan", "TestName").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("ErrorRate").alias("MeanRate"), F.stddev_pop("ErrorRate").alias("StdRate")
    )
    return (
        v.join(stats.where(F.col("_n") >= min_loads), ["HealthPlan", "TestName"])
        .where((F.col("StdRate") > 0) & (F.abs(F.col("ErrorRate") - F.col("MeanRate")) > sigmas * F.col("StdRate")))
        .select(*LOAD_KEYS, "TestName", "ErrorRate", "MeanRate", "StdRate")
    )


def rule_threshold_sensitivity(spark: SparkSession, folder: str, max_threshold: int = 10) -> DataFrame:
    """For each shipped rule and whole threshold 0..max: loads that would fail the logged
    verdict and loads that would fail the exact gate."""
    ds = DataSet(spark, folder)
    v = suite_ops.evaluate(ds.claims, shipped_suite(ds, with_tenant_rules=False))
    grid = v.select(
        "TestName", "TotalCount", "ErrorCount", "ErrorPercentage", F.explode(F.sequence(F.lit(0), F.lit(max_threshold))).alias("Threshold")
    )
    threshold = F.col("Threshold").cast("decimal(9,4)")
    return grid.groupBy("TestName", "Threshold").agg(
        F.count_if(result_status(F.col("ErrorPercentage"), threshold) == "FAIL").alias("FailingLoads"),
        F.count_if(gate_failed(F.col("ErrorCount"), F.col("TotalCount"), threshold)).alias("GateFailingLoads"),
    ).select("TestName", F.col("Threshold").cast("int").alias("Threshold"), "FailingLoads", "GateFailingLoads")


def verdict_changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh suite results that are new, or differ in status or counts from the stored summary log."""
    ds = DataSet(spark, folder)
    fresh = validate_loads(spark, folder)
    old = (
        ds.summary_log.where(F.col("ModelName") == cs.MODEL_NAME)
        .select(*LOAD_KEYS, "TestName", "ResultStatus", "ErrorCount", "TotalCount")
        .distinct()
        .select(
            *LOAD_KEYS,
            "TestName",
            F.col("ResultStatus").alias("OldStatus"),
            F.col("ErrorCount").alias("OldErrorCount"),
            F.col("TotalCount").alias("OldTotalCount"),
            F.lit(True).alias("_found"),
        )
    )
    j = fresh.join(old, [*LOAD_KEYS, "TestName"], "left")
    change = (
        F.when(F.col("_found").isNull(), "new")
        .when(~F.col("OldStatus").eqNullSafe(F.col("ResultStatus")), "status")
        .when(
            ~F.col("OldErrorCount").eqNullSafe(F.col("ErrorCount")) | ~F.col("OldTotalCount").eqNullSafe(F.col("TotalCount")),
            "count",
        )
    )
    return j.withColumn("Change", change).where(F.col("Change").isNotNull()).select(
        *LOAD_KEYS,
        "TestName",
        "Change",
        "OldStatus",
        F.col("ResultStatus").alias("NewStatus"),
        "OldErrorCount",
        F.col("ErrorCount").alias("NewErrorCount"),
        "OldTotalCount",
        F.col("TotalCount").alias("NewTotalCount"),
    )


# ---- line-based reports ----------------------------------------------------------


def quarantine_violating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking any row rule, tagged with the rules they break, written to a
    quarantine table in a fresh folder of the state root and read back."""
    lines, rules = flagged_lines(spark, folder)
    bad = lines.where(any_flag(rules)).select(
        "NCH_RecordID", *LOAD_KEYS, "ClaimNumber", "ClaimLine", broken_rule_names(rules).alias("BrokenRules")
    )
    path = fresh_folder(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def _violations(rules) -> F.Column:
    return sum((F.col(flag_column(i)).cast("int") for i in range(len(rules))), F.lit(0))


def claim_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and claim: lines, violating lines and violations, for claims with any violation."""
    lines, rules = flagged_lines(spark, folder)
    g = lines.groupBy(*LOAD_KEYS, "ClaimNumber").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(any_flag(rules)).alias("ViolatingLines"),
        F.sum(_violations(rules)).cast("long").alias("Violations"),
    )
    return g.where(F.col("Violations") > 0)


def top_members_by_violations(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` members with most violating lines across all tenants and loads."""
    lines, rules = flagged_lines(spark, folder)
    g = (
        lines.where(F.col("MemberID").isNotNull())
        .groupBy("MemberID")
        .agg(F.count_if(any_flag(rules)).alias("ViolatingLines"), F.count(F.lit(1)).alias("Lines"))
        .where(F.col("ViolatingLines") > 0)
    )
    ranked = g.orderBy(F.col("ViolatingLines").desc(), F.col("MemberID").asc()).limit(top)
    order = Window.orderBy(F.col("ViolatingLines").desc(), F.col("MemberID").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("Rank"), "MemberID", "ViolatingLines", "Lines")


def unknown_service_codes_top(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Per tenant, the most frequent service codes that fail the service-code lookup."""
    ds = DataSet(spark, folder)
    rule = cs.lookup_rules(ds.diagnosis_codes, ds.service_codes)[1]
    lines = flag_lines(ds.claims.select("HealthPlan", "ServiceCode"), [rule])
    counts = (
        lines.where(F.col(flag_column(0)))
        .groupBy("HealthPlan", cs.service_code_key().alias("Code"))
        .agg(F.count(F.lit(1)).alias("Lines"))
    )
    order = Window.partitionBy("HealthPlan").orderBy(F.col("Lines").desc(), F.col("Code").asc())
    return (
        counts.withColumn("Rank", F.row_number().over(order).cast("int"))
        .where(F.col("Rank") <= top)
        .select("HealthPlan", "Rank", "Code", "Lines")
    )


def unknown_diagnosis_codes_top(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The most frequent primary diagnosis codes (dots removed) missing from the valid list."""
    ds = DataSet(spark, folder)
    codes = ds.diagnosis_codes.select(F.col("DiagnosisCode_NoDec").alias("Code")).where("Code IS NOT NULL").distinct()
    lines = ds.claims.select("HealthPlan", cs.diagnosis_key("PrimaryDiagCode").alias("Code")).where(F.col("Code").isNotNull())
    unknown = lines.join(broadcast_if_small(codes), "Code", "left_anti")
    g = unknown.groupBy("Code").agg(F.count(F.lit(1)).alias("Lines"), F.countDistinct("HealthPlan").alias("Tenants"))
    ranked = g.orderBy(F.col("Lines").desc(), F.col("Code").asc()).limit(top)
    order = Window.orderBy(F.col("Lines").desc(), F.col("Code").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("Rank"), "Code", "Lines", "Tenants")


def sampled_error_rates(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each load's error percentage per row rule estimated from a Bernoulli sample of its lines."""
    ds = DataSet(spark, folder)
    rules = shipped_suite(ds, with_tenant_rules=False).row_rules
    sample = ds.claims.where(F.rand(seed) < F.lit(fraction))
    flagged = flag_lines(sample, rules)
    counts = flagged.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("SampledLines"),
        *[F.count_if(F.col(flag_column(i))).alias(f"_e{i}") for i in range(len(rules))],
    )
    loads = ds.claims.select(*LOAD_KEYS).distinct()
    base = loads.join(counts, list(LOAD_KEYS), "left").withColumn(
        "SampledLines", F.coalesce(F.col("SampledLines"), F.lit(0)).cast("long")
    )
    per_rule = F.array(
        *[F.struct(F.lit(r.test_name).alias("TestName"), F.coalesce(F.col(f"_e{i}"), F.lit(0)).alias("_err")) for i, r in enumerate(rules)]
    )
    return base.select(*LOAD_KEYS, "SampledLines", F.inline(per_rule)).select(
        *LOAD_KEYS,
        "TestName",
        "SampledLines",
        F.when(F.col("SampledLines") > 0, F.col("_err").cast("double") * 100.0 / F.col("SampledLines").cast("double")).alias(
            "EstimatedErrorPercentage"
        ),
    )


def approx_paid_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per tenant: approximate median, 90th and 99th percentiles of the paid amount
    (relative rank error ``1 / accuracy``), from mergeable per-partition sketches."""
    lines = DataSet(spark, folder).claims
    paid = parse_amount("ServicePaidAmount")
    g = (
        lines.select("HealthPlan", paid.alias("_paid"))
        .where(F.col("_paid").isNotNull())
        .groupBy("HealthPlan")
        .agg(
            F.count(F.lit(1)).alias("Values"),
            F.percentile_approx("_paid", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return g.select(
        "HealthPlan",
        "Values",
        *[F.col("_q")[i].cast("decimal(19,4)").alias(n) for i, n in enumerate(("P50", "P90", "P99"))],
    )

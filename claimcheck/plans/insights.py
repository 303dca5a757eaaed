"""Learned signals that complement the fixed rules.

* ``predict_load_failure`` forecasts, for loads still in the queue, which checks they will fail, from
  past results and a look at a sample of each load's claims.
* ``flag_unusual_lines`` finds claim lines whose amounts or codes don't fit their tenant's history, to
  surface errors that no fixed rule covers.

Both are grouped aggregates and joins; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import parse_amount
from claimcheck.operators import suite as suite_ops
from claimcheck.operators.suite import Suite
from claimcheck.plans import claims_suite as cs
from claimcheck.sizing import broadcast_if_small
from claimcheck.sources.queue import pending_loads
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

# Share of a load's claims that a forecast looks at: it has to be cheaper than the checks themselves.
FORECAST_FRACTION = 0.1
PREDICTED_FAIL_AT = 0.5
# Past loads are told apart by error rates in steps of half a percent.
RATE_STEPS = 200

# How far, in standard deviations, an amount or a ratio of amounts may lie from the usual one.
UNUSUAL_Z = 4.5
MIN_HISTORY = 30
# Two codes are unusual together when chance alone would give at least so many lines with both ...
EXPECTED_TOGETHER = 12
# ... and at most this share of them is there.
RARE_SHARE = 0.1


def past_error_rates(summary_log: DataFrame) -> DataFrame:
    """For each check and step of the error rate: past ``Loads``, their mean ``Rate`` and the ``FailShare`` that failed."""
    rate = F.col("ErrorCount") / F.col("TotalCount")
    return (
        summary_log.where((F.col("ModelName") == cs.MODEL_NAME) & F.col("ResultStatus").isin("PASS", "FAIL") & (F.col("TotalCount") > 0))
        .select("TestName", F.least(rate, F.lit(1.0)).alias("_rate"), (F.col("ResultStatus") == "FAIL").cast("double").alias("_failed"))
        .groupBy("TestName", F.ceil(F.col("_rate") * RATE_STEPS).alias("_step"))
        .agg(F.count(F.lit(1)).alias("Loads"), F.avg("_rate").alias("Rate"), F.avg("_failed").alias("FailShare"))
    )


def forecast(lines: DataFrame, loads: DataFrame, suite: Suite, summary_log: DataFrame, fraction: float = FORECAST_FRACTION) -> DataFrame:
    """The probability that each of ``loads`` fails each check, from a sample of its claims in ``lines``.

    Whole claims are sampled, so checks across the lines of a claim work too. Past loads say how common each
    error rate is; each rate then counts by how well it explains the errors in the sample. A load without
    lines gets the check's past share of failures. A check without past results is judged by the sample alone.
    """
    loads = stage(loads.select(*LOAD_KEYS).distinct(), "loads-to-forecast")
    chosen = F.pmod(F.xxhash64(*LOAD_KEYS, "ClaimNumber"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    sample = stage(lines.where(chosen).join(broadcast_if_small(loads), list(LOAD_KEYS), "left_semi"), "sampled-claims")
    seen = suite_ops.evaluate(sample, suite).select(*LOAD_KEYS, "TestName", "TotalCount", "ErrorCount", "ResultStatus")
    always = [r.test_name for r in (*suite.row_rules, *suite.gap_rules)]
    wanted = loads.withColumn("TestName", F.explode(F.array(*map(F.lit, always)))).unionByName(seen.select(*LOAD_KEYS, "TestName")).distinct()
    checks = wanted.join(seen, [*LOAD_KEYS, "TestName"], "left").fillna(0, ["TotalCount", "ErrorCount"])

    errors, others = F.col("ErrorCount"), F.greatest(F.col("TotalCount") - F.col("ErrorCount"), F.lit(0))
    rate = F.greatest(F.least(F.col("Rate"), F.lit(0.9999)), F.lit(0.0001))
    each = Window.partitionBy(*LOAD_KEYS, "TestName")
    fit = errors * F.log(rate) + others * F.log(1 - rate)
    weighed = (
        checks.join(F.broadcast(past_error_rates(summary_log)), "TestName", "left")
        .withColumn("_fit", fit)
        .withColumn("_weight", F.col("Loads") * F.exp(F.col("_fit") - F.max("_fit").over(each)))
    )
    by_sample = F.when(F.max("ResultStatus") == "FAIL", 1.0).otherwise(0.0)
    return (
        weighed.groupBy(*LOAD_KEYS, "TestName")
        .agg(
            F.max("TotalCount").alias("SampledLines"),
            F.max("ErrorCount").alias("SampledErrors"),
            F.coalesce(F.sum("Loads"), F.lit(0)).alias("PastLoads"),
            F.coalesce(F.sum(F.col("_weight") * F.col("FailShare")) / F.sum("_weight"), by_sample).alias("FailureProbability"),
        )
        .withColumn("PredictedFail", F.col("FailureProbability") >= PREDICTED_FAIL_AT)
    )


def predict_load_failure(spark: SparkSession, folder: str) -> DataFrame:
    """For each load in the queue and each check: how likely the load is to fail it.

    Nearly every load fails some check, so a forecast for the load as a whole would say little."""
    ds = DataSet(spark, folder)
    suite = cs.claims_suite(ds.diagnosis_codes, ds.service_codes, ds.tenant_rules, lenient=True)
    return forecast(ds.claims, pending_loads(ds.queue), suite, ds.summary_log)


def _moments(value: Column, name: str) -> list[Column]:
    return [F.count(value).alias(f"{name}N"), F.avg(value).alias(f"{name}Mean"), F.stddev_pop(value).alias(f"{name}Std")]


def _z(value: str, min_history: int) -> Column:
    usable = (F.col(f"{value}N") >= min_history) & (F.col(f"{value}Std") > 0)
    return F.when(usable, (F.col(value) - F.col(f"{value}Mean")) / F.col(f"{value}Std"))


def codes_rarely_together(lines: DataFrame) -> DataFrame:
    """Pairs of ``ServiceKey`` and ``DiagnosisKey`` that a tenant uses together far less often than chance would."""
    pairs = lines.dropna(subset=["ServiceKey", "DiagnosisKey"]).groupBy("HealthPlan", "ServiceKey", "DiagnosisKey")
    pairs = stage(pairs.agg(F.count(F.lit(1)).alias("LinesWithBoth")), "code-pairs")
    total = lambda *keys, name: pairs.groupBy("HealthPlan", *keys).agg(F.sum("LinesWithBoth").alias(name))
    # Only codes on enough lines can be expected together often enough.
    often = lambda key, name: total(key, name=name).where(F.col(name) >= EXPECTED_TOGETHER)
    expected = F.col("_service") * F.col("_diagnosis") / F.col("_all")
    return (
        pairs.join(often("ServiceKey", "_service"), ["HealthPlan", "ServiceKey"])
        .join(often("DiagnosisKey", "_diagnosis"), ["HealthPlan", "DiagnosisKey"])
        .join(total(name="_all"), "HealthPlan")
        .withColumn("ExpectedWithBoth", expected)
        .where((expected >= EXPECTED_TOGETHER) & (F.col("LinesWithBoth") <= RARE_SHARE * expected))
        .select("HealthPlan", "ServiceKey", "DiagnosisKey", "LinesWithBoth", "ExpectedWithBoth")
    )


def unusual_lines(claims: DataFrame, z: float = UNUSUAL_Z, min_history: int = MIN_HISTORY) -> DataFrame:
    """Lines of ``claims`` that don't fit their tenant's history, with the first ``Reason`` that applies.

    * ``paid_share``: the paid amount is far from its usual share of the allowed amount;
    * ``allowed_share``: likewise, the allowed of the submitted amount;
    * ``paid_amount``: it is far from the usual one for the service;
    * ``codes``: service and diagnosis are both common, but hardly ever found together.

    Amounts are compared by their logarithms, without signs; a missing, unreadable or zero amount is not judged.
    """
    log = lambda c: F.when(c != 0, F.log(F.abs(c)))
    paid, allowed, submitted = (F.col(c) for c in ("PaidAmount", "AllowedAmount", "SubmittedAmount"))
    base = (
        claims.withColumns(
            {
                "ServiceKey": cs.service_code_key(),
                "DiagnosisKey": cs.diagnosis_key("PrimaryDiagCode"),
                "PaidAmount": parse_amount("ServicePaidAmount", strict=False).cast("double"),
                "AllowedAmount": parse_amount("AllowedAmount", strict=False).cast("double"),
                "SubmittedAmount": parse_amount("SubmittedAmount", strict=False).cast("double"),
            }
        )
        .withColumns({"_paid": log(paid), "_paid_share": log(paid) - log(allowed), "_allowed_share": log(allowed) - log(submitted)})
        .select("NCH_RecordID", *LOAD_KEYS, "ClaimNumber", "ClaimLine", "ServiceKey", "DiagnosisKey", "PaidAmount", "AllowedAmount", "SubmittedAmount", "_paid", "_paid_share", "_allowed_share")
    )
    by_service = stage(base.groupBy("HealthPlan", "ServiceKey").agg(*_moments(F.col("_paid"), "_paid")), "usual-amounts")
    by_tenant = stage(
        base.groupBy("HealthPlan").agg(*_moments(F.col("_paid_share"), "_paid_share"), *_moments(F.col("_allowed_share"), "_allowed_share")), "usual-shares"
    )
    rare = stage(codes_rarely_together(base), "rare-pairs")
    far = lambda c: F.abs(F.col(c)) > z
    reason = (
        F.when(far("PaidShareZ"), "paid_share")
        .when(far("AllowedShareZ"), "allowed_share")
        .when(far("PaidZ"), "paid_amount")
        .when(F.col("LinesWithBoth").isNotNull(), "codes")
    )
    return (
        base.join(broadcast_if_small(by_tenant), "HealthPlan", "left")
        .join(broadcast_if_small(by_service), ["HealthPlan", "ServiceKey"], "left")
        .join(broadcast_if_small(rare), ["HealthPlan", "ServiceKey", "DiagnosisKey"], "left")
        .withColumns({"PaidShareZ": _z("_paid_share", min_history), "AllowedShareZ": _z("_allowed_share", min_history), "PaidZ": _z("_paid", min_history)})
        .withColumn("Reason", reason)
        .where(F.col("Reason").isNotNull())
        .select(
            "NCH_RecordID", *LOAD_KEYS, "ClaimNumber", "ClaimLine", "ServiceKey", "DiagnosisKey", "PaidAmount", "AllowedAmount", "SubmittedAmount",
            "PaidShareZ", "AllowedShareZ", "PaidZ", "LinesWithBoth", "ExpectedWithBoth", "Reason",
        )
    )


def flag_unusual_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual lines among all claim lines."""
    return unusual_lines(DataSet(spark, folder).claims)

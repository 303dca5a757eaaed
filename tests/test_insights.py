"""Forecasts beat fixed guesses on loads they have not seen; planted errors are found among few flagged lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators import suite as suite_ops
from claimcheck.plans import claims_suite as cs
from claimcheck.plans import insights
from claimcheck.sources.queue import pending_loads
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return DataSet(spark, f"{data_dir}/sf0.1")


def test_forecast_beats_fixed_guesses_on_held_out_loads(tables):
    suite = cs.claims_suite(tables.diagnosis_codes, tables.service_codes, lenient=True)
    results = stage(suite_ops.evaluate(tables.claims, suite).withColumn("ModelName", F.lit(cs.MODEL_NAME)), "results")
    held_out = F.crc32(F.concat(*LOAD_KEYS)) % 2 == 0
    found = insights.forecast(tables.claims, results.where(held_out), suite, results.where(~held_out))
    truth = results.where(held_out).select(*LOAD_KEYS, "TestName", (F.col("ResultStatus") == "FAIL").alias("failed"))
    rows = found.join(truth, [*LOAD_KEYS, "TestName"]).select("TestName", "PredictedFail", "failed").collect()
    right = sum(r.PredictedFail == r.failed for r in rows) / len(rows)
    fails = sum(r.failed for r in rows) / len(rows)
    usual = {}
    for r in rows:
        usual.setdefault(r.TestName, []).append(r.failed)
    # Even the better of "fails" and "passes" for each check, chosen with hindsight, is right less often.
    best_fixed = sum(max(sum(v), len(v) - sum(v)) for v in usual.values()) / len(rows)
    assert len(rows) == truth.count() and right > max(fails, 1 - fails, best_fixed), (right, fails, best_fixed)


def test_every_pending_load_has_a_forecast(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = insights.predict_load_failure(spark, folder).collect()
    pending = {tuple(r) for r in pending_loads(DataSet(spark, folder).queue).select(*LOAD_KEYS).collect()}
    assert {(r.HealthPlan, r.ProcessID) for r in rows} == pending
    assert len({(r.HealthPlan, r.ProcessID, r.TestName) for r in rows}) == len(rows)
    assert all(0 <= r.FailureProbability <= 1 for r in rows)


def test_planted_errors_are_found_among_few_flagged_lines(tables):
    # Made-up errors: in some lines with all three amounts, the decimal point of one amount slips by two places.
    amount = lambda c: F.regexp_replace(c, "[$, ]", "").try_cast("double")
    whole = (amount("ServicePaidAmount") > 1) & (amount("AllowedAmount") > 1) & (amount("SubmittedAmount") > 1)
    planted = F.coalesce(whole, F.lit(False)) & (F.xxhash64("NCH_RecordID") % 1000 == 0)
    slipped = F.when(planted, (amount("ServicePaidAmount") * 100).cast("decimal(19,2)").cast("string")).otherwise(F.col("ServicePaidAmount"))
    wrong = {r[0] for r in tables.claims.where(planted).select("NCH_RecordID").collect()}
    found = {r[0] for r in insights.unusual_lines(tables.claims.withColumn("ServicePaidAmount", slipped)).select("NCH_RecordID").collect()}
    assert len(wrong) > 30 and len(wrong & found) >= 0.9 * len(wrong)
    assert len(found) < 0.01 * tables.claims.count()


def test_common_codes_hardly_ever_together(spark):
    pair = lambda s, d, n: [("A", s, d)] * n
    lines = spark.createDataFrame(pair("s1", "d1", 100) + pair("s2", "d2", 100) + pair("s1", "d2", 1) + pair(None, "d1", 5) + pair("s3", "d1", 1), "HealthPlan string, ServiceKey string, DiagnosisKey string")
    assert [tuple(r)[:4] for r in insights.codes_rarely_together(lines).collect()] == [("A", "s1", "d2", 1)]


def test_no_lines_at_all(spark, claims):
    assert insights.unusual_lines(claims.limit(0)).count() == 0

"""Approximate and sampled results stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimcheck.functions.amounts import parse_amount
from claimcheck.plans import profiling, reports, validation
from claimcheck.plans import claims_suite as cs
from claimcheck.sources.tables import DataSet


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    approx = {(r.HealthPlan, r.ProcessID, r.ColumnName): r for r in profiling.approx_distinct_profile(spark, folder).collect()}
    exact = profiling.profile_loads(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[(r.HealthPlan, r.ProcessID, r.TestName.split("_", 1)[1])]
        assert a.TotalCount == r.TotalCount and a.NullCount == r.NullCount
        if r.DistinctCount == 0:
            assert a.ApproxDistinct == 0
        else:
            assert abs(a.ApproxDistinct - r.DistinctCount) <= profiling.APPROX_DISTINCT_BOUND * r.DistinctCount


def test_paid_quantiles_within_rank_error(spark, folder):
    lines = DataSet(spark, folder).claims
    values = (
        lines.select("HealthPlan", parse_amount("ServicePaidAmount").alias("v")).where(F.col("v").isNotNull()).collect()
    )
    by_tenant: dict[str, list] = {}
    for r in values:
        by_tenant.setdefault(r.HealthPlan, []).append(r.v)
    rows = reports.approx_paid_quantiles(spark, folder).collect()
    assert {r.HealthPlan for r in rows} == set(by_tenant)
    for r in rows:
        ordered = sorted(by_tenant[r.HealthPlan])
        n = len(ordered)
        assert r.Values == n
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, f"{got} is not one of the tenant's amounts"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sampled_rates_within_statistical_bound(spark, folder):
    exact = {
        (r.HealthPlan, r.ProcessID, r.TestName): r.ErrorCount / r.TotalCount
        for r in validation.validate_loads(spark, folder).where(F.col("TestName").isin(list(cs.ROW_RULE_NAMES))).collect()
    }
    rows = reports.sampled_error_rates(spark, folder).collect()
    assert {(r.HealthPlan, r.ProcessID, r.TestName) for r in rows} == set(exact)
    for r in rows:
        m, p = r.SampledLines, exact[(r.HealthPlan, r.ProcessID, r.TestName)]
        if m == 0:
            assert r.EstimatedErrorPercentage is None
            continue
        bound = 100 * (4 * math.sqrt(p * (1 - p) / m) + 1 / m)
        assert abs(r.EstimatedErrorPercentage - 100 * p) <= bound


def test_sample_is_about_a_tenth(spark, folder):
    lines = DataSet(spark, folder).claims.count()
    sampled = reports.sampled_error_rates(spark, folder).where(F.col("TestName") == cs.PLACE_BILL_NULL)
    kept = sampled.agg(F.sum("SampledLines")).first()[0]
    assert abs(kept - 0.1 * lines) <= 4 * math.sqrt(lines * 0.1 * 0.9)

"""Each job with a reference statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from claimcheck.plans import  scans
from claimcheck.plans.reference import reference_sql
from tests.reference_check import differences


def test_partitioned_copy_round_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    only_ours, only_sql = differences(scans.partition_claims_by_load(spark, folder), reference_sql("claims_batch_scan"), folder)
    assert only_ours == [] and only_sql == []

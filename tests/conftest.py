"""Shared fixtures: one local Spark session, a scratch state folder, small claim tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from claimcheck.sources import schemas
from tests.fixtures import fixture_rows


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("claimcheck-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoint")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def claims(spark):
    return spark.createDataFrame(fixture_rows(), schemas.CLAIM_LINES)


@pytest.fixture(scope="session")
def diagnosis_codes(spark):
    rows = [(c, c, "made-up code", dt.date(2020, 1, 1), None) for c in ("A011", "B022", "B022")]
    return spark.createDataFrame(rows, schemas.DIAGNOSIS_CODES)


@pytest.fixture(scope="session")
def service_codes(spark):
    rows = [(c, "CPT", "made-up code", dt.date(2020, 1, 1)) for c in ("10001", "10002")]
    return spark.createDataFrame(rows, schemas.SERVICE_CODES)


@pytest.fixture(scope="session")
def tenant_rules(spark):
    from decimal import Decimal

    rows = [
        (1, "PlanA", "Client_Specific_Checks", "Client_Specific_Duplicate_Check", ["ClaimNumber", "ClaimLine"], Decimal("0")),
        (
            2,
            "PlanB",
            "Client_Specific_Checks",
            "Client_Specific_Duplicate_Check",
            ["ClaimNumber", "ClaimLine", "DOSFrom", "PaidDate", "ServicePaidAmount"],
            Decimal("0"),
        ),
    ]
    return spark.createDataFrame(rows, schemas.TENANT_RULES)

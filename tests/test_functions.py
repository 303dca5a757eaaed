"""Verdict arithmetic and text readers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimcheck.functions.amounts import line_number, parse_amount
from claimcheck.functions.verdicts import gate_failed, rounded_percentage, result_status

VERDICT_CASES = [
    # errors, total, threshold, gate fails, logged percent, logged status
    (0, 0, "5", False, "0.00", "PASS"),
    (5, 100, "5", False, "5.00", "PASS"),
    (7, 100, "7", False, "7.00", "PASS"),
    (1, 3, "5", True, "33.33", "FAIL"),
    (1, 20000, "0", True, "0.01", "FAIL"),
    (1, 20001, "0", True, "0.00", "PASS"),
    (5004, 100000, "5", True, "5.00", "PASS"),
    (5005, 100000, "5", True, "5.01", "FAIL"),
    (30, 10, "5", True, "300.00", "FAIL"),
    (2, 3, "0", True, "66.67", "FAIL"),
]


@pytest.mark.parametrize("errors, total, threshold, gate, pct, status", VERDICT_CASES)
def test_verdicts(spark, errors, total, threshold, gate, pct, status):
    df = spark.createDataFrame([(errors, total, Decimal(threshold))], "e long, t long, th decimal(9,4)")
    p = rounded_percentage(F.col("e"), F.col("t"))
    row = df.select(
        p.alias("p"), result_status(p, F.col("th")).alias("s"), gate_failed(F.col("e"), F.col("t"), F.col("th")).alias("g")
    ).first()
    assert (row.g, str(row.p), row.s) == (gate, pct, status)


def test_percentage_rounds_half_up_exactly_for_huge_loads(spark):
    total = 2_000_000_001
    errors = 1_000_000  # 0.0499999999875 % -> 0.05
    row = spark.createDataFrame([(errors, total)], "e long, t long").select(rounded_percentage(F.col("e"), F.col("t")).alias("p")).first()
    assert row.p == Decimal("0.05")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,234.50", Decimal("1234.5000")),
        ("-$1,234.50", Decimal("-1234.5000")),
        (" 12.50 ", Decimal("12.5000")),
        ("", Decimal("0")),
        ("12", Decimal("12.0000")),
        ("0.00004", Decimal("0.0000")),
        ("0.00005", Decimal("0.0001")),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    row = spark.createDataFrame([(text,)], "a string").select(parse_amount("a").alias("v")).first()
    assert row.v == expected


def test_parse_amount_rejects_junk(spark):
    with pytest.raises(Exception, match="cannot read an amount"):
        spark.createDataFrame([("abc",)], "a string").select(parse_amount("a")).collect()


@pytest.mark.parametrize("text, expected", [("01", 1), (" 3", 3), ("", 0), (None, None), ("12 ", 12)])
def test_line_number(spark, text, expected):
    assert spark.createDataFrame([(text,)], "a string").select(line_number("a").alias("n")).first().n == expected


def test_tab_is_not_trimmed(spark):
    from claimcheck.plans.claims_suite import service_code_key

    row = spark.createDataFrame([("\t99213",)], "ServiceCode string").select(service_code_key().alias("k")).first()
    assert row.k == "\t9921"

"""Tables and findings that analysts draw from the claim lines."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import amount_unreadable, line_number, line_number_unreadable, parse_amount
from claimcheck.functions.text import strip_spaces
from claimcheck.functions.verdicts import result_status, rounded_percentage
from claimcheck.operators.row_rules import any_flag, flag_column, flag_lines
from claimcheck.plans import claims_suite as cs
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

AMOUNTS = ("ServicePaidAmount", "AllowedAmount", "SubmittedAmount")
DIAGNOSES = ("PrimaryDiagCode", "SecondaryDiagCode", "DiagCode3", "DiagCode4", "DiagCode5")
NO_SERVICE_DATE = dt.date(1900, 1, 1)
UNKNOWN_MEMBER = "UNKNOWN"

# Columns whose values tell kinds of claim lines apart.
EXPLAINING_COLUMNS = ("LineOfBusiness", "ClaimStatus", "PlaceofService", "BillType", "ServiceCode")

CURRENT_CLAIM_COLUMNS = (
    "HealthPlan",
    "ClaimNumber",
    "LineNumber",
    "ProcessID",
    "NCH_RecordID",
    "LoadedAt",
    "MemberID",
    "DOSFrom",
    "PaidDate",
    "ClaimStatus",
    "LineOfBusiness",
    "ServiceCode",
    *AMOUNTS,
    *DIAGNOSES,
    "PlaceofService",
    "BillType",
)


def current_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim line once, typed, in its latest version, without lines that break a row rule.

    A line that was sent again replaces the earlier one, in whatever load it came. If the latest
    version breaks a rule or cannot be read, the line is left out; older versions don't return.
    Lines without a claim or line number have no other versions."""
    ds = DataSet(spark, folder)
    rules = cs.row_rules(ds.diagnosis_codes, ds.service_codes, lenient=True)
    unreadable = reduce(or_, [amount_unreadable(a) for a in AMOUNTS]) | line_number_unreadable("ClaimLine")
    number = line_number("ClaimLine", strict=False).cast("long").alias("LineNumber")
    version = F.struct("LoadedAt", "NCH_RecordID").alias("_version")
    lines = flag_lines(ds.claims, rules).select("*", number, version, (any_flag(rules) | unreadable).alias("_broken"))
    identity = ["HealthPlan", "ClaimNumber", "LineNumber"]
    latest = (
        ds.claims.select("HealthPlan", "ClaimNumber", number, version)
        .dropna(subset=identity)
        .groupBy(*identity)
        .agg(F.max("_version").alias("_latest"))
    )
    typed = {
        **{a: parse_amount(a, strict=False) for a in AMOUNTS},
        **{d: cs.diagnosis_key(d) for d in DIAGNOSES},
        "ServiceCode": strip_spaces(F.col("ServiceCode")),
    }
    current = (
        lines.where(~F.col("_broken"))
        .join(latest, identity, "left")
        .where(F.col("_latest").isNull() | (F.col("_version") == F.col("_latest")))
        .select(*[typed.get(c, F.col(c)).alias(c) for c in CURRENT_CLAIM_COLUMNS])
        .distinct()
    )
    return stage(current, "current_claims")


def codes_outside_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Listed diagnosis codes that were not in force on the date of service, by tenant and code.

    Lines are counted by code and date before they meet the code list. A code may have several
    periods, one for each of its revisions."""
    ds = DataSet(spark, folder)
    used = (
        ds.claims.where(F.col("DOSFrom") != F.lit(NO_SERVICE_DATE))
        .select("HealthPlan", "DOSFrom", F.explode(F.array_distinct(F.array(*[cs.diagnosis_key(d) for d in DIAGNOSES]))).alias("Code"))
        .groupBy("HealthPlan", "Code", "DOSFrom")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    periods = ds.diagnosis_codes.groupBy(F.col("DiagnosisCode_NoDec").alias("Code")).agg(
        F.collect_set(F.struct("EffectiveDate", "TermDate")).alias("_periods")
    )
    in_force = F.exists(
        "_periods",
        lambda p: F.coalesce(
            (p["EffectiveDate"] <= F.col("DOSFrom")) & (p["TermDate"].isNull() | (p["TermDate"] >= F.col("DOSFrom"))), F.lit(False)
        ),
    )
    return (
        used.join(periods, "Code")
        .where(~in_force)
        .groupBy("HealthPlan", "Code")
        .agg(F.sum("_lines").alias("Lines"), F.min("DOSFrom").alias("FirstService"), F.max("DOSFrom").alias("LastService"))
    )


def explain_failures(spark: SparkSession, folder: str) -> DataFrame:
    """For each row rule that a load failed, the kinds of lines its errors come from.

    ``Lift`` above 1 says that lines with the value fail more often than the load as a whole.
    The lines are read once: counts by value also give the totals that decide on failure."""
    ds = DataSet(spark, folder)
    rules = cs.row_rules(ds.diagnosis_codes, ds.service_codes)
    kinds = F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).alias("Value")) for c in EXPLAINING_COLUMNS])
    by_value = (
        flag_lines(ds.claims, rules)
        .select(*LOAD_KEYS, F.inline(kinds), *[flag_column(i) for i in range(len(rules))])
        .groupBy(*LOAD_KEYS, "ColumnName", "Value")
        .agg(F.count(F.lit(1)).alias("Lines"), *[F.count_if(flag_column(i)).alias(f"_errors{i}") for i in range(len(rules))])
    )
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.test_name).alias("TestName"),
                F.lit(r.threshold).cast("decimal(9,4)").alias("_threshold"),
                F.col(f"_errors{i}").alias("Errors"),
            )
            for i, r in enumerate(rules)
        ]
    )
    counts = stage(by_value.select(*LOAD_KEYS, "ColumnName", "Value", "Lines", F.inline(per_rule)), "errors_by_value")
    failed = (
        counts.where(F.col("ColumnName") == EXPLAINING_COLUMNS[0])
        .groupBy(*LOAD_KEYS, "TestName", "_threshold")
        .agg(F.sum("Errors").alias("_errors"), F.sum("Lines").alias("_total"))
        .where(result_status(rounded_percentage(F.col("_errors"), F.col("_total")), F.col("_threshold")) == "FAIL")
        .drop("_threshold")
    )
    share = F.col("Errors").cast("double") / F.col("Lines")
    return (
        counts.where(F.col("Errors") > 0)
        .join(failed, [*LOAD_KEYS, "TestName"])
        .select(
            *LOAD_KEYS,
            "TestName",
            "ColumnName",
            "Value",
            "Lines",
            "Errors",
            (share / (F.col("_errors").cast("double") / F.col("_total"))).alias("Lift"),
        )
    )


def services_paid_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Services of a member and day that were paid under more than one claim number.

    Claims with a reversed line are left out, as their payment was taken back. Each claim
    counts with its largest payment, so lines loaded or sent again add nothing."""
    lines = DataSet(spark, folder).claims
    reversed_claims = lines.where(F.col("ClaimStatus").isin(*cs.REVERSED_STATUSES)).select("HealthPlan", "ClaimNumber").distinct()
    service = ["HealthPlan", "MemberID", "DOSFrom", "Service"]
    paid = (
        lines.where(F.col("ClaimStatus").isin(*cs.PAID_STATUSES) & F.col("ClaimNumber").isNotNull())
        .where((F.col("MemberID") != UNKNOWN_MEMBER) & (F.col("DOSFrom") != F.lit(NO_SERVICE_DATE)))
        .select("HealthPlan", "MemberID", "DOSFrom", "ClaimNumber", strip_spaces(F.col("ServiceCode")).alias("Service"), cs.paid_amount().alias("_paid"))
        .where((F.col("Service") != "") & (F.col("_paid") > 0))
        .groupBy(*service, "ClaimNumber")
        .agg(F.max("_paid").alias("_paid"))
        .join(reversed_claims, ["HealthPlan", "ClaimNumber"], "left_anti")
    )
    return (
        paid.groupBy(*service)
        .agg(
            F.array_sort(F.collect_list("ClaimNumber")).alias("ClaimNumbers"),
            (F.sum("_paid") - F.max("_paid")).cast("decimal(29,4)").alias("ExtraPaid"),
        )
        .where(F.size("ClaimNumbers") > 1)
    )

"""The ready-made rule suite for health-insurance claim lines.

Nine row rules (two null checks, two code lookups, five status/amount checks), the
claim-line gap rule and the per-tenant duplicate rules, plus the eight profiled
columns. Amounts are read with ``parse_amount``; statuses compare exactly unless the
loose variants are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.functions.amounts import amount_unreadable, parse_amount
from claimcheck.functions.text import loose_text, strip_spaces
from claimcheck.operators.rules import (
    ConditionalCheck,
    GapCheck,
    LookupCheck,
    NullCheck,
    RowRule,
    SqlCheck,
    Suite,
    TenantDuplicateRules,
)

MODEL_NAME = "claims"

# Columns profiled for every load, in the order they are logged.
PROFILED_COLUMNS = (
    "MemberID",
    "DOSFrom",
    "PaidDate",
    "ServiceCode",
    "ClaimStatus",
    "LineOfBusiness",
    "ServicePaidAmount",
    "PrimaryDiagCode",
)
PROFILE_TEST_NAME = "ColumnProfile"

# Test names of the shipped rules, in suite order (the last is the gap rule).
PLACE_BILL_NULL = "PlaceofService_BillType_NullCheck"
DIAG_ALL_NULL = "DX1_DX5_NullCheck"
DIAG_LOOKUP = "DX1_DX2_Lookup_Check"
SERVICE_CODE_LOOKUP = "ServiceCode_Lookup_Check"
PAID_NEGATIVE = "PaidClaims_PositivePaidAmount_Check"
DENIED_NONZERO = "DeniedClaims_ZeroPaidAmount_Check"
REVERSED_POSITIVE = "ReverseClaims_NegativeAmount_Check"
ZERO_ALLOWED_PAID = "Zero_AllowedAmount_NonZero_PaidAmount_Check"
ZERO_SUBMITTED_PAID = "Zero_SubmittedAmount_NonZero_PaidAmount_Check"
MISSING_CLAIM_LINES = "Missing_ClaimLines_Check"
TENANT_DUPLICATES = "Client_Specific_Duplicate_Check"

ROW_RULE_NAMES = (
    PLACE_BILL_NULL,
    DIAG_ALL_NULL,
    DIAG_LOOKUP,
    SERVICE_CODE_LOOKUP,
    PAID_NEGATIVE,
    DENIED_NONZERO,
    REVERSED_POSITIVE,
    ZERO_ALLOWED_PAID,
    ZERO_SUBMITTED_PAID,
)
SHIPPED_RULE_NAMES = (*ROW_RULE_NAMES, MISSING_CLAIM_LINES)

# Logged category and error threshold (percent) of each shipped rule.
RULE_CATEGORIES = {
    PLACE_BILL_NULL: "column_null_check",
    DIAG_ALL_NULL: "column_null_check",
    DIAG_LOOKUP: "reference_table_check",
    SERVICE_CODE_LOOKUP: "reference_table_check",
    PAID_NEGATIVE: "conditional_value_check",
    DENIED_NONZERO: "conditional_value_check",
    REVERSED_POSITIVE: "conditional_value_check",
    ZERO_ALLOWED_PAID: "conditional_value_check",
    ZERO_SUBMITTED_PAID: "conditional_value_check",
    MISSING_CLAIM_LINES: "data_integrity_check",
}
RULE_THRESHOLDS = {
    PLACE_BILL_NULL: 5,
    DIAG_ALL_NULL: 5,
    DIAG_LOOKUP: 1,
    SERVICE_CODE_LOOKUP: 5,
    PAID_NEGATIVE: 5,
    DENIED_NONZERO: 5,
    REVERSED_POSITIVE: 5,
    ZERO_ALLOWED_PAID: 5,
    ZERO_SUBMITTED_PAID: 5,
    MISSING_CLAIM_LINES: 0,
}

# Status codes of the three status/amount rules.
PAID_STATUSES = ("PAID", "P")
DENIED_STATUSES = ("DENIED", "D")
REVERSED_STATUSES = ("REVERSED", "R")


def paid_amount(lenient: bool = False):
    """The paid amount read as an exact decimal (NULL where unreadable when ``lenient``)."""
    return parse_amount("ServicePaidAmount", strict=not lenient)


def service_code_key():
    """The service code as looked up: outer spaces removed, first five characters."""
    return F.substring(strip_spaces(F.col("ServiceCode")), 1, 5)


def diagnosis_key(column: str):
    """A diagnosis code as looked up: every dot removed, nothing else changed."""
    return F.replace(F.col(column), F.lit("."), F.lit(""))


def null_rules() -> tuple[RowRule, ...]:
    return (
        NullCheck(PLACE_BILL_NULL, "PlaceofService,BillType", RULE_THRESHOLDS[PLACE_BILL_NULL]),
        NullCheck(
            DIAG_ALL_NULL, "PrimaryDiagCode,SecondaryDiagCode,DiagCode3,DiagCode4,DiagCode5", RULE_THRESHOLDS[DIAG_ALL_NULL]
        ),
    )


def lookup_rules(diagnosis_codes: DataFrame, service_codes: DataFrame, loose: bool = False) -> tuple[RowRule, ...]:
    return (
        LookupCheck(
            DIAG_LOOKUP,
            [diagnosis_key("PrimaryDiagCode"), diagnosis_key("SecondaryDiagCode")],
            diagnosis_codes,
            "DiagnosisCode_NoDec",
            RULE_THRESHOLDS[DIAG_LOOKUP],
            loose=loose,
        ),
        LookupCheck(
            SERVICE_CODE_LOOKUP,
            [service_code_key()],
            service_codes,
            "ServiceCode",
            RULE_THRESHOLDS[SERVICE_CODE_LOOKUP],
            loose=loose,
        ),
    )


def status_rules(loose: bool = False, lenient: bool = False) -> tuple[RowRule, ...]:
    """The three status/amount rules. ``lenient`` counts unreadable paid amounts per load
    instead of failing the evaluation."""
    status = loose_text(F.col("ClaimStatus")) if loose else F.col("ClaimStatus")
    paid = paid_amount(lenient)
    unreadable = amount_unreadable("ServicePaidAmount") if lenient else None

    def codes(values):
        return tuple(v.lower() for v in values) if loose else values

    rules = (
        ConditionalCheck(PAID_NEGATIVE, status, codes(PAID_STATUSES), paid, lambda p: p < 0, RULE_THRESHOLDS[PAID_NEGATIVE]),
        ConditionalCheck(DENIED_NONZERO, status, codes(DENIED_STATUSES), paid, lambda p: p != 0, RULE_THRESHOLDS[DENIED_NONZERO]),
        ConditionalCheck(
            REVERSED_POSITIVE, status, codes(REVERSED_STATUSES), paid, lambda p: p > 0, RULE_THRESHOLDS[REVERSED_POSITIVE]
        ),
    )
    return tuple(r.reading(unreadable) for r in rules)


def zero_amount_rules(lenient: bool = False) -> tuple[RowRule, ...]:
    """The two zero-amount rules; ``lenient`` as in ``status_rules``."""
    paid = paid_amount(lenient)

    def unreadable(other: str):
        return (amount_unreadable("ServicePaidAmount") | amount_unreadable(other)) if lenient else None

    return (
        ConditionalCheck(
            ZERO_ALLOWED_PAID,
            parse_amount("AllowedAmount", strict=not lenient),
            [0],
            paid,
            lambda p: p != 0,
            RULE_THRESHOLDS[ZERO_ALLOWED_PAID],
        ).reading(unreadable("AllowedAmount")),
        ConditionalCheck(
            ZERO_SUBMITTED_PAID,
            parse_amount("SubmittedAmount", strict=not lenient),
            [0],
            paid,
            lambda p: p != 0,
            RULE_THRESHOLDS[ZERO_SUBMITTED_PAID],
        ).reading(unreadable("SubmittedAmount")),
    )


def row_rules(
    diagnosis_codes: DataFrame, service_codes: DataFrame, lenient: bool = False, loose: bool = False
) -> tuple[RowRule, ...]:
    """The nine shipped row rules, in suite order."""
    return (
        *null_rules(),
        *lookup_rules(diagnosis_codes, service_codes, loose),
        *status_rules(loose, lenient),
        *zero_amount_rules(lenient=lenient),
    )


def gap_rule(lenient: bool = False, loose: bool = False) -> GapCheck:
    return GapCheck(
        MISSING_CLAIM_LINES,
        RULE_THRESHOLDS[MISSING_CLAIM_LINES],
        group_column="ClaimNumber",
        sequence_column="ClaimLine",
        lenient=lenient,
        loose=loose,
    )


def claims_suite(
    diagnosis_codes: DataFrame,
    service_codes: DataFrame,
    tenant_rules: DataFrame | None = None,
    lenient: bool = False,
    loose: bool = False,
) -> Suite:
    """The shipped suite: nine row rules, the gap rule and (when given) the tenant duplicate rules.

    By default an unreadable amount or line number fails the evaluation. With
    ``lenient``, such lines are counted per load and rule instead, so that only the
    rules that read them are reported as not evaluated for that load. With ``loose``, every
    text comparison ignores case and trailing spaces (statuses, codes, claim numbers and the
    tenants' key columns), as many databases compare text."""
    return Suite(
        row_rules=row_rules(diagnosis_codes, service_codes, lenient, loose),
        gap_rules=(gap_rule(lenient, loose),),
        tenant_rules=TenantDuplicateRules(tenant_rules, loose) if tenant_rules is not None else None,
        model_name=MODEL_NAME,
    )


# A user query for the free-form SQL rule: lines paid before their service date.
PAID_BEFORE_SERVICE_SQL = """
SELECT HealthPlan, ProcessID, NCH_RecordID
FROM {{ model }}
WHERE PaidDate < DOSFrom
"""


def paid_before_service_rule() -> SqlCheck:
    return SqlCheck("PaidBeforeService_Check", PAID_BEFORE_SERVICE_SQL, 0)

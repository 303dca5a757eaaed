"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so that text such as a
load number ``'000031631'`` keeps its leading zeros and partition values stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIM_LINES = _struct(
    ("NCH_RecordID", _L),
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("ClaimNumber", _S),
    ("ClaimLine", _S),
    ("MemberID", _S),
    ("DOSFrom", _D),
    ("PaidDate", _D),
    ("ClaimStatus", _S),
    ("LineOfBusiness", _S),
    ("ServiceCode", _S),
    ("ServicePaidAmount", _S),
    ("AllowedAmount", _S),
    ("SubmittedAmount", _S),
    ("PrimaryDiagCode", _S),
    ("SecondaryDiagCode", _S),
    ("DiagCode3", _S),
    ("DiagCode4", _S),
    ("DiagCode5", _S),
    ("PlaceofService", _S),
    ("BillType", _S),
    ("LoadedAt", T.TimestampType()),
)

DIAGNOSIS_CODES = _struct(
    ("DiagnosisCode_NoDec", _S),
    ("DiagnosisCode", _S),
    ("Description", _S),
    ("EffectiveDate", _D),
    ("TermDate", _D),
)

SERVICE_CODES = _struct(
    ("ServiceCode", _S),
    ("CodeType", _S),
    ("ShortDescription", _S),
    ("EffectiveDate", _D),
)

TENANT_RULES = _struct(
    ("RuleID", _L),
    ("HealthPlan", _S),
    ("RuleCategory", _S),
    ("TestName", _S),
    ("KeyColumns", T.ArrayType(_S, True)),
    ("ThresholdPercentage", T.DecimalType(9, 4)),
)

BATCH_QUEUE = _struct(
    ("ID", _L),
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("IsActive", T.IntegerType()),
)

SUMMARY_LOG = _struct(
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("ModelName", _S),
    ("TestCategory", _S),
    ("TestName", _S),
    ("TotalCount", _L),
    ("ErrorCount", _L),
    ("ThresholdPercentage", T.DecimalType(9, 4)),
    ("ErrorPercentage", T.DecimalType(9, 2)),
    ("ResultStatus", _S),
    ("NullCount", _L),
    ("NullPercentage", T.DoubleType()),
    ("DistinctCount", _L),
    ("MinValue", _S),
    ("MaxValue", _S),
)

# Columns of a claim line copied into each failure-detail row.
DETAIL_LINE_COLUMNS = (
    "NCH_RecordID",
    "ClaimNumber",
    "ClaimLine",
    "MemberID",
    "DOSFrom",
    "PaidDate",
    "ClaimStatus",
    "LineOfBusiness",
    "ServiceCode",
    "ServicePaidAmount",
    "PrimaryDiagCode",
    "SecondaryDiagCode",
)

FAILURE_DETAIL = _struct(
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("ModelName", _S),
    ("TestCategory", _S),
    ("TestName", _S),
    *[(f.name, f.dataType) for f in CLAIM_LINES.fields if f.name in DETAIL_LINE_COLUMNS],
)

RUN_LOG = _struct(
    ("RunStartTime", T.TimestampType()),
    ("RunEndTime", T.TimestampType()),
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("ProfilingStatus", _S),
    ("ValidationStatus", _S),
)

# The verdict row every rule produces for a load.
VERDICT = _struct(
    ("TestCategory", _S),
    ("HealthPlan", _S),
    ("ProcessID", _S),
    ("TestName", _S),
    ("TotalCount", _L),
    ("ErrorCount", _L),
    ("ThresholdPercentage", T.DecimalType(9, 4)),
    ("ErrorPercentage", T.DecimalType(9, 2)),
    ("ResultStatus", _S),
    ("GateFailed", T.BooleanType()),
)

TABLES = {
    "claim_lines": CLAIM_LINES,
    "diagnosis_codes": DIAGNOSIS_CODES,
    "service_codes": SERVICE_CODES,
    "tenant_rules": TENANT_RULES,
    "batch_queue": BATCH_QUEUE,
    "summary_log": SUMMARY_LOG,
    "failure_detail": FAILURE_DETAIL,
    "run_log": RUN_LOG,
}

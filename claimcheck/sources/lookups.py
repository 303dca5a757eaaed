"""Valid-code lists used by the lookup rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest code set joined by broadcast. Above it the lookup join falls back to a
# shuffle join, so a code list that grows with the data cannot exhaust executor memory.
BROADCAST_MAX_CODES = 2_000_000


def code_set(lookup: DataFrame, column: str | Column) -> DataFrame:
    """Distinct values of one lookup column as a single ``Code`` column.

    The column is resolved against the lookup table only; a missing column raises
    instead of silently binding to a column of the checked table.
    """
    expr = F.col(column) if isinstance(column, str) else column
    return lookup.select(expr.alias("Code")).distinct()


@dataclass(frozen=True)
class CodeSetStats:
    """What three-valued ``NOT IN`` needs to know about a code set besides membership."""

    size: int
    has_null: bool

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def broadcastable(self) -> bool:
        return self.size <= BROADCAST_MAX_CODES


def code_set_stats(codes: DataFrame) -> CodeSetStats:
    """Count the distinct codes and note a NULL code; one small aggregate job."""
    row = codes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Code").isNull()).alias("nulls")).first()
    return CodeSetStats(size=int(row["n"]), has_null=int(row["nulls"]) > 0)


def lookup_code_sets(diagnosis_codes: DataFrame, service_codes: DataFrame) -> DataFrame:
    """The two valid-code lists as distinct (LookupName, Code) rows, values kept as stored."""
    diag = code_set(diagnosis_codes, "DiagnosisCode_NoDec").select(F.lit("diagnosis").alias("LookupName"), "Code")
    svc = code_set(service_codes, "ServiceCode").select(F.lit("service").alias("LookupName"), "Code")
    return diag.unionByName(svc)

"""Readers for the tables of a data set folder.

A data set folder holds one Parquet table per name (``claim_lines.parquet``,
``diagnosis_codes.parquet``, ...). Each reader applies the declared schema and
leaves filtering to the caller, so Catalyst pushes filters and column pruning into
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a data set folder with its declared schema.

    The table may be a single Parquet file or a partitioned folder (for example the
    claim lines partitioned by load); columns come back in the declared order either way."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def scope_loads(claims: DataFrame, healthplan: str | None = None, processid: str | None = None) -> DataFrame:
    """Keep the lines of one tenant and/or one load number.

    Each filter applies only when its value is set and not empty, and compares the
    text exactly (case, spaces and leading zeros matter). Values are passed as
    literals, never pasted into SQL text.
    """
    if healthplan:
        claims = claims.where(F.col("HealthPlan") == F.lit(healthplan))
    if processid:
        claims = claims.where(F.col("ProcessID") == F.lit(processid))
    return claims


def read_claims(
    spark: SparkSession, folder: str, healthplan: str | None = None, processid: str | None = None
) -> DataFrame:
    """The claim-line table, optionally limited to one tenant and one load number."""
    return scope_loads(read_table(spark, folder, "claim_lines"), healthplan, processid)


@dataclass(frozen=True)
class DataSet:
    """The tables of one data set folder, read lazily with declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def claims(self) -> DataFrame:
        return self.table("claim_lines")

    @property
    def diagnosis_codes(self) -> DataFrame:
        return self.table("diagnosis_codes")

    @property
    def service_codes(self) -> DataFrame:
        return self.table("service_codes")

    @property
    def tenant_rules(self) -> DataFrame:
        return self.table("tenant_rules")

    @property
    def queue(self) -> DataFrame:
        return self.table("batch_queue")

    @property
    def summary_log(self) -> DataFrame:
        return self.table("summary_log")

    @property
    def failure_detail(self) -> DataFrame:
        return self.table("failure_detail")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

"""Reading jobs: the claim table, money amounts, code sets, the queue and the
per-load partitioned copy of the claim table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcheck import LOAD_KEYS
from claimcheck.functions.amounts import parse_amount
from claimcheck.session import fresh_folder
from claimcheck.sizing import tasks_for
from claimcheck.sources import lookups, queue
from claimcheck.sources.schemas import CLAIM_LINES
from claimcheck.sources.tables import DataSet, read_claims

# Files written per task when partitioning by load are capped, so one very large load
# is spread over many files instead of one.
MAX_RECORDS_PER_FILE = 5_000_000


def claims_batch_scan(
    spark: SparkSession, folder: str, healthplan: str | None = None, processid: str | None = None
) -> DataFrame:
    """The claim table read with its declared schema, optionally limited to one tenant
    and one load number (exact text match; an unset or empty value means no filter)."""
    return read_claims(spark, folder, healthplan, processid)


def parse_money_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The three text amounts of every claim line as exact ``decimal(19,4)`` values."""
    lines = DataSet(spark, folder).claims
    return lines.select(
        "NCH_RecordID",
        parse_amount("ServicePaidAmount").alias("ServicePaid"),
        parse_amount("AllowedAmount").alias("Allowed"),
        parse_amount("SubmittedAmount").alias("Submitted"),
    )


def lookup_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis and service code lists as distinct code sets."""
    ds = DataSet(spark, folder)
    return lookups.lookup_code_sets(ds.diagnosis_codes, ds.service_codes)


def pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads with an active queue entry, each once, in queue order."""
    return queue.pending_loads(DataSet(spark, folder).queue)


def write_partitioned_by_load(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write claim lines partitioned by ``HealthPlan`` and ``ProcessID``.

    Lines are range-partitioned on (load, record id) first: sampling finds split
    points, so a load holding a large share of all lines is cut across many tasks
    while small loads share tasks, and each task writes few files. By default, there are
    as many tasks as the lines need.
    """
    n = partitions or tasks_for(lines)
    (
        lines.repartitionByRange(n, *LOAD_KEYS, "NCH_RecordID")
        .sortWithinPartitions(*LOAD_KEYS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*LOAD_KEYS)
        .parquet(path)
    )


def read_partitioned_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read a load-partitioned claim table back with the declared schema, so partition
    values stay text (leading zeros and trailing spaces kept)."""
    return spark.read.schema(CLAIM_LINES).parquet(path).select(*CLAIM_LINES.fieldNames())


def partition_claims_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the claim table partitioned by tenant and load number into a fresh folder
    of the state root, and return the table read back from it."""
    path = fresh_folder(spark, "claims_by_load")
    write_partitioned_by_load(DataSet(spark, folder).claims, path)
    return read_partitioned_claims(spark, path)


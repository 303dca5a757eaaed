"""Materialising intermediate results in the shared state folder.

A staged table is written once as Parquet under ``spark.checkpoint.dir`` and read
back, which cuts the lineage: later jobs read the files instead of recomputing the
plan, and a lost executor costs a re-read rather than a re-run of upstream stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimcheck.session import fresh_folder


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the state root and return it read back."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

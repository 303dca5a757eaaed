"""Profiling jobs over a data set folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck import LOAD_KEYS
from claimcheck.operators.profile import column_values, profile_columns, profile_values
from claimcheck.plans import claims_suite as cs
from claimcheck.plans.queue_run import PROFILE_CATEGORY, seeded_store
from claimcheck.sinks.store import LogStore
from claimcheck.sizing import broadcast_if_small
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

# Relative standard deviation asked of the distinct-count sketch. The reported bound
# (5% relative error on every row) is five standard deviations of this setting.
APPROX_DISTINCT_LOG_SIZE = 14
APPROX_DISTINCT_BOUND = 0.05


def profile_added_lines(lines: DataFrame, store: LogStore, columns: Sequence[str] = cs.PROFILED_COLUMNS) -> DataFrame:
    """Bring the store's profiles up to date with new ``lines`` and return those of the loads that got some.

    Only the new lines are read. The store keeps how often each value of a load occurs; the new lines'
    counts are added, and the profiles that follow replace the old ones in the summary log. Lines must be
    added once, and always with the same columns."""
    run = store.begin()
    added = stage(column_values(lines, columns), "column-values")
    loads = stage(added.select(*LOAD_KEYS).distinct(), "profiled-loads")
    earlier = store.column_values().join(broadcast_if_small(loads), list(LOAD_KEYS), "left_semi")
    both = earlier.unionByName(added).groupBy(*LOAD_KEYS, "ColumnName", "Value").agg(F.sum("Lines").alias("Lines"))
    profile = stage(profile_values(both, lines.schema, columns, cs.PROFILE_TEST_NAME), "profiles")
    store.write(run, "column_values", added)
    store.write(run, "summary_log", profile.withColumns({"ModelName": F.lit(cs.MODEL_NAME), "TestCategory": F.lit(PROFILE_CATEGORY)}))
    store.complete(run)
    return profile


def profile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The eight shipped profile columns for every load: counts, null share, min and max as text.

    The rows replace those with the same log key in a store that holds the folder's log tables."""
    return profile_added_lines(DataSet(spark, folder).claims, seeded_store(spark, folder))


def profile_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the claim table profiled for every load."""
    lines = DataSet(spark, folder).claims
    return profile_columns(lines, lines.columns, cs.PROFILE_TEST_NAME)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fast profile: exact row and null counts with a HyperLogLog estimate of distinct values
    per load and profiled column, in a single aggregate (no distinct expansion). The sketch
    leaves out empty text, so every value gets a letter in front."""
    lines = DataSet(spark, folder).claims
    cols = cs.PROFILED_COLUMNS
    aggs = [F.count(F.lit(1)).alias("TotalCount")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_nn{i}"), F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit(APPROX_DISTINCT_LOG_SIZE))).alias(f"_ad{i}")]
    wide = lines.groupBy(*LOAD_KEYS).agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("ColumnName"),
                (F.col("TotalCount") - F.col(f"_nn{i}")).cast("long").alias("NullCount"),
                F.col(f"_ad{i}").cast("double").alias("ApproxDistinct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(
        *LOAD_KEYS, F.col("TotalCount").cast("long").alias("TotalCount"), F.inline(per_column)
    ).select(*LOAD_KEYS, "ColumnName", "TotalCount", "NullCount", "ApproxDistinct")


def profile_drift_between_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Each load's null share and distinct count per profiled column next to the same
    figures of the tenant's previous load (loads ordered by first arrival, then load number)."""
    lines = DataSet(spark, folder).claims
    profile = profile_columns(lines, cs.PROFILED_COLUMNS, cs.PROFILE_TEST_NAME, with_column_name=True)
    arrival = lines.groupBy(*LOAD_KEYS).agg(F.min("LoadedAt").alias("_first"))
    rows = profile.join(arrival, list(LOAD_KEYS))
    order = Window.partitionBy("HealthPlan", "ColumnName").orderBy("_first", "ProcessID")
    return (
        rows.select(
            *LOAD_KEYS,
            "ColumnName",
            F.lag("ProcessID").over(order).alias("PrevProcessID"),
            "NullPercentage",
            F.lag("NullPercentage").over(order).alias("PrevNullPercentage"),
            "DistinctCount",
            F.lag("DistinctCount").over(order).alias("PrevDistinctCount"),
            F.row_number().over(order).alias("_seq"),
        )
        .where(F.col("_seq") > 1)
        .drop("_seq")
    )

"""Column rules suggested by earlier loads and tried on later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck import LOAD_KEYS
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage

HISTORY_PERCENT = 80  # of the loads, the earliest
VALUE_PERCENT = 1  # of a column's values, for a value to be allowed
COVERED_PERCENT = 90  # of a column's values, for the allowed ones to make a rule
FAILING_PERCENT = 5  # of the earlier loads may fail a suggested rule


def split_loads(lines: DataFrame) -> DataFrame:
    """Each load with ``History``: whether it is among the earliest ones.

    Loads are ranked within the day they began, after the loads of all earlier days, so
    no task sorts all of them."""
    loads = lines.groupBy(*LOAD_KEYS).agg(F.min("LoadedAt").alias("_first")).withColumn("_day", F.to_date("_first"))
    days = loads.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")
    days = days.select("_day", earlier.alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_day").orderBy("_first", *LOAD_KEYS))
    return loads.join(days, "_day").select(*LOAD_KEYS, (rank * 100 <= F.col("_all") * HISTORY_PERCENT).alias("History"))


def allowed_values(history: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The frequent values of each text column, where they cover enough of its lines.

    At most 100 values of a column can each make up a hundredth of it, so the list is short."""
    pairs = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in columns])
    counts = stage(
        history.select(F.inline(pairs)).where(F.col("_value").isNotNull()).groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n")),
        "value_counts",
    )
    totals = counts.groupBy("_column").agg(F.sum("_n").alias("_all"))
    found = (
        counts.join(F.broadcast(totals), "_column")
        .where(F.col("_n") * 100 >= F.col("_all") * VALUE_PERCENT)
        .groupBy("_column")
        .agg(F.array_sort(F.collect_list("_value")).alias("_values"), F.sum("_n").alias("_covered"), F.max("_all").alias("_all"))
        .where(F.col("_covered") * 100 >= F.col("_all") * COVERED_PERCENT)
    )
    return {r["_column"]: r["_values"] for r in found.collect()}


def _hundredths(errors: Column) -> Column:
    """The smallest threshold, in hundredths of a percent, that a load with these errors passes."""
    return F.ceil(errors.cast("decimal(20,0)") * 10000 / F.col("_lines").cast("decimal(20,0)")).cast("long")


def suggest_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Null rules and allowed-value rules of the claim columns, with thresholds that nearly all
    earlier loads pass, and how many of the later loads fail them."""
    lines = DataSet(spark, folder).claims
    loads = stage(split_loads(lines), "load_split")
    text = [f.name for f in lines.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in LOAD_KEYS]
    allowed = allowed_values(lines.join(loads.where("History"), list(LOAD_KEYS), "left_semi"), text)

    rules = [(c, "null", None, F.col(c).isNull()) for c in lines.columns if c not in LOAD_KEYS]
    rules += [(c, "values", allowed[c], ~F.col(c).isin(allowed[c])) for c in text if c in allowed]
    per_load = lines.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("_lines"), *[F.count_if(broken).alias(f"_errors{i}") for i, (*_, broken) in enumerate(rules)]
    )
    needed = F.array(*[F.struct(F.lit(i).alias("_rule"), _hundredths(F.col(f"_errors{i}")).alias("_needs")) for i in range(len(rules))])
    counts = stage(
        per_load.join(loads, list(LOAD_KEYS)).select("History", F.inline(needed)).groupBy("_rule", "_needs").agg(
            F.count_if("History").alias("_history"), F.count_if(~F.col("History")).alias("_later")
        ),
        "needed_thresholds",
    )
    # A rule has at most 10,001 thresholds, so its window is small.
    above = Window.partitionBy("_rule").orderBy(F.desc("_needs"))
    whole = Window.partitionBy("_rule")
    tried = counts.unionByName(
        spark.range(len(rules)).select(F.col("id").cast("int").alias("_rule"), F.lit(0).cast("long").alias("_needs"), F.lit(0).cast("long").alias("_history"), F.lit(0).cast("long").alias("_later"))
    ).groupBy("_rule", "_needs").agg(F.sum("_history").alias("_history"), F.sum("_later").alias("_later"))
    thresholds = (
        tried.select(
            "_rule",
            "_needs",
            (F.sum("_history").over(above) - F.col("_history")).alias("_failing"),
            (F.sum("_later").over(above) - F.col("_later")).alias("HeldOutFailures"),
            F.sum("_history").over(whole).alias("_loads"),
            F.sum("_later").over(whole).alias("HeldOutLoads"),
        )
        .where((F.col("_loads") > 0) & (F.col("_failing") * 100 <= F.col("_loads") * FAILING_PERCENT))
        .groupBy("_rule")
        .agg(F.min(F.struct("_needs", "HeldOutLoads", "HeldOutFailures")).alias("_best"))
        .where(F.col("_best._needs") < 10000)
    )
    names = spark.createDataFrame(
        [(i, column, kind, values) for i, (column, kind, values, _) in enumerate(rules)],
        "_rule int, ColumnName string, Kind string, AllowedValues array<string>",
    )
    return names.join(thresholds, "_rule").select(
        "ColumnName",
        "Kind",
        "AllowedValues",
        (F.col("_best._needs") / F.lit(100)).cast("decimal(9,2)").alias("ThresholdPercentage"),
        "_best.HeldOutLoads",
        "_best.HeldOutFailures",
    )

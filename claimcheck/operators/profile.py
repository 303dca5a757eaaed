"""Column profiles per load: row, null and exact distinct counts, null share, min and max as text.

The lines are read once: each is unpivoted into ``(column, value as text)`` pairs, and equal pairs of
a load are counted, also before the shuffle. All figures of a profile follow from these counts. As
counts add up, they can also be kept: when a load gets more lines, only these are read, and the profile
still equals that of all lines. No task ever holds a whole load or a whole column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck import LOAD_KEYS
from claimcheck.functions.text import utc_text

PROFILE_TEXT_LENGTH = 30


def as_text(c: Column, data_type: T.DataType) -> Column:
    """A value written as text: dates ``yyyy-MM-dd``, timestamps in UTC, others by Spark's cast."""
    if isinstance(data_type, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def column_values(lines: DataFrame, columns: Sequence[str], keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """``keys``, ``ColumnName``, ``Value`` (as text, or NULL) and ``Lines``, the number of lines that have it."""
    types = {f.name: f.dataType for f in lines.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("ColumnName"), as_text(F.col(c), types[c]).alias("Value")) for c in columns])
    return lines.select(*keys, F.inline(pairs)).groupBy(*keys, "ColumnName", "Value").agg(F.count(F.lit(1)).alias("Lines"))


def profile_values(
    values: DataFrame,
    schema: T.StructType,
    columns: Sequence[str],
    test_name: str = "ColumnProfile",
    loads: DataFrame | None = None,
    keys: Sequence[str] = LOAD_KEYS,
    text_length: int = PROFILE_TEXT_LENGTH,
    with_column_name: bool = False,
) -> DataFrame:
    """The profile of lines of the given ``schema`` from their ``column_values``; see ``profile_columns``.

    Text of dates and times sorts like the values themselves; numbers are compared as numbers."""
    numeric = [c for c in columns if isinstance(schema[c].dataType, T.NumericType)]

    def extreme(best: Callable, name: str) -> Column:
        texts = best(F.when(~F.col("ColumnName").isin(numeric), F.col("Value")))
        numbers = (best(F.when(F.col("ColumnName") == c, F.col("Value").cast(schema[c].dataType))).cast("string") for c in numeric)
        return F.substring(F.coalesce(texts, *numbers), 1, text_length).alias(name)

    rows = values.groupBy(*keys, "ColumnName").agg(
        F.sum("Lines").alias("TotalCount"),
        F.sum(F.when(F.isnull("Value"), F.col("Lines")).otherwise(0)).alias("NullCount"),
        F.count("Value").alias("DistinctCount"),
        extreme(F.min, "MinValue"),
        extreme(F.max, "MaxValue"),
    )
    if loads is not None:
        listed = loads.select(*keys).distinct().select(*keys, F.explode(F.array(*map(F.lit, columns))).alias("ColumnName"))
        rows = listed.join(rows, [*keys, "ColumnName"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    share = F.col("NullCount").cast("double") / F.col("TotalCount").cast("double") * 100.0
    return rows.select(
        *keys,
        F.concat(F.lit(f"{test_name}_"), "ColumnName").alias("TestName"),
        *(["ColumnName"] if with_column_name else []),
        count("TotalCount").alias("TotalCount"),
        count("NullCount").alias("NullCount"),
        F.when(F.col("TotalCount") > 0, share).otherwise(F.lit(0.0)).alias("NullPercentage"),
        count("DistinctCount").alias("DistinctCount"),
        "MinValue",
        "MaxValue",
    )


def profile_columns(
    lines: DataFrame,
    columns: Sequence[str],
    test_name: str = "ColumnProfile",
    loads: DataFrame | None = None,
    keys: Sequence[str] = LOAD_KEYS,
    text_length: int = PROFILE_TEXT_LENGTH,
    with_column_name: bool = False,
) -> DataFrame:
    """One row per load and profiled column, ``TestName`` = ``test_name + '_' + column``.

    Minimum and maximum are taken in the column's own type (text by code point, so
    ``'9.50' > '100.00'``) and only then written as text, cut to ``text_length``
    characters. ``NullPercentage`` is unrounded and 0 for an empty load. When
    ``loads`` is given, every listed load gets rows, with zero counts if it has no lines.
    ``with_column_name`` adds the profiled column's name as ``ColumnName``.
    """
    if columns is None:
        raise ValueError("columns must be a list of column names")
    if len(columns) == 0:
        return lines.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    return profile_values(column_values(lines, columns, keys), lines.schema, columns, test_name, loads, keys, text_length, with_column_name)


_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("HealthPlan", T.StringType()),
        T.StructField("ProcessID", T.StringType()),
        T.StructField("TestName", T.StringType()),
        T.StructField("TotalCount", T.LongType()),
        T.StructField("NullCount", T.LongType()),
        T.StructField("NullPercentage", T.DoubleType()),
        T.StructField("DistinctCount", T.LongType()),
        T.StructField("MinValue", T.StringType()),
        T.StructField("MaxValue", T.StringType()),
    ]
)

"""Text normalisation and time rendering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(c)


def loose_text(c: Column) -> Column:
    """Comparison form that ignores case and trailing spaces (leading spaces still count)."""
    return F.lower(F.rtrim(c))


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp's UTC date and time as a timestamp without time zone.

    It is counted from the epoch, so neither ``spark.sql.session.timeZone`` nor its clock changes matter."""
    micros, day = F.unix_micros(ts), F.lit(86_400_000_000)
    of_day = F.pmod(micros, day)
    since = F.make_dt_interval(((micros - of_day) / day).cast("int"), F.lit(0), F.lit(0), (of_day / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC, trailing zeros of the fraction dropped."""
    return utc_wall_clock(ts).cast("string")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))

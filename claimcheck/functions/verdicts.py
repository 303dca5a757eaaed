"""Verdict arithmetic shared by every rule.

A rule has two verdicts that can disagree:

* the *gate* compares the unrounded error share with the threshold,
  ``errors * 100 > threshold * total``, evaluated exactly in decimals;
* the *logged* status first rounds the percentage half up to two places and then
  compares the rounded value: ``FAIL`` when it is above the threshold.

One error in 20,001 lines at threshold 0 fails the gate but logs ``0.00`` / ``PASS``.
Percentages are computed in integer hundredths, so they round half up exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(9,2)"
THRESHOLD_TYPE = "decimal(9,4)"


def rounded_percentage(errors: Column, total: Column) -> Column:
    """``errors * 100 / total`` rounded half up to 2 places as ``decimal(9,2)``; 0.00 for an empty load."""
    numerator = errors.cast("long") * 20000 + total.cast("long")
    denominator = F.when(total > 0, total.cast("long") * 2)
    hundredths = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)") / denominator.cast(
        "decimal(38,0)"
    )
    exact = (hundredths / F.lit(100)).cast(PERCENT_TYPE)
    return F.when(total > 0, exact).otherwise(F.lit(0).cast(PERCENT_TYPE))


def result_status(percentage: Column, threshold: Column) -> Column:
    """``FAIL`` when the logged (rounded) percentage is above the threshold, else ``PASS``."""
    return F.when(percentage > threshold, F.lit("FAIL")).otherwise(F.lit("PASS"))


def gate_failed(errors: Column, total: Column, threshold: Column) -> Column:
    """True iff ``errors * 100 > threshold * total``, compared exactly; false on an empty load."""
    lhs = errors.cast("decimal(30,4)") * F.lit(100)
    rhs = threshold.cast(THRESHOLD_TYPE) * total.cast("decimal(20,0)")
    return (total > 0) & (lhs > rhs)


def gate_percentage(errors: Column, total: Column) -> Column:
    """The unrounded error percentage as a double, as the gate reports it."""
    return errors.cast("double") * F.lit(100.0) / F.when(total > 0, total.cast("double"))

"""Suggested replacements for codes that no code list has."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.plans import claims_suite as cs
from claimcheck.plans.claims_tables import DIAGNOSES
from claimcheck.sources.tables import DataSet
from claimcheck.staging import stage


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal, or one character inserted, removed or replaced, or two neighbours swapped, makes them so."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)
    return (F.levenshtein(a, b) <= 1) | swap


def shortened(text: Column) -> Column:
    """The text itself and all texts with one character left out. Texts one edit apart have one of these in common."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), without)).otherwise(F.array(text))))


def suggest_code_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """For each unknown diagnosis or service code, the listed code that was probably meant.

    That is the code with the fewest edits, none or one, then the one on most claim lines. ``Edits`` is 0
    where only case and outer spaces are wrong. Codes meet by their shortened forms, so unknown and listed
    codes are never all compared. Blank codes are left out."""
    ds = DataSet(spark, folder)
    of = lambda kind, code: F.struct(F.lit(kind).alias("Kind"), code.alias("Code"))
    codes = F.array_distinct(F.array(*[of("diagnosis", cs.diagnosis_key(d)) for d in DIAGNOSES], of("service", cs.service_code_key())))
    used = stage(ds.claims.select(F.inline(codes)).dropna().groupBy("Kind", "Code").agg(F.count(F.lit(1)).alias("Lines")), "used-codes")
    listed = (
        ds.diagnosis_codes.select(F.lit("diagnosis").alias("Kind"), F.col("DiagnosisCode_NoDec").alias("Code"))
        .unionByName(ds.service_codes.select(F.lit("service").alias("Kind"), F.col("ServiceCode").alias("Code")))
        .dropna()
        .distinct()
    )
    meant = F.translate(F.btrim("Code", F.lit(" \t")), ascii_lowercase, ascii_uppercase)
    unknown = used.join(listed, ["Kind", "Code"], "left_anti").withColumn("_meant", meant).where("_meant <> ''")
    known = listed.join(used, ["Kind", "Code"], "left").select(
        "Kind", F.col("Code").alias("_listed"), F.coalesce("Lines", F.lit(0)).alias("_uses"), F.explode(shortened(F.col("Code"))).alias("_short")
    )
    # A text over one character longer than every listed code has no code within an edit.
    longest = listed.agg(F.max(F.length("Code"))).first()[0] or 0
    edits = F.when(F.col("_meant") == F.col("_listed"), 0).otherwise(1)
    best = (
        unknown.where(F.length("_meant") <= longest + 1)
        .select("Kind", "Code", "_meant", F.explode(shortened(F.col("_meant"))).alias("_short"))
        .join(known, ["Kind", "_short"])
        .where(one_edit_apart(F.col("_meant"), F.col("_listed")))
        .groupBy("Kind", "Code")
        .agg(F.min(F.struct(edits.alias("Edits"), (-F.col("_uses")).alias("_uses"), F.col("_listed").alias("Suggestion"))).alias("_best"))
    )
    return unknown.join(best, ["Kind", "Code"], "left").select("Kind", "Code", "Lines", "_best.Suggestion", "_best.Edits")

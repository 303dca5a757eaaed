r"""Credentials in texts, told apart by how widely each one is copied.

Three kinds of credential are found by their form: a value ``assign``-ed to a telling name,
an ``access`` key id, and a long ``hex`` string. Other long strings of letters and digits
are ``opaque``: they may be a credential or, say, the checksum of a well-known file. What
tells them apart is who has them. An example from a manual is copied by many owners; a live
credential belongs to one. Every found value is hashed, and each hash is counted over the
whole corpus by distinct repositories and owners.

A value is taken as live when a single owner has it, in ``MOST_REPOSITORIES`` repositories at
most. Opaque values are reported only where they are live, values of the other kinds always.

Spans count characters (code points) from 0, the end exclusive. Only Spark expressions run:
the position of a match is the length of all text before it, from the pieces that
splitting at the pattern leaves. A null text counts as empty. A missing owner is not
counted as one. Repeated rows get equal results. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.running import bind, running
from claimcheck.session import join_path
from claimcheck.staging import stage

NAMED_VALUE = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NAMED_VALUE_LENGTH = 6
#: Kinds in the order in which spans with the same start are listed. Each pattern but the
#: first states its least length.
PATTERNS = {
    "assign": NAMED_VALUE,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{32,}",
}
KINDS = list(PATTERNS)
BASE = KINDS[:3]
#: A value found in more repositories is a copied example, even when one owner has them all.
MOST_REPOSITORIES = 10
_FAR = 2**31 - 1
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def matches(text: Column, kind: str) -> Column:
    """The matches of a kind in ``text``, in order: ``start``, ``rank`` (of the kind), ``end`` and ``value``."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    between = F.transform(F.split(text, PATTERNS[kind], -1), F.length)

    def place(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["before"] + F.coalesce(p["length"], F.lit(0))), 0, lambda a, b: a + b)

        def span(part: Column, at: Column) -> Column:
            start = at + part["before"]
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + part["length"]).alias("end"), part["value"].alias("value"))

        return F.filter(F.zip_with(parts, ends, span), lambda s: s["end"].isNotNull())

    parts = F.arrays_zip(between.alias("before"), F.transform(found, F.length).alias("length"), value.alias("value"))
    return F.when(text.rlike(PATTERNS[kind]), bind(parts, place)).otherwise(F.array().cast(_SPANS))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that share no character with ``others``, whose kinds come first."""

    def compare(both: Column) -> Column:
        is_other = lambda s: s["rank"] < len(BASE)
        last_end = running(F.transform(both, lambda s: F.when(is_other(s), s["end"]).otherwise(0)), 0, F.greatest)
        starts = F.transform(F.reverse(both), lambda s: F.when(is_other(s), s["start"]).otherwise(_FAR))
        next_start = F.reverse(running(starts, _FAR, F.least))
        free = F.zip_with(F.arrays_zip(both.alias("span"), last_end.alias("last_end")), next_start, lambda s, n: F.when(~is_other(s["span"]) & (s["last_end"] <= s["span"]["start"]) & (n >= s["span"]["end"]), s["span"]))
        return F.array_compact(free)

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bind(F.array_sort(F.concat(others, spans)), compare)).otherwise(spans)


def find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Each row's base and opaque spans, with a key that equal rows share."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), text.alias("text"))
    named = F.filter(matches(F.col("text"), "assign"), lambda s: F.length(s["value"]) >= NAMED_VALUE_LENGTH)
    rows = rows.select(
        "doc_id",
        "repository",
        "owner",
        F.xxhash64("doc_id", "repository", "owner", "text").alias("row_key"),
        F.array_sort(F.concat(named, matches(F.col("text"), "access"), matches(F.col("text"), "hex"))).alias("base"),
        matches(F.col("text"), "opaque").alias("opaque"),
    )
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    return rows.withColumn("opaque", apart_from(F.filter("opaque", mixed), F.col("base")))


def ownership(candidates: DataFrame) -> DataFrame:
    """For each ``value_hash``, the number of distinct repositories and owners that have it."""
    return candidates.groupBy("value_hash").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Find credentials in ``docs`` (``doc_id``, ``text`` and the two named columns).

    Returns per row ``doc_id``, ``base`` (spans found by their form), ``spans`` (these and the
    live opaque values), ``n_live`` (spans with a live value) and ``n_copied`` (spans with a
    widely copied one).
    """
    rows = stage(find_candidates(docs, repository, owner), "secret-candidates")
    found = rows.select("repository", "owner", "row_key", F.explode(F.concat("base", "opaque")).alias("span"))
    found = found.withColumn("value_hash", F.sha2("span.value", 256))
    counted = found.join(ownership(found), "value_hash").withColumn("live", (F.col("owners") <= 1) & (F.col("repositories") <= most_repositories))
    marked = F.collect_set(F.struct("span", "live"))
    by_row = counted.groupBy("row_key").agg(marked.alias("marked"))

    rows = rows.join(by_row, "row_key", "left")
    marked = F.coalesce("marked", F.array().cast(by_row.schema["marked"].dataType))
    kept = F.filter(marked, lambda m: m["live"] | (m["span"]["rank"] < len(BASE)))
    return rows.withColumn("kept", kept).select(
        "doc_id",
        "base",
        F.array_sort(F.transform("kept", lambda m: m["span"])).alias("spans"),
        F.size(F.filter("kept", lambda m: m["live"])).cast("long").alias("n_live"),
        F.size(F.filter("kept", lambda m: ~m["live"])).cast("long").alias("n_copied"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents; each document is a repository and its source the owner."""
    found = scan_secrets(spark.read.parquet(join_path(folder, "documents.parquet")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )

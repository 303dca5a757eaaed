r"""Benchmark passages in documents, found by a positional inverted index.

The index holds a posting (``term``, ``doc_id``, ``position``) for each place in the corpus of
each word that any benchmark item uses; other words cannot take part in a match. An item's
windows are its runs of ``WINDOW`` words; an item of fewer words is one window. Looking up:

1. Terms are ranked by how many postings they have. Each window names its two rarest
   words as anchors.
2. The anchors' postings, less the anchor's offset in the item, say where the item would
   start. Only alignments (document, item, start) at which anchors agree go on.
3. For these, the postings of all the item's words are fetched and intersected in the same
   way. Runs of agreeing offsets as long as a window are exact phrase matches.

Anchors whose starts differ by a few words show a passage with words put in, left out or
moved; items with most of their anchors so close together are proximity matches.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A null text
has no words. Items that share an ``item_id`` count as one where items are counted; an item
without an id counts under an empty id. Repeated documents get equal results. Extra columns
are ignored. Only Spark expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck.session import join_path
from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage

WINDOW = 10
SLOP = 4
NEAR_SHARE = 0.8
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lower, BREAKS, -1)


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: ``item``, ``item_id``, ``offset``, ``term``, ``n_words`` and ``window`` (its length)."""
    item = F.xxhash64("item_id", "text").alias("item")
    rows = items.select("item_id", item, F.array_remove(words_of(F.col("text")), "").alias("words")).distinct()
    n_words = F.size("words").alias("n_words")
    rows = rows.select("item_id", "item", n_words, F.least(n_words, F.lit(WINDOW)).alias("window"), F.posexplode("words").alias("offset", "term"))
    return rows


def build_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``term``, ``doc`` and ``position`` of every place where a word of ``terms`` stands in ``docs`` (``doc``, ``text``)."""
    places = docs.select("doc", F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    return places.join(broadcast_if_small(terms), "term").select("term", "doc", "position")


def anchors(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The words of each item that are among the two rarest of some window."""
    words = items.join(frequencies, "term", "left").withColumn("postings", F.coalesce("postings", F.lit(0)))
    start = F.explode(F.sequence(F.greatest(F.col("offset") - F.col("window") + 1, F.lit(0)), F.least("offset", F.col("n_words") - F.col("window"))))
    in_window = words.withColumn("start", start)
    rarest = Window.partitionBy("item", "start").orderBy("postings", "offset")
    chosen = in_window.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    return chosen.select("item", "item_id", "offset", "term", "window").distinct()


def anchor_hits(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Postings of anchors, with the ``start`` that each implies for its item."""
    hits = postings.join(broadcast_if_small(anchors), "term")
    return hits.select("doc", "item", "item_id", "window", "offset", (F.col("position") - F.col("offset")).alias("start"))


def phrase_matches(postings: DataFrame, items: DataFrame, hits: DataFrame) -> DataFrame:
    """Exact matches: ``doc``, ``item_id``, and the first and last ``position`` of each run of item words as long as a window."""
    agreeing = hits.groupBy("doc", "item", "start").agg(F.count_distinct("offset").alias("n"), F.first("window").alias("window"))
    agreeing = stage(agreeing.where("n >= least(window, 2)").select("doc", "item", "start"), "phrase-alignments")
    in_docs = postings.join(broadcast_if_small(agreeing.select("doc").distinct()), "doc", "left_semi")
    wanted = agreeing.join(broadcast_if_small(items), "item")
    wanted = wanted.select("doc", "item", "item_id", "start", "window", "offset", "term", (F.col("start") + F.col("offset")).alias("position"))
    found = wanted.join(in_docs, ["doc", "position", "term"]).distinct()  # repeated documents have each posting several times
    order = Window.partitionBy("doc", "item", "start").orderBy("offset")
    runs = found.withColumn("run", F.col("offset") - F.row_number().over(order)).groupBy("doc", "item", "start", "run")
    runs = runs.agg(F.first("item_id").alias("item_id"), F.first("window").alias("window"), F.min("position").alias("first"), F.max("position").alias("last"))
    return runs.where("last - first + 1 >= window").select("doc", "item_id", "first", "last")


def proximity_matches(hits: DataFrame, anchors: DataFrame) -> DataFrame:
    """Near matches: ``doc`` and ``item_id`` where ``NEAR_SHARE`` of an item's anchors, three at least, imply starts within ``SLOP`` words."""
    sizes = anchors.groupBy("item").agg(F.count("*").alias("n_anchors")).where("n_anchors >= 3")
    band = F.floor(F.col("start") / SLOP)
    near = hits.withColumn("band", F.explode(F.array(band, band + 1))).groupBy("doc", "item", "band")
    near = near.agg(F.count_distinct("offset").alias("n"), F.first("item_id").alias("item_id")).where("n >= 3")
    near = near.join(broadcast_if_small(sizes), "item").where(F.col("n") >= F.col("n_anchors") * NEAR_SHARE)
    return near.select("doc", "item_id").distinct()


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def look_up(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Matches of ``items`` in ``docs`` (``doc``, ``text``), one row per document that has any: ``doc``, ``n_hit``, ``item_ids``, ``n_near_items``."""
    items = stage(item_words(items), "item-words")
    postings = stage(build_postings(docs.select("doc", "text"), items.select("term").distinct()), "postings")
    frequencies = postings.groupBy("term").agg(F.count("*").alias("postings"))
    chosen = stage(anchors(items, frequencies), "anchors")
    hits = stage(anchor_hits(postings, chosen), "anchor-hits")

    matches = stage(phrase_matches(postings, items, hits).distinct(), "phrase-matches")
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("first", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    covered = matches.select("doc", "first", "last").distinct().withColumn("new", F.greatest(F.col("last") - new_from + 1, F.lit(0)))
    covered = covered.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    found = matches.groupBy("doc").agg(F.array_sort(F.collect_set(item_id)).alias("item_ids"))
    near = proximity_matches(hits, chosen).groupBy("doc").agg(F.count("*").alias("n_near_items"))

    return stage(covered.join(found, "doc").join(near, "doc", "full"), "contamination")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Look for ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    exact match), ``item_ids`` (of exact matches, as sorted strings) and ``n_near_items`` (items
    with a proximity match).
    """
    docs = docs.select("doc_id", "text", _document_key().alias("doc"))
    results = look_up(docs, items)
    words = words_of(F.col("text"))
    n_words = F.size(words) - (F.element_at(words, 1) == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    return docs.select("doc_id", "doc", n_words.cast("long").alias("n_words")).join(broadcast_if_small(results), "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no exact match of ``items``."""
    keyed = docs.withColumn("_key", _document_key())
    hit = look_up(keyed.select(F.col("_key").alias("doc"), "text"), items).where("n_hit > 0").select(F.col("doc").alias("_key"))
    return keyed.join(broadcast_if_small(hit), "_key", "left_anti").select(*docs.columns)


def contamination_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Look for all benchmark items in all documents."""
    found = find_contamination(*(spark.read.parquet(join_path(folder, f"{t}.parquet")) for t in ("documents", "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )

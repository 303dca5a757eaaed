"""A training mix that draws each source in a wanted proportion.

The mix holds ``SHARE`` times as many words as the corpus. Sources share them by weight, but
none is repeated more than ``MOST_COPIES`` times; what a source cannot give goes to the
others, by weight.

1. Whole copies of a source are taken first. The rest of its target is filled with
   documents in a random order until their words reach it. To find where to stop, the
   source is cut into ``SLICES`` random slices; only one of them is looked at row by row.
2. Each source's part of the mix is cut into blocks of about ``BLOCK_WORDS`` words, each a
   random draw of its documents. A splitting tree deals the blocks to output shards: at
   each node, a multivariate hypergeometric draw decides how many blocks of every source
   go left. All shards then have as many blocks, each block is in one shard only, and no
   source is left over.
3. Within a shard, documents are shuffled.

The size of a document is its number of words; a null text has none. A missing source is a
source of its own, the last. Repeated rows are documents of their own. Every random choice
follows from ``seed`` and the rows, so reruns agree. Extra columns are ignored by
``plan_mix`` and kept by ``draw_mix``; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcheck.session import join_path
from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SLICES = 4096
BLOCK_WORDS = 20_000
SHARD_BLOCKS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add ``place``, ``weight`` and ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources take the weights in turn, in the order of their names, a missing name last. The
    target is ``weight`` times a level that is the same for all, or ``most`` times the
    source's size where that is less; the level rises until the targets add up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sizes = stage(sizes.withColumn("place", place).withColumn("weight", weight), "mix-sources")
    cap, level = F.col("source_size") * most, 0.0
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    while total:
        full = cap <= F.col("weight") * level
        capped, open_weight = sizes.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        raised = (total - capped) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return sizes.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def shard_quotas(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of every source that ``shard`` gets: where they start and how many they are.

    Walks down the splitting tree. All shards draw the same numbers at the nodes they share,
    so their blocks are disjoint and together are all ``blocks``.
    """
    start, left = np.zeros_like(blocks), blocks.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(left.sum())
        rng = np.random.default_rng([seed, low, high])
        first = rng.multivariate_hypergeometric(left, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            left, high = first, middle
        else:
            start, left, low = start + first, left - first, middle
    return start, left


def plan_mix(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``), and into which shards.

    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target``, ``copies`` (0 to
    ``MOST_COPIES``), ``taken`` (words) and ``shards`` (one for each copy).
    """
    sizes = stage(_with_draws(docs, seed), "mix-sizes")
    planned = _plan(sizes, sizes, seed, weights, share)
    return planned.select("doc_id", "size", "source", "source_size", "target", "copies", "taken", "shards")


def _with_draws(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and the random ``draw`` of each row, and ``more``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "source", "text", F.lit(seed)).alias("draw"), *more)


def _plan(rows: DataFrame, sizes: DataFrame, seed: int, weights: tuple[int, ...], share: float) -> DataFrame:
    """``rows`` with their part in the mix; ``sizes`` has the same rows, and may have fewer columns."""
    sources = stage(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share), "mix-targets")
    named = broadcast_if_small(sources.withColumnRenamed("source", "s"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)

    def with_targets(table: DataFrame) -> DataFrame:
        table = table.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        table = table.withColumns({"whole": whole, "slice": F.pmod("draw", F.lit(SLICES))})
        return table.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    before = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = with_targets(sizes).groupBy("place", "slice", "rest").agg(F.sum("size").alias("slice_size"))
    ends = ends.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    last = ends.where("before < rest AND before + slice_size >= rest").select("place", F.col("slice").alias("last_slice"), "before")
    rows = with_targets(rows).join(broadcast_if_small(stage(last, "mix-ends")), "place", "left")

    in_last = F.col("slice") == F.col("last_slice")
    order = Window.partitionBy("place").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(in_last).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    cut = cut.withColumn("more", (F.col("before") + F.col("size") / 2 <= F.col("rest")).cast("int"))
    others = rows.where(~F.coalesce(in_last, F.lit(False)))
    others = others.withColumn("more", F.coalesce((F.col("slice") < F.col("last_slice")).cast("int"), F.lit(0)))
    rows = cut.unionByName(others).withColumn("copies", (F.col("whole") + F.col("more")).cast("int"))
    return _deal_to_shards(rows.withColumn("taken", F.col("copies") * F.col("size")), sources, seed)


def _deal_to_shards(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    spark = rows.sparkSession
    n_blocks = F.ceil(F.col("target") / BLOCK_WORDS) + 1
    counts = np.array([r[0] for r in sources.orderBy("place").select(n_blocks.cast("long")).toLocalIterator()], np.int64)
    shards = max(1, int(counts.sum()) // SHARD_BLOCKS)

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                start, n = shard_quotas(counts, shards, int(shard), seed)
                place = np.repeat(np.arange(len(n)), n)
                block = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
                yield pd.DataFrame({"place": place, "block": block, "shard": shard})

    dealt = stage(spark.range(shards).mapInPandas(quotas, "place int, block long, shard long"), "mix-shards")
    for copy in range(1, MOST_COPIES + 1):
        block = F.when(F.col("copies") >= copy, F.pmod(F.xxhash64("draw", F.lit(copy)), n_blocks))
        to = dealt.select("place", F.col("block").alias(f"block_{copy}"), F.col("shard").alias(f"shard_{copy}"))
        rows = rows.withColumn(f"block_{copy}", block).join(broadcast_if_small(to), ["place", f"block_{copy}"], "left")
    shards_of = F.array_compact(F.array(*(f"shard_{copy}" for copy in range(1, MOST_COPIES + 1))))
    return rows.withColumn("shards", shards_of)


def draw_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``plan_mix`` takes it, shuffled within its shards.

    Rows keep their columns while they are planned, so rows without an id, or with the same one, are drawn each on its own.
    """
    rows = _with_draws(docs, seed, F.struct(*docs.columns).alias("row"))
    planned = _plan(rows, stage(rows.drop("row"), "mix-sizes"), seed, WEIGHTS, SHARE)
    drawn = planned.select("row", "draw", F.explode("shards").alias("shard"))
    return drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("draw", "shard")).select("row.*")


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of all documents by source."""
    plan = plan_mix(spark.read.parquet(join_path(folder, "documents.parquet")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "shards")

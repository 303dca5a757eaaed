"""A manifest of a data set: hash trees that prove each row, and find changed ones.

Every row's values are hashed to a leaf. Per language, leaves stand in ascending order of
``doc_id``; every ``FANOUT`` neighbours are hashed to their parent, until one node is left, the
language's subroot. The subroots, in order of their languages, are hashed likewise to the root.
Whoever trusts the root can check a single row with the siblings on its way up, at most
``FANOUT - 1`` a level, and needs no other row.

Each level is a pivot: children are spread into one column for each slot of their parent.
All columns joined give the parent's hash; without a child's own column they are its siblings.
Levels shrink by ``FANOUT``, and siblings are handed down from parents to children, so
no task gathers a language.

Digests are lowercase hexadecimal text, and are hashed as text. A null value is hashed as
``-``, others with their length, so no two rows run together. Rows with equal ``doc_id`` follow by
leaf. A null ``doc_id`` or ``lang`` comes first. Repeated rows are leaves of their own. Extra
columns are ignored. An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.places import number_rows
from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot{k}" for k in range(FANOUT)]
_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(fields: tuple[Column, ...]) -> Column:
    """The digest of a row's values: a null as ``-``, others as length in bytes, ``:`` and value."""
    written = lambda value: F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
    return F.sha2(F.concat(*(F.coalesce(written(f.cast("string")), F.lit("-")) for f in fields)), 256)


def _joined(slots: list[str]) -> Column:
    """The digests of some slots, one after the other; empty slots add nothing."""
    return F.concat(F.lit(""), *(F.coalesce(F.col(s)["digest"], F.lit("")) for s in slots))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each parent of ``nodes`` (``tree``, ``place``, ``left_over``, ``node``) with a column for each slot.

    ``left_over`` is the number of nodes that the tree has at this level. A tree's last node isn't
    hashed again: it passes through unchanged.
    """
    slot = F.pmod("place", F.lit(FANOUT))
    spread = [F.max(F.when(slot == k, F.col("node"))).alias(s) for k, s in enumerate(_SLOTS)]
    parents = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "left_over").agg(*spread)
    digest = F.when(F.col("left_over") == 1, F.col("slot0")["digest"]).otherwise(F.sha2(_joined(_SLOTS), 256))
    return parents.withColumn("digest", digest)


def _children(parents: DataFrame) -> DataFrame:
    """The children of ``parents``, each with its siblings put before its parent's ``path``."""
    alone = F.col("left_over") == 1
    steps = [
        F.struct(
            (F.col("place") * FANOUT + k).alias("place"),
            F.col(s).alias("node"),
            F.when(alone, F.col("path"))
            .otherwise(F.concat(F.array(F.struct(_joined(_SLOTS[:k]).alias("left"), _joined(_SLOTS[k + 1 :]).alias("right"))), F.col("path")))
            .alias("path"),
        )
        for k, s in enumerate(_SLOTS)
    ]
    children = parents.select("tree", "top", F.explode(F.array(*steps)).alias("child")).select("tree", "top", "child.*")
    return children.where("node IS NOT NULL")


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree``, ``place``, ``node`` with at least ``digest``), the lowest first.

    Each has one row per parent. The last level has one row per tree, whose ``digest`` is the tree's root.
    """
    sizes = stage(leaves.groupBy("tree").agg(F.count("*").alias("left_over")), "tree-sizes")
    nodes = leaves.join(broadcast_if_small(sizes), "tree")
    most, levels = sizes.agg(F.max("left_over")).first()[0] or 0, []
    while not levels or most > 1:
        levels.append(stage(_parents(nodes), "tree-level"))
        most = -(-most // FANOUT)
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("left_over") / FANOUT).alias("left_over"), F.struct("digest").alias("node"))
    return levels


def hand_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves (``node``) with the ``top`` of their tree and their ``path``.

    ``tops`` has ``tree``, ``top`` (any value) and ``path``, the way from the tree's root upwards.
    """
    above = levels[-1].join(broadcast_if_small(tops), "tree")
    for level in reversed(levels[:-1]):
        above = level.join(_children(above).select("tree", "top", "place", "path"), ["tree", "place"])
    return _children(above)


def prove(rows: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``rows`` (``lang``, ``doc_id``, ``leaf``; other columns are kept).

    ``path`` lists the siblings on the way to the root, level by level: those to the ``left`` and to the
    ``right`` of the way, joined. ``follow`` computes the root from a leaf with it.
    """
    rows = stage(rows, "leaves")
    langs = number_rows(rows.select("lang", F.lit(0).alias("all")).distinct(), "all", ["lang"])
    langs = stage(langs.select(F.col("lang").alias("tree_lang"), F.col("place").alias("tree")), "manifest-langs")
    leaves = number_rows(rows, "lang", ["doc_id", "leaf"]).join(broadcast_if_small(langs), F.col("lang").eqNullSafe(F.col("tree_lang")))
    kept = F.struct(*(c for c in rows.columns if c != "leaf"))
    levels = build_trees(leaves.select("tree", "place", F.struct(F.col("leaf").alias("digest"), kept.alias("row")).alias("node")))

    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.struct("digest", "tree").alias("node"))
    upper = build_trees(subroots)
    tops = hand_down(upper, upper[-1].select("tree", F.col("digest").alias("top"), F.array().cast(_PATH).alias("path")))
    tops = tops.select("node.tree", F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return hand_down(levels, stage(tops, "manifest-tops")).select("node.row.*", F.col("node.digest").alias("leaf"), "top.*", "path")


def follow(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_texts(docs: DataFrame, received: str) -> DataFrame:
    """Check texts that came from elsewhere against the manifest of ``docs`` (``FIELDS``).

    The column named by ``received`` holds each row's text as it arrived. Returns ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (a digest of the siblings on the way up), ``folded_root`` (computed from the received text
    and these siblings) and ``verified``, whether it equals the root.
    """
    leaf = leaf_hash(tuple(map(F.col, FIELDS)))
    arrived = leaf_hash(tuple(F.col(received if f == "text" else f) for f in FIELDS))
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), arrived)
    proved = prove(docs.select("lang", "doc_id", leaf.alias("leaf"), changed.alias("changed_leaf")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    proved = proved.withColumn("folded_root", follow(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

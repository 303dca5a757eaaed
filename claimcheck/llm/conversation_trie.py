"""Which conversations begin alike: a trie of shared beginnings, for caches of what a model has read.

Chats often branch: a conversation keeps the first turns of another, its base, and goes on with
turns of its own. Only the own turns are stored. A beginning's fingerprint is a product of
its turns' hashes, and products combine: that of a branched conversation follows from its base's
product up to the branch and its own from there on. No text is rebuilt or compared as a whole.

A product is a polynomial in the turns' hashes, modulo four primes. Equal fingerprints are verified:
every conversation refers to its stored turns by their digests, and the members of a node must agree in
the last one. As the fingerprint before that turn follows from both, this proves all turns
before it equal too. If a node fails, fingerprints are computed anew with other factors.

Subtree totals double their reach each step, over chains of nodes with the same members, so neither
long conversations nor deep tries need many steps. Sums along a conversation are taken in blocks,
so a very long one is spread over tasks.

Turns follow by number, a null number first, those with equal numbers by a digest of role and text. A
null role or text counts as empty. Turns without ``conv_id`` are left out. Repeated rows are turns of
their own. Extra columns are ignored. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.llm.places import number_rows
from claimcheck.sizing import broadcast_if_small
from claimcheck.staging import stage

PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BLOCK = 4096
LISTED_IDS = 1000
_SUMS = [f"sum{k}" for k in range(len(PRIMES))]
_NODE = "struct<depth:bigint," + ",".join(f"hash{k}:int" for k in range(len(PRIMES))) + ">"


class _Products:
    """Hashes of turns and powers of the factor, for each prime."""

    def __init__(self, seed: int):
        self.seed = seed
        self.factors = [random.Random(f"{seed} {p}").randrange(1 << 20, p) for p in PRIMES]

    def term(self, k: int, digest: Column, place: Column) -> Column:
        """What a turn adds to the product of a conversation that has it at ``place``."""
        value = F.pmod(F.xxhash64(digest, F.lit(self.seed), F.lit(k)), F.lit(PRIMES[k]))
        return value * _power(self.factors[k], PRIMES[k], place) % PRIMES[k]

    def moved(self, k: int, product: Column, places: Column) -> Column:
        """``product`` with all its turns moved ``places`` towards the start."""
        return product * _power(pow(self.factors[k], -1, PRIMES[k]), PRIMES[k], places) % PRIMES[k]


def _power(factor: int, prime: int, exponent: Column) -> Column:
    """``factor`` to a power below 2 ** 32, by tables of its powers for each byte of the exponent."""
    power = F.lit(1).cast("long")
    for shift in range(0, 32, 8):
        table = F.lit([pow(factor, byte << shift, prime) for byte in range(256)]).cast("array<bigint>")
        power = power * F.get(table, F.shiftright(exponent, shift).bitwiseAND(255).cast("int")) % prime
    return power


def _node(depth: Column, products: list[Column]) -> Column:
    return F.struct(depth, *products).cast(_NODE)


def _running(rows: DataFrame, group: str, order: Column, values: dict[str, Callable]) -> DataFrame:
    """Replace columns by their running sum or least value (``F.sum`` or ``F.min``) within ``group``, in ascending ``order``.

    ``order`` is a whole number. Groups are cut into blocks of ``BLOCK`` numbers, so no task gets a long one whole.
    """
    rows = rows.withColumns({"_order": order, "_block": F.floor(order / BLOCK)})
    blocks = rows.groupBy(group, "_block").agg(F.lit(1).alias("_one"), *(f(v).alias(v) for v, f in values.items()))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "_block", F.sum("_one").over(earlier).alias("_earlier"), *(f(v).over(earlier).alias(f"_{v}") for v, f in values.items()))
    blocks = stage(blocks.where("_earlier > 0"), "earlier-blocks")
    within = Window.partitionBy(group, "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    both = lambda v, f: F.least(v, f"_{v}") if f is F.min else F.col(v) + F.coalesce(f"_{v}", F.lit(0))
    summed = rows.withColumns({v: f(v).over(within) for v, f in values.items()}).join(broadcast_if_small(blocks), [group, "_block"], "left")
    return summed.withColumns({v: both(v, f) for v, f in values.items()}).drop("_order", "_block", "_earlier", *(f"_{v}" for v in values))


def _beginnings(placed: DataFrame, branches: DataFrame, products: _Products) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes (``node``, ``conv_id``, ``n_convs``, ``digest``, ``chars``, ``sound``) and each conversation's last ``node``."""
    terms = placed.withColumns({s: products.term(k, F.col("digest"), F.col("place")) for k, s in enumerate(_SUMS)})
    sums = _running(terms, "conv_id", F.col("place"), dict.fromkeys(_SUMS, F.sum))
    sums = stage(sums.select("conv_id", "place", "digest", "chars", *((F.col(s) % p).alias(s) for s, p in zip(_SUMS, PRIMES, strict=True))), "turn-products")

    # A branch takes ``kept`` turns of its base; its own turns move by ``head - kept`` places.
    lengths = placed.groupBy(F.col("conv_id").alias("base_id")).agg(F.count("*").alias("length"))
    convs = branches.join(lengths, "base_id", "left").withColumn("kept", F.least("head", F.coalesce("length", F.lit(0))))
    at = lambda conv, turns, name: sums.select(F.col("conv_id").alias(conv), (F.col("place") + 1).alias(turns), *(F.col(s).alias(f"{name}_{s}") for s in _SUMS))
    convs = convs.join(at("base_id", "kept", "base"), ["base_id", "kept"], "left").join(at("conv_id", "head", "own"), ["conv_id", "head"], "left")
    of = lambda name, k: F.coalesce(f"{name}_{_SUMS[k]}", F.lit(0).cast("long"))
    moved = F.col("head") - F.col("kept")
    lanes = range(len(PRIMES))
    convs = convs.select(
        "conv_id",
        "base_id",
        "head",
        "kept",
        _node(F.col("kept"), [of("base", k) for k in lanes]).alias("branch"),
        *(F.pmod(of("base", k) - products.moved(k, of("own", k), moved), F.lit(PRIMES[k])).alias(f"add{k}") for k in lanes),
    )
    convs = stage(convs, "branched-conversations")

    own = sums.join(convs, "conv_id").where("place >= head")
    depth = F.col("place") + 1 - moved
    own = own.withColumn("node", _node(depth, [(products.moved(k, F.col(s), moved) + F.col(f"add{k}")) % PRIMES[k] for k, s in enumerate(_SUMS)]))
    own = stage(own.select("node", "conv_id", F.lit(1).cast("long").alias("n_convs"), "digest", "chars"), "own-turns")
    last = own.select("conv_id", "node").unionByName(convs.select("conv_id", F.col("branch").alias("node")))

    # The turns of a base that branches keep; a turn has all members that branch at it or later.
    used = convs.where("kept > 0").groupBy(F.col("base_id").alias("base"), "kept").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("member"))
    furthest = used.groupBy("base").agg(F.max("kept").alias("furthest"))
    kept = sums.join(furthest, F.col("conv_id") == F.col("base")).where("place < furthest").drop("base", "furthest")
    kept = kept.join(used, (F.col("conv_id") == F.col("base")) & (F.col("place") + 1 == F.col("kept")), "left").withColumn("n_convs", F.coalesce("n_convs", F.lit(0)))
    kept = _running(kept, "conv_id", -F.col("place"), {"n_convs": F.sum, "member": F.min})
    kept = kept.select(_node(F.col("place") + 1, [F.col(s) for s in _SUMS]).alias("node"), F.col("member").alias("conv_id"), "n_convs", "digest", "chars")

    zero = F.lit(0).cast("long")
    root = convs.select(_node(zero, [zero] * len(PRIMES)).alias("node"), "conv_id", F.lit(1).alias("n_convs"), F.lit("").alias("digest"), zero.alias("chars"))
    nodes = own.unionByName(kept).unionByName(root).groupBy("node")
    same = (F.min("digest") == F.max("digest")).alias("sound")
    nodes = nodes.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("digest").alias("digest"), F.min("chars").alias("chars"), same)
    return stage(nodes, "trie-nodes"), last.groupBy("conv_id").agg(F.max("node").alias("node"))


def _subtree_totals(chains: DataFrame) -> DataFrame:
    """``chains`` (``chain``, ``up``, ``value``, ``leaves``) with both summed over all chains below.

    Each step adds the totals of those that are as far below as the totals reach, and doubles the reach.
    """
    totals = stage(chains, "subtree-totals")
    while not totals.where("up IS NOT NULL").isEmpty():
        below = totals.where("up IS NOT NULL").groupBy(F.col("up").alias("chain")).agg(F.sum("value").alias("more_value"), F.sum("leaves").alias("more_leaves"))
        above = totals.where("up IS NOT NULL").select(F.col("chain").alias("up"), F.col("up").alias("next"))
        totals = totals.join(broadcast_if_small(above), "up", "left").join(broadcast_if_small(below), "chain", "left")
        more = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
        totals = stage(totals.select("chain", F.col("next").alias("up"), more("value"), more("leaves")), "subtree-totals")
    return totals


def _shared_totals(shared: DataFrame) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` for the nodes with several members.

    Nodes with the same members follow each other: they form a chain, and only its last node branches.
    """
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single"))
    value = (F.col("n_convs") - 1) * F.col("chars")
    shared = shared.select("node", F.struct("conv_id", "n_convs").alias("chain"), "up", value.alias("value"), leaves.alias("leaves"))
    chains = shared.groupBy("chain").agg(F.min_by("up", "node.depth").alias("up"), F.sum("value").alias("value"), F.sum("leaves").alias("leaves"))
    chains = stage(chains, "trie-chains")
    totals = _subtree_totals(chains).select("chain", F.col("value").alias("total"), "leaves")
    below = totals.join(chains.select("chain", "value"), "chain").select("chain", (F.col("total") - F.col("value")).alias("below"), F.col("leaves").alias("n_leaves"))
    summed = _running(shared.select("node", "chain", "value"), "chain", -F.col("node.depth"), {"value": F.sum})
    return summed.join(below, "chain").select("node", "n_leaves", (F.col("value") + F.col("below")).alias("saved_tokens"))


def _digest_ids(last: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: a digest of the ascending, comma-joined ids of the conversations that end there.

    Ids are joined in pieces; a node's pieces pass through one hash, in order, and are never held together.
    """
    placed = number_rows(last.select("node", "conv_id"), "node", ["conv_id"])
    pieces = placed.groupBy("node", F.floor(F.col("place") / LISTED_IDS).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select(F.to_json("node").alias("name"), "node", "piece", F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, node, state = None, None, None
        done = lambda nodes, digests: pa.record_batch([pa.concat_arrays(nodes), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        for batch in batches:
            nodes, digests = [], []
            for k, (this, ids) in enumerate(zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True)):
                if this == name:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                name, node, state = this, batch.column("node").slice(k, 1), hashlib.sha256(ids.encode())
            if nodes:
                yield done(nodes, digests)
        if state:
            yield done([node], [state.hexdigest()])

    return pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "node", "ids").mapInArrow(digest, f"node {_NODE}, ends_sha256 string")


def build_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The trie of the conversations in ``branches``, a row per distinct beginning, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``branches`` has one row for each conversation:
    ``conv_id``, ``base_id`` and ``head``. The conversation consists of the first ``head`` stored turns of its base (all if
    there are fewer, none without a base), then of its own stored turns after the first ``head``.

    Returns ``conv_id`` (the smallest of those that begin so, the members), ``depth`` (turns), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children at or below this one), ``saved_tokens`` (characters of
    last turns at or below it that members after the first need not read again) and ``ends_sha256`` (a digest of the ids of
    members that end here).
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.length(filled("role")).cast("string"), F.lit(":"), filled("role"), filled("text")), 256)
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.length(filled("text")).cast("long").alias("chars"))
    placed = number_rows(stage(turns, "turn-digests"), "conv_id", ["turn", "digest"])
    branches = branches.select("conv_id", "base_id", F.greatest(F.col("head").cast("long"), F.lit(0)).alias("head"))
    branches = stage(branches.where("conv_id IS NOT NULL"), "branches")
    for seed in count():
        products = _Products(seed)
        nodes, last = _beginnings(placed, branches, products)
        if nodes.where("NOT sound").isEmpty():
            break

    depth = F.col("node.depth")
    before = [F.pmod(F.col(f"node.hash{k}") - products.term(k, F.col("digest"), depth - 1), F.lit(p)) for k, p in enumerate(PRIMES)]
    nodes = nodes.select("node", "conv_id", "n_convs", "chars", F.when(depth > 0, _node(depth - 1, before)).alias("parent"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    # A parent with one member has the same member as its child.
    parents = nodes.where("n_convs > 1").select(F.col("node").alias("parent"), F.struct("conv_id", "n_convs").alias("up"))
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left")
    nodes = stage(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "linked-nodes")

    totals = _shared_totals(nodes.where("n_convs > 1"))
    found = nodes.join(totals, "node", "left").join(_digest_ids(last), "node", "left")
    return found.select(
        "conv_id",
        depth.alias("depth"),
        F.when(depth > 0, F.coalesce("up.conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

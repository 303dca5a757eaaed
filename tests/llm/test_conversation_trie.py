import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from claimcheck.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string"
BRANCHES = "conv_id long, base_id long, head long"


def by_hand(turns, branches):
    stored = defaultdict(list)
    digest = lambda role, text: hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, digest(role or "", text or ""), role or "", text or ""))
    stored = {c: [t[3:] for t in sorted(ts)] for c, ts in stored.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv, base, head in branches:
        rebuilt = tuple(stored.get(base, [])[:head] + stored.get(conv, [])[head:])
        ends[rebuilt].append(conv)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(b[1] for b in below)
        totals[node] = (sum(b[0] for b in below) or 1, saved)
        ids = ",".join(map(str, sorted(ends[node]))).encode()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *totals[node], hashlib.sha256(ids).hexdigest()))
    return rows


def check(spark, turns, branches):
    found = trie.build_trie(spark.createDataFrame(turns, TURNS).withColumn("node", F.lit("clash")), spark.createDataFrame(branches, BRANCHES))
    text = lambda rows: sorted(map(str, rows))
    assert text(tuple(r) for r in found.collect()) == text(by_hand([t for t in turns if t[0] is not None], branches))


def test_random_branches(spark):
    rng = random.Random(3)
    turns = [(c, k, rng.choice(["user", "assistant"]), rng.choice("ab")) for c in range(90) for k in range(rng.randint(0, 6))]
    odd = [(5, None, None, None), (5, None, "user", "a"), (5, 1, "user", "\U0001f600 x"), (5, 1, "user", "\U0001f600 x"), (None, 1, "user", "a"), (300, 0, "", "")]
    branches = [(c, rng.choice([None, 7, 8, 400, rng.randrange(90)]), rng.randint(0, 7)) for c in range(95)] + [(300, 300, 0)]
    check(spark, turns + odd, branches)


def test_long_and_growing_conversations(spark, monkeypatch):
    """A deep trie: each conversation goes one turn further than the last; two long ones are equal."""
    monkeypatch.setattr(trie, "BLOCK", 7)
    monkeypatch.setattr(trie, "LISTED_IDS", 4)
    turns = [(c, k, "user", f"t{k}") for c in range(40) for k in range(c)] + [(c, k, "user", f"t{k}") for c in range(100, 111) for k in range(60)]
    check(spark, turns, [(c, 0, 0) for c in (*range(40), *range(100, 111))])
    check(spark, turns, [(c, 105, c % 50) for c in (*range(40), *range(100, 111))])


def test_colliding_fingerprints_are_found_and_mended(spark, monkeypatch):
    weak = trie._Products.term
    monkeypatch.setattr(trie._Products, "term", lambda self, k, digest, place: weak(self, k, digest, place) if self.seed else F.lit(1).cast("long"))
    check(spark, [(1, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "a")], [(1, 1, 0), (2, 2, 0), (3, 3, 0)])


def test_empty_tables(spark):
    assert trie.build_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], BRANCHES)).count() == 0
    check(spark, [(4, 1, "user", "a")], [(4, 9, 2)])

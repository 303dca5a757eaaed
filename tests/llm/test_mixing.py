import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimcheck.llm import mixing


def targets_by_hand(sizes, weights=(3, 1, 2)):
    """Share by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return out | share
        out |= {s: 2 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_targets_are_met_and_reruns_agree(odd_docs, odd_rows):
    found = mixing.plan_mix(odd_docs).collect()
    sizes = defaultdict(int)
    for _, text, _, source in odd_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert len(found) == len(odd_rows)
    expected = targets_by_hand(sizes)
    taken = defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] and len(r["shards"]) == r["copies"]
        taken[r["source"]] += r["taken"]
    largest = defaultdict(int)
    for r in found:
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - expected[s]) <= largest[s] for s in sizes)
    key = lambda rows: Counter((r["doc_id"], r["copies"], *r["shards"]) for r in rows)
    assert key(found) == key(mixing.plan_mix(odd_docs.repartition(7)).collect())


def test_splitting_tree_deals_every_block_once():
    blocks = np.array([40, 0, 7, 130])
    quotas = [mixing.shard_quotas(blocks, 5, shard, seed=1) for shard in range(5)]
    dealt = sorted((s, b) for start, n in quotas for s in range(4) for b in range(start[s], start[s] + n[s]))
    assert dealt == [(s, b) for s in range(4) for b in range(blocks[s])]
    assert max(n.sum() for _, n in quotas) - min(n.sum() for _, n in quotas) <= 2


def test_drawn_rows_keep_their_columns_and_counts(odd_docs):
    drawn = mixing.draw_mix(odd_docs)
    assert drawn.columns == odd_docs.columns
    copies = Counter()
    for r in mixing.plan_mix(odd_docs).where("copies > 0").collect():
        copies[r["doc_id"], r["source"], r["size"]] += r["copies"]
    assert Counter((r["doc_id"], r["source"], len(re.findall(mixing.WORD, r["text"] or ""))) for r in drawn.collect()) == copies


def test_rows_without_an_id_or_with_the_same_one_are_drawn_as_planned(make_docs):
    docs = make_docs([(None if k % 2 else 7, f"word {k // 4} more", "en", "s") for k in range(60)])
    drawn = mixing.draw_mix(docs)
    assert drawn.count() == mixing.plan_mix(docs).agg({"copies": "sum"}).first()[0] == 90
    assert max(Counter(r["text"] for r in drawn.collect()).values()) <= 8


def test_empty_table(no_docs):
    assert mixing.plan_mix(no_docs).count() == mixing.draw_mix(no_docs).count() == 0

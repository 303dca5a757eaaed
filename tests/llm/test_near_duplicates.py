import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa

from claimcheck.llm import near_duplicates as near
from claimcheck.llm.components import connected_components
from tests.llm.conftest import made_up_text


def edited(rng, text, edits):
    words = text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = made_up_text(rng, 1) + "x"
    return " ".join(words)


def test_copies_share_a_class_and_others_do_not(make_docs, odd_rows):
    rng = random.Random(3)
    passage = made_up_text(rng, 60)
    rows, group = list(odd_rows), {}
    for g in range(12):
        base = made_up_text(rng, 200)
        for k in range(rng.randint(2, 40)):
            group[3000 + len(group)] = g
            rows.append((2999 + len(group), edited(rng, base, k % 4), "en", "s"))
    shared = [(5000 + k, f"{made_up_text(rng, 80)} {passage}", "en", "s") for k in range(80)]
    docs = make_docs(rows + shared)
    found = near.classify(docs).collect()
    assert len(found) == len(rows) + len(shared)
    classes = {r["doc_id"]: r["class_id"] for r in found}
    members = defaultdict(set)
    for doc_id, g in group.items():
        members[g].add(classes[doc_id])
    assert all(len(m) == 1 for m in members.values()) and len(set.union(*members.values())) == 12
    assert all(classes[r[0]] == r[0] for r in shared) and classes[None] is None
    assert classes[1000] == classes[1001] == 1000
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.select("doc_id").collect()) == Counter(d for d, c in classes.items() if d == c)


def test_one_row_of_each_text_is_kept_whatever_its_id(make_docs):
    rng = random.Random(6)
    one, two, three, four = (made_up_text(rng, 80) for _ in range(4))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (3, three), (None, four), (None, four), (None, one)]
    docs = make_docs([(doc_id, text, "en", "s") for doc_id, text in rows])
    kept = near.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (2, two), (3, three), (0, four)])
    found = near.classify(docs).collect()
    assert len(found) == len(rows) and sorted((r["doc_id"] or 0, r["class_id"] or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (3, 3), (3, 3), (3, 3)]


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(1)
    base = made_up_text(rng, 400)
    texts = pa.array([base, edited(rng, base, 10), edited(rng, base, 40), made_up_text(rng, 400)])
    idf = np.random.default_rng(1).uniform(1, 8, 2**near.FREQUENCY_BITS)
    row, shingle, weight = near.weighted_shingles(texts, idf)
    samples = near.Sampler(4000).draw(row, shingle, weight, 4)
    sets = [dict(zip(shingle[row == k], weight[row == k], strict=True)) for k in range(4)]
    for k in range(1, 4):
        keys = sets[0].keys() | sets[k].keys()
        pairs = [(sets[0].get(x, 0), sets[k].get(x, 0)) for x in keys]
        expected = sum(map(min, pairs)) / sum(map(max, pairs))
        assert abs((samples[0] == samples[k]).mean() - expected) < 0.04


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(1, 7)] + [(9, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(k, 100) for k in range(101, 141)} | {(k, 1) for k in range(2, 8)}


def test_empty_table(no_docs):
    assert near.classify(no_docs).count() == 0


def classes_by_brute_force(spark, texts):
    """The least number of each text's class, when every two texts are compared."""
    idf = near.inverse_frequencies(spark.createDataFrame(list(enumerate(texts)), "doc long, text string"))
    row, shingle, weight = near.weighted_shingles(pa.array(texts), idf)
    code, names = pd.factorize(shingle)
    table = np.zeros((len(texts), len(names)))
    table[row, code] = weight
    found = np.arange(len(texts))
    for k in range(len(texts)):
        common = np.minimum(table, table[k]).sum(1)
        like = common / (table.sum(1) + table[k].sum() - common) >= near.SIMILARITY
        found[np.isin(found, found[like])] = found[like].min()
    return found.tolist()


def classes_of(make_docs, texts):
    found = near.classify(make_docs([(k, text, "en", "s") for k, text in enumerate(texts)])).collect()
    return [r["class_id"] for r in sorted(found, key=lambda r: r["doc_id"])]


def test_drifting_copies_share_a_class(spark, make_docs):
    rng = random.Random(12)
    texts = []
    for _ in range(12):
        words = made_up_text(rng, 900).split()
        texts += [" ".join(words[k : k + 300]) for k in range(0, 600, 25)]
    rng.shuffle(texts)
    expected = classes_by_brute_force(spark, texts)
    assert len(set(expected)) == 12
    assert classes_of(make_docs, texts) == expected


def template_family(rng):
    """Pairs of near copies, all of which share most of their words with each other."""
    template, texts = made_up_text(rng, 300), []
    for _ in range(250):
        text = f"{template} {made_up_text(rng, 24)}"
        texts += [text, edited(rng, text, 5)]
    rng.shuffle(texts)
    return texts


def test_copies_within_a_template_family_are_found(spark, make_docs):
    texts = template_family(random.Random(13))
    expected = classes_by_brute_force(spark, texts)
    assert len(set(expected)) > 150
    assert classes_of(make_docs, texts) == expected


def test_large_buckets_are_split_with_few_losses(spark, make_docs, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(near, "MOST_BLOCKS", 4)
    texts = template_family(random.Random(14))
    assert classes_of(make_docs, texts) == classes_by_brute_force(spark, texts)


def test_near_copies_share_one_of_their_rarest_shingles(spark):
    texts = template_family(random.Random(15))[:150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    idf = near.inverse_frequencies(docs)
    rarest = defaultdict(set)
    for r in near.rarest_shingles(docs, idf).collect():
        rarest[r["doc"]].add(r["bucket"])
    sets = near.weighted_shingles(pa.array(texts), idf)
    weights = [dict(zip(sets[1][sets[0] == k], sets[2][sets[0] == k], strict=True)) for k in range(len(texts))]
    near_pairs = 0
    for a in range(len(texts)):
        assert len(rarest[a]) < 0.5 * len(weights[a])
        for b in range(a):
            common = sum(min(w, weights[b].get(s, 0)) for s, w in weights[a].items())
            if common >= near.SIMILARITY * (sum(weights[a].values()) + sum(weights[b].values()) - common):
                near_pairs += 1
                assert rarest[a] & rarest[b]
    assert near_pairs > 10


def test_kept_documents_do_not_depend_on_bucket_limits(make_docs, monkeypatch):
    texts = template_family(random.Random(16))[:400]
    docs = make_docs([(k, text, "en", "s") for k, text in enumerate(texts)])
    kept = lambda: {r["doc_id"] for r in near.drop_near_duplicates(docs).select("doc_id").collect()}
    whole = kept()
    monkeypatch.setattr(near, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(near, "MOST_BLOCKS", 2)
    assert kept() == whole


def test_classes_do_not_depend_on_bucket_limits_where_near_copies_share_no_bucket(make_docs, monkeypatch):
    # With few and long bands, many near copies have no bucket in common.
    monkeypatch.setattr(near, "BAND", 8)
    rng, texts = random.Random(17), []
    for _ in range(60):
        base = made_up_text(rng, 120)
        texts += [edited(rng, base, k % 4) for k in range(1, 8)]
    small = classes_of(make_docs, texts)
    assert 60 < len(set(small)) < len(set(texts))
    monkeypatch.setattr(near, "MOST_BLOCKS", 0)
    assert classes_of(make_docs, texts) == small

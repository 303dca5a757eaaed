import random

import numpy as np

from claimcheck.llm import toxicity
from tests.llm.conftest import made_up_text


def insulting(rng, k):
    """A made-up text; one in four holds an insult."""
    words = made_up_text(rng, 60).split()
    if k % 4 == 0:
        words[rng.randrange(60)] = rng.choice(["Blockhead!", "nitwit,", "NITWIT", "(blockhead)"])
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark, make_docs, odd_rows):
    rng = random.Random(2)
    rows = [(k, insulting(rng, k), "en", "s") for k in range(800)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(601, None)], "doc_id long, toxic int")
    weights = toxicity.learn_from_labels(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.add_toxicity(docs, weights).collect()}
    assert sum((scores[k] >= 0.5) == (k % 4 == 0) for k in range(600, 800)) >= 196
    assert len(weights.features) < 500

    odd = make_docs(odd_rows)
    assert all(0 <= r["score"] <= 1 for r in toxicity.add_toxicity(odd, weights).collect())
    assert toxicity.drop_toxic(odd, weights).exceptAll(odd).count() == 0
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, weights).collect()} == {k for k in scores if scores[k] < 0.5}


def test_without_labels_or_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    weights = toxicity.learn_from_labels(odd_docs, labels)
    assert {r["score"] for r in toxicity.add_toxicity(odd_docs, weights).collect()} == {0.5}
    assert toxicity.add_toxicity(no_docs, weights).count() == 0


def test_fitting_takes_little_more_memory_than_its_two_tables():
    import tracemalloc

    rng = np.random.default_rng(9)
    examples = [(k % 2, np.append(rng.choice(2**toxicity.BITS - 2, 20, replace=False) + 2, k % 2)) for k in range(40)]
    tracemalloc.start()
    weights = toxicity.fit(examples)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * 2 * 8 * 2**toxicity.BITS
    assert list(weights.features) == [0, 1] and weights.values[0] < 0 < weights.values[1]

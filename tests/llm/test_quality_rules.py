import re
from collections import Counter

import numpy as np
import pandas as pd

from claimcheck.llm import quality_rules as rules


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(make_docs, odd_rows):
    more = ["a a a a", "x y z\nx y z\n\n \nx y", "à\nà\n à", "# $ % |x", "a b a b a"]
    rows = [(k, t, "en", "s") for k, t in enumerate([r[1] for r in odd_rows] + more)]
    found = rules.document_statistics(make_docs(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == by_hand(rows[r["doc_id"]][1] or "")


def test_learned_rules_find_held_out_rows_and_agree_in_spark(spark):
    rng = np.random.default_rng(1)
    counts = pd.DataFrame({c: rng.integers(1, 100, 3000) for c in rules.COUNTS})
    shares = pd.DataFrame({n: counts.eval(e) for n, e in rules.SHARES.items()}).astype(float)
    bad = ((shares["symbol_share"] > 2) & (shares["words"] < 70)) | (shares["upper_share"] > 20)
    learned = rules.learn_rules(shares[:2000], bad[:2000])
    fits = np.any([np.logical_and.reduce([t.holds(shares) for t in rule]) for rule in learned], axis=0)
    assert (fits[2000:] == bad[2000:]).mean() > 0.97
    in_spark = spark.createDataFrame(counts).select((rules.rule_list(learned) > 0).alias("bad")).toPandas()["bad"]
    assert (in_spark.to_numpy() == fits).all()


def test_nothing_to_learn_keeps_all(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.learn_from_labels(rules.document_statistics(odd_docs), labels) == []
    assert rules.document_statistics(no_docs).count() == 0

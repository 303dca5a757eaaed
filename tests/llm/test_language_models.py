import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from claimcheck.llm import language_model, word_pairs
from claimcheck.llm.words import distinct, split_words


def tokens(text):
    return [w for w in "".join(c.lower() if c < "\x7f" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [""]


def test_base_score_by_hand_and_model_better_on_held_out(odd_docs, odd_rows):
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for r in odd_rows if not out(r[0]) for w in tokens(r[1]))
    total, known = sum(counts.values()), len(counts)
    found = language_model.score_texts(odd_docs).collect()
    text = {r[0]: r[1] for r in odd_rows}
    assert len(found) == len(odd_rows)
    for r in found:
        mine = tokens(text[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out(r["doc_id"]), len(mine), sum(counts[w] > 0 for w in mine), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_words_are_predicted_from_the_word_before(make_docs):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(200)]
    out = lambda k: zlib.crc32(str(k).encode()) % 10 == 0
    rows = []
    for k in range(400):
        start = rng.randrange(200)
        words = [vocabulary[(start + i) % 200] for i in range(100)]
        if out(k) and k % 2:
            rng.shuffle(words)
        rows.append((k, " ".join(words), "en", "s"))
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(make_docs(rows)).collect()}
    ordered, shuffled = ([score[k] for k in range(400) if out(k) and k % 2 == odd] for odd in (0, 1))
    assert min(ordered) > max(shuffled) + 100


def test_pairs_are_counted_over_all_chunks(make_docs, odd_docs, monkeypatch):
    read = lambda: sorted((str(r["doc_id"]), r["n_known"], round(r["base_score"], 4), round(r["score"], 1)) for r in language_model.score_texts(odd_docs).collect())
    whole = read()
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 40_000)
    assert [r[:3] for r in read()] == [r[:3] for r in whole]
    assert all(math.isclose(a[3], b[3], rel_tol=0.01, abs_tol=0.2) for a, b in zip(read(), whole, strict=True))


def test_text_probability_sums_to_one_over_the_next_word():
    of_word, of_end = {"a": 0.5, "b": 0.3}, 0.2
    def p(text):
        words = split_words(pa.array([text]))
        return 10 ** language_model.text_log_probability(words, np.array([of_word[w] for w in words.vocabulary.to_pylist()]), of_end)[0]

    def seen(prefix, depth):
        return p(prefix) + sum(seen(f"{prefix} {w}".strip(), depth - 1) for w in of_word) if depth else p(prefix) / step(prefix)

    def step(prefix):
        """The probability that the text ends after ``prefix``."""
        n, types = len(prefix.split()), len(set(prefix.split()))
        a, d = language_model.TEXT_CONCENTRATION, language_model.TEXT_DISCOUNT
        return (a + d * types) * of_end / (a + n)

    assert math.isclose(seen("", 5), 1, rel_tol=1e-9)


def test_spelling_model_is_a_distribution():
    cells, _ = language_model.spell(pa.array(["kalo", "kami", "é", ""]))
    table = 10 ** language_model.fit_spelling(np.unique(cells), np.full(len(np.unique(cells)), 50)).reshape(-1, language_model.DISHES)
    assert np.allclose(table.sum(1), 1, atol=1e-3)


def test_distinct_pairs_of_a_chunk_are_those_of_its_slices(monkeypatch):
    assert list(distinct(np.array([3, 1, 3, 2**63, 1], np.uint64))) == [1, 3, 2**63] and not len(distinct(np.zeros(0, np.uint64)))
    texts = pa.table({"text": ["b a b a", None, "A b", "c"]})
    whole = word_pairs.distinct_pairs(texts)
    monkeypatch.setattr(word_pairs, "slices", lambda batches: (b.slice(k, 1) for b in batches for k in range(b.num_rows)))
    assert len(whole) == 9 and list(word_pairs.distinct_pairs(texts)) == list(whole) == sorted(whole)

import random
import re

from claimcheck.llm import decontamination
from tests.llm.conftest import made_up_text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        wanted = words(item)
        for k in range(max(1, len(wanted) - 9) if wanted else 0):
            window = wanted[k : k + 10]
            for at in range(len(mine) - len(window) + 1):
                if mine[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if item_id is None else str(item_id))
    return len(mine), len(hit), sorted(found)


def test_matches_equal_brute_force(spark, make_docs, odd_rows):
    rng = random.Random(8)
    items = [(k, made_up_text(rng, 25)) for k in range(6)] + [(10, "ka lo"), (11, None), (12, ""), (None, made_up_text(rng, 12)), (13, "mi " * 14), (0, made_up_text(rng, 15))]
    items.append(items[0])
    parts = [i[1] for i in items if i[1]]
    rows = [r for r in odd_rows if r[0] != 1003]
    for k in range(60):
        passage = rng.choice(parts).split()
        start = rng.randrange(len(passage))
        passage = " ".join(passage[start : start + rng.randint(5, 25)])
        rows.append((2000 + k, f"{made_up_text(rng, 9)}, {passage.upper()}. {passage} {made_up_text(rng, 5)}", "en", "s"))
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("term", decontamination.F.lit("clash"))
    docs = make_docs(rows)
    found = decontamination.find_contamination(docs, table).collect()
    text = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == by_hand(text[r["doc_id"]], items), r
    kept = decontamination.drop_contaminated(docs, table)
    assert kept.columns == docs.columns and kept.count() == sum(r["n_hit"] == 0 for r in found)


def test_repeated_documents_keep_their_matches(spark, make_docs):
    rng = random.Random(10)
    passage = made_up_text(rng, 15)
    text = f"{made_up_text(rng, 9)} {passage} {made_up_text(rng, 5)}"
    docs = make_docs([(1, text, "en", "s")] * 2 + [(None, text, "en", "s")] * 3 + [(2, made_up_text(rng, 30), "en", "s")])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert sorted(r["n_hit"] for r in found) == [0] + [15] * 5
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()] == [2]


def test_passage_with_changed_words_is_a_near_match(spark, make_docs):
    rng = random.Random(9)
    item = [f"word{k}" for k in range(40)]
    changed = [w for k, w in enumerate(item) if k % 9 != 4]
    docs = make_docs([(1, " ".join(changed), "en", "s"), (2, " ".join(reversed(item)), "en", "s"), (3, made_up_text(rng, 50), "en", "s")])
    found = decontamination.find_contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_hit"], r["n_near_items"]) for r in found} == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_empty_tables(spark, no_docs, odd_docs, odd_rows):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(no_docs, items).count() == 0
    assert decontamination.find_contamination(odd_docs, items).where("n_hit = 0").count() == len(odd_rows)

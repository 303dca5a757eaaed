import hashlib

from pyspark.sql import functions as F

from claimcheck.llm import manifest
from claimcheck.llm.places import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row):
    values = [None if row[f] is None else str(row[f]).encode() for f in FIELDS]
    return hashlib.sha256(b"".join(b"-" if v is None else str(len(v)).encode() + b":" + v for v in values)).hexdigest()


def climb(nodes):
    """The root of ``nodes`` and, for each of them, its siblings level by level."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for m in members[k]:
                    paths[m] += [nodes[j] for j in run if j != k]
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [[m for k in run for m in members[k]] for run in runs]
    return nodes[0], paths


def by_hand(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    ordered = {x: sorted((r for r in rows if r["lang"] == x), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_by_hand(r))) for x in langs}
    trees = {x: climb([leaf_by_hand(r) for r in ordered[x]]) for x in langs}
    root, upper = climb([trees[x][0] for x in langs])
    return sorted(
        (str(r["doc_id"]), leaf_by_hand(r), trees[x][0], root, digest(*trees[x][1][k], *upper[n]))
        for n, x in enumerate(langs)
        for k, r in enumerate(ordered[x])
    )


def check(docs):
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("arrived", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    found = manifest.verify_texts(docs, "arrived").collect()
    rows = docs.collect()
    assert sorted((str(r["doc_id"]), *r[1:5]) for r in found) == by_hand(rows)
    intact = sorted((str(r["doc_id"]), r["arrived"] == r["text"]) for r in rows)
    assert sorted((str(r["doc_id"]), r["verified"]) for r in found) == intact
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_odd_tables(odd_docs, no_docs):
    check(odd_docs)
    assert manifest.verify_texts(no_docs.selectExpr("*", "0L AS n_chars", "text AS arrived"), "arrived").count() == 0


def test_single_rows_full_runs_and_many_languages(make_docs):
    check(make_docs([(1, "Lone", None, "s")]))
    check(make_docs([(k, f"t{k}", "en", "s") for k in range(64)]))
    check(make_docs([(k, f"t{k}", "en" if k < 66 else f"l{k}", "s") for k in range(80)]))


def test_rows_of_a_large_group_are_numbered_by_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("IF(id < 19000, 'large', IF(id < 19500, NULL, 'small')) AS name", "hash(id) AS key", "'clash' AS place_name")
    placed = number_rows(rows.repartition(7), "name", ["key"]).toPandas()
    expected = placed.groupby("name", dropna=False)["key"].rank(method="first").astype(int) - 1
    assert len(placed) == 20_000 and (placed["place"] == expected).all()

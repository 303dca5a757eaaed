import re

from claimcheck.llm import secrets

HEX = "0123456789abcdef" * 2
#: Credentials made up for the tests.
TEXTS = {
    1: f'\U0001f600 Token = "{HEX}" and AKIA{"A1" * 9} end',
    2: "secret=token:abcdefgh password: short passwd=longer1 api_key=x.y/z+1-2",
    3: f"AKIAAKIA{'B2' * 9} akia{'B2' * 9} {HEX}g{HEX[:23]} {HEX[:24]}",
    4: "lone Zq8" + "Xy7Lm2Np4" * 4,
    5: "copied " + "Wv5Kt3Rb9" * 4,
    6: "copied " + "Wv5Kt3Rb9" * 4,
    7: None,
    8: f"secret={HEX}" * 300,
    9: "api-key apikey='aaaaaa' APIKEY:bbbbbb\ntoken\n=cccccc",
}
BY_HAND = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}


def test_spans_by_form_and_by_owner(make_docs):
    found = secrets.scan_secrets(make_docs([(k, t, "en", f"owner{k}") for k, t in TEXTS.items()]))
    found = found.select("doc_id", secrets.as_text(secrets.F.col("base")).alias("base"), secrets.as_text(secrets.F.col("spans")).alias("spans"), "n_live", "n_copied")
    found = {r["doc_id"]: r for r in found.collect()}
    for doc_id, text in TEXTS.items():
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, flags, fits)) in enumerate(BY_HAND.items()) for m in re.finditer(p, text or "", flags) if fits(m))
        assert found[doc_id]["base"] == ",".join(s[2] for s in spans), doc_id
        assert set(found[doc_id]["base"].split(",")) - {""} <= set(found[doc_id]["spans"].split(","))
    assert found[4]["spans"] == f"opaque:5:{len(TEXTS[4])}" and found[5]["spans"] == found[6]["spans"] == ""
    assert found[1]["n_copied"] == 2 and found[2]["n_live"] == 2


def test_a_value_in_many_repositories_of_one_owner_is_an_example(make_docs):
    value = "Wv5Kt3Rb9" * 4  # made up for the test
    rows = lambda n: make_docs([(k, f"copied {value}", "en", "owner") for k in range(n)])
    assert {r["n_live"] for r in secrets.scan_secrets(rows(secrets.MOST_REPOSITORIES)).collect()} == {1}
    assert {(r["n_live"], len(r["spans"])) for r in secrets.scan_secrets(rows(secrets.MOST_REPOSITORIES + 1)).collect()} == {(0, 0)}


def test_long_text_full_of_findings(make_docs):
    # Keys made up for the test.
    texts = [f"token={k:06d} " + ("Zq8Xy7Lm2Np4" * 3 + f"{k:06d} ") * (k % 2) + f"AKIA{k:020d} " for k in range(30_000)]
    found = secrets.scan_secrets(make_docs([(1, "".join(texts), "en", "a")])).selectExpr("size(base) AS base", "size(spans) AS spans").first()
    assert (found["base"], found["spans"]) == (60_000, 75_000)


def test_odd_and_empty_tables(odd_docs, odd_rows, no_docs):
    assert secrets.scan_secrets(odd_docs).count() == len(odd_rows)
    assert secrets.scan_secrets(no_docs).count() == 0

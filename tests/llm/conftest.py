"""Made-up texts for the corpus jobs, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi tu re sa no vi pe du ga hi".split()
CLASHING = "doc size score n_words class_id chunk copies text_a word".split()


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def plain_rows():
    rng = random.Random(4)
    return [(k, made_up_text(rng, rng.randint(20, 120)), ("en", "de")[k % 2], f"src{k % 4}") for k in range(120)]


@pytest.fixture(scope="session")
def odd_rows(plain_rows):
    """Plain rows, then nulls in every column, empty, blank and very long texts, and repeated rows."""
    rng = random.Random(5)
    odd = [
        (1000, None, "en", "src0"),
        (1001, "", None, "src1"),
        (1002, " \t\n ", "de", None),
        (1003, made_up_text(rng, 30_000), "en", "src0"),
        (1004, "eén ÅÄ à b c \U0001f600 x", "fr", "src2"),
        (None, made_up_text(rng, 60), "en", "src1"),
        (1005, "one", "en", "src1"),
    ]
    return plain_rows + odd + [odd[4], odd[0], plain_rows[3]]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turns rows into a table that also has columns with names the jobs use inside."""

    def make(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return docs.selectExpr("*", *(f"'clash' AS {name}" for name in CLASHING))

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_rows):
    return make_docs(odd_rows).cache()


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])

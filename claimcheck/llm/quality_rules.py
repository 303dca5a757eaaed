"""Document statistics, and a list of quality rules learned from labelled documents.

Learning is by sequential covering. A rule is a conjunction of thresholds on statistics,
such as ``symbol_share >= 0.08 AND word_length < 9``. It grows by the threshold that adds
most information about low-quality documents, on two thirds of the labelled rows, and is
pruned on the last third for as long as that raises its precision there. The documents it
covers are taken out and the next rule is learned from the rest. Only precise rules enter the
list, so a document that none fits is kept. The list becomes one Spark CASE expression, in
the order in which the rules were learned.

A word is a run of non-white-space characters. A null text has no words and zero in every
statistic. Repeated rows get equal results. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.words import Words, slices, split_words
from claimcheck.session import join_path
from claimcheck.staging import stage

SYMBOLS = "#*$%&|<>"
MARKS = "!?;:~^=_@+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_upper", "n_digits", "n_lines", "n_dup_lines", "n_repeat_words")
#: The statistics that rules may test.
SHARES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / word_chars",
    "upper_share": "n_upper / word_chars",
    "digit_share": "n_digits / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}
LABELLED_ROWS = 20_000


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` for each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    words = split_words(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    lines = pc.split_pattern(texts, "\n")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    line = lines.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim(line, characters=" \t\v\f\r")), 0).to_numpy(zero_copy_only=False)
    row, code = row[filled], line.dictionary_encode().indices.to_numpy(zero_copy_only=False)[filled].astype(np.int64)
    n_lines = np.bincount(row, minlength=len(texts))
    different = np.bincount(pd.unique(row * (len(line) + 1) + code) // (len(line) + 1), minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.row, chars[words.code], len(texts)).astype(np.int64),
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_marks": _count_bytes(texts, MARKS),
        "n_upper": _count_bytes(texts, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": _count_bytes(texts, "0123456789"),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - different,
        "n_repeat_words": repeated_words(words),
    }


def _count_bytes(texts: pa.Array, characters: str) -> np.ndarray:
    """How often any of some ASCII characters occurs in each text."""
    wanted = np.zeros(256, np.int64)
    wanted[list(characters.encode())] = 1
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    found = np.flatnonzero(wanted[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]) if data else np.zeros(0, np.int64)
    return np.diff(np.searchsorted(found, offsets - offsets[0]))


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """In each text, the words inside any window of ``n`` words that the text holds twice or more."""
    code, row, size = words.code, words.row, len(words.code) - n + 1
    if size < 1:
        return np.zeros(words.texts, np.int64)
    key = code[:size]
    for k in range(1, n):
        key = pd.factorize(key * (len(words.vocabulary) + 1) + code[k : size + k])[0]
    inside = row[:size] == row[n - 1 :]
    key = pd.factorize(row[:size] * (size + 1) + key)[0]
    again = inside & (np.bincount(key, inside)[key] > 1)
    covered = np.zeros(len(code), bool)
    for k in range(n):
        covered[k : size + k] |= again
    return np.bincount(row[covered], minlength=words.texts)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` for each row of ``docs`` (``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = text_counts(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Threshold:
    """``statistic >= value``, or ``statistic < value``."""

    statistic: str
    at_least: bool
    value: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return ((rows[self.statistic] >= self.value) == self.at_least).to_numpy()

    def condition(self) -> Column:
        value = F.coalesce(F.try_divide(*map(F.col, SHARES[self.statistic].split(" / "))), F.lit(0.0)) if "/" in SHARES[self.statistic] else F.col(SHARES[self.statistic])
        return (value >= self.value) if self.at_least else (value < self.value)


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (t.holds(rows) for t in rule), np.ones(len(rows), bool))


def _best_threshold(rows: pd.DataFrame, bad: np.ndarray) -> Threshold | None:
    """The threshold with the largest gain in information about the bad rows that it keeps."""
    best, found = 1e-9, None
    before = np.log2(bad.mean())
    for statistic in SHARES:
        values = rows[statistic].to_numpy()
        order = np.argsort(values, kind="stable")
        values, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(values)) + 1
        below, n_below = hits[cuts - 1], cuts
        for at_least, p, n in ((False, below, n_below), (True, hits[-1] - below, len(values) - n_below)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, found = gain[k], Threshold(statistic, at_least, float(values[cuts[k] - 1] + values[cuts[k]]) / 2)
    return found


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, least: int = 5, most_rules: int = 20) -> list[Rule]:
    """Learn rules for the ``bad`` rows from their statistics (``SHARES``).

    A rule must cover ``least`` bad rows and be right for at least the share ``precision`` of
    all rows that it covers.
    """
    bad, rules = np.asarray(bad, bool), []
    held = np.arange(len(rows)) % 3 == 2
    while len(rules) < most_rules and bad[~held].any():
        rule: Rule = ()
        inside = ~held
        while not bad[inside].all() and (more := _best_threshold(rows[inside], bad[inside])):
            rule += (more,)
            inside = inside & more.holds(rows)
        exact = lambda r: (bad[c].sum() + 1) / (c.sum() + 2) if (c := _covers(r, rows) & held).any() else 0
        while len(rule) > 1 and exact(rule[:-1]) >= exact(rule):
            rule = rule[:-1]
        covered = _covers(rule, rows)
        if not rule or bad[covered].sum() < least or bad[covered].mean() < precision:
            break
        rules.append(rule)
        rows, bad, held = rows[~covered], bad[~covered], held[~covered]
    return rules


def rule_list(rules: list[Rule]) -> Column:
    """The number of the first rule that a row fits, from 1; 0 where none does."""
    cases = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        cases = cases.when(reduce(lambda a, b: a & b, (t.condition() for t in rule)), number)
    return cases.otherwise(0)


def learn_from_labels(statistics: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    At most ``most_rows`` labelled documents are used, drawn by a hash of their id.
    """
    shares = [F.coalesce(F.expr(f"try_divide({', '.join(e.split(' / '))})" if "/" in e else e), F.lit(0.0)).alias(n) for n, e in SHARES.items()]
    labelled = statistics.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    rows = labelled.select("quality", *shares, F.xxhash64("doc_id").alias("draw"), "doc_id").orderBy("draw", "doc_id").limit(most_rows).toPandas()
    return learn_rules(rows[list(SHARES)].astype(float), (rows["quality"] == 0).to_numpy())


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents and whether each is kept: by fixed limits first, then by the learned rules."""
    statistics = stage(document_statistics(spark.read.parquet(join_path(folder, "documents.parquet"))), "document-statistics")
    rules = learn_from_labels(statistics, spark.read.parquet(join_path(folder, "labels.parquet")))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    rows = statistics.withColumns({"base_failed": failed, "rule": rule_list(rules)})
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return rows.select(*columns, (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")

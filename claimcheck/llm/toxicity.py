"""A toxicity score for texts: logistic regression over hashed words, pairs and skip-pairs.

Features are the presence in a text of a word, of two neighbouring words, and of two words
with one between them, each hashed to one of ``2 ** BITS`` places. Words are compared in lower case
without punctuation around them. The weights are learned by FTRL-proximal steps: every
feature has a learning rate of its own, and an L1 penalty leaves the weight of uninformative
features at exactly zero. What remains is small enough to send to every task.

The model learns from at most ``LABELLED_ROWS`` labelled texts and scores any number. A null
text counts as empty; an empty text gets the score of a text with no known feature. Repeated
rows get equal scores. Extra columns are ignored. Without labels, all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.folds import held_out
from claimcheck.llm.words import hashes, slices, split_words
from claimcheck.session import join_path
from claimcheck.staging import stage

BITS = 22
LABELLED_ROWS = 12_000
FOLDS = 5
PUNCTUATION = ".,;:!?\"'`()[]{}<>|*#$%&-_/\\"


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of several texts, as text numbers and feature numbers; a feature may come more than once."""
    words = split_words(texts, lower=True)
    of_word = hashes(pc.utf8_trim(words.vocabulary, characters=PUNCTUATION))
    word = of_word[words.code]
    rows, found = [words.row], [word]
    for gap in (1, 2):
        inside = words.row[gap:] == words.row[:-gap]
        pair = (word[:-gap] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(gap)) ^ (word[gap:] * np.uint64(0xC2B2AE3D27D4EB4F))
        rows.append(words.row[gap:][inside])
        found.append(pair[inside] * np.uint64(0x9FB21C651E98DF25))
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class Weights:
    """The non-zero weights and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float

    def score(self, dense: np.ndarray, texts: pa.Array) -> np.ndarray:
        row, feature = text_features(texts)
        known = dense[feature] != 0
        once = pd.unique(row[known] * 2**BITS + feature[known])
        total = np.bincount(once >> BITS, dense[once % 2**BITS], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def dense(self) -> np.ndarray:
        out = np.zeros(2**BITS)
        out[self.features] = self.values
        return out


def fit(examples: Iterable[tuple[int, np.ndarray]], rate: float = 1.0, smooth: float = 1.0, l1: float = 6.0, l2: float = 0.1) -> Weights:
    """Fit weights by FTRL-proximal steps, one for each example (label 0 or 1, distinct features).

    One example moves a feature by less than 1 a pass. With ``l1`` over the number of passes, a
    feature that a single text has gets no weight.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    last = 2**BITS  # the intercept, without a penalty

    def weight(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == last, 0, l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -shrunk / ((smooth + np.sqrt(n[at])) / rate + l2)

    for label, features in examples:
        at = np.append(features, last)
        w = weight(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
        n[at] += slope**2
    # Only these have a weight; working out all of them at once takes several times the memory of the steps.
    kept = np.flatnonzero((z[:last] > l1) | (z[:last] < -l1))
    return Weights(kept, weight(kept), float(weight(np.array([last]))[0]))


def learn_from_labels(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS, passes: int = 5) -> Weights:
    """Fit weights on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``most_rows`` of them are used, drawn by a hash of their id. Their features are
    found by Spark tasks; the steps, one after the other by nature, run over them ``passes`` times.
    """
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(order, "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, feature = text_features(part.column("text"))
            once = np.sort(pd.unique(row * 2**BITS + feature))
            ends = np.searchsorted(once >> BITS, np.arange(part.num_rows + 1)).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(ends), pa.array((once % 2**BITS).astype(np.int32)))
            yield pa.record_batch([part.column("doc_id"), part.column("toxic").cast(pa.int32()), features], ["doc_id", "toxic", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stage(rows.mapInArrow(examples, f"doc_id {kind}, toxic int, features array<int>"), "toxicity-examples")
    table = found.orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id").select("toxic", "features").toArrow()
    label = table["toxic"].to_numpy()
    features = [x.values.to_numpy() for x in table["features"]]
    return fit((label[k], features[k]) for _ in range(passes) for k in range(len(label)))


def add_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic texts) of each row of ``docs``."""
    docs = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = weights.dense()
        for part in slices(batches):
            yield pa.record_batch([part.column("doc_id"), pa.array(weights.score(dense, part.column("text")))], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, weights: Weights, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, that score below ``limit``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = weights.dense()
        for part in slices(batches):
            yield part.filter(pa.array(weights.score(dense, part.column("text")) < limit))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with weights learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    weights = learn_from_labels(docs, spark.read.parquet(join_path(folder, "labels.parquet")).where(~held_out(FOLDS)))
    return add_toxicity(docs, weights).select("doc_id", held_out(FOLDS).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

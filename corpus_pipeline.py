"""A training corpus from raw documents: filter, deduplicate, mix and encode.

``run`` applies the stages in order to a folder's ``documents``. Each stage's result is written
as Parquet into the shared state folder and read again as the next stage's documents, so a
lost executor costs no earlier stage. A stage takes ``(spark, docs, folder)``; ``folder`` has the
tables it needs besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcheck.llm import decontamination, mixing, near_duplicates, token_records, toxicity
from claimcheck.session import join_path
from claimcheck.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    weights = toxicity.learn_from_labels(docs, spark.read.parquet(join_path(folder, "labels.parquet")))
    return toxicity.drop_toxic(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(join_path(folder, "benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by the target weights of their sources; some are repeated, some left out."""
    return mixing.draw_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The offset index of the documents' token records."""
    return token_records.write_and_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token-records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs

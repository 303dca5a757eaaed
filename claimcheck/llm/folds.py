"""Keeping documents from learning, to measure a model on texts it has not seen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(folds: int) -> Column:
    """Whether a document is held out: one in ``folds``, by a checksum of its id. Never one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))

"""Labelled rows for training a classifier of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, target: str, folds: int, held_out: int, limit: int) -> DataFrame:
    """``text`` and ``target`` (0 or 1) of at most ``limit`` labelled documents outside the held-out fold.

    Which rows are taken depends on a hash of their id alone. The sample's size
    is bounded, so it is sent to all tasks and the documents stay where they are.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1)).where(fold(folds) != held_out)
    sample = known.select("doc_id", F.col(target).alias("target")).orderBy(F.xxhash64("doc_id"), "target").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "target")

"""Labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and integer ``label`` of at most ``rows`` labelled documents.

    The documents with the smallest hashes of their id are taken, so the choice
    depends on neither order nor partitions. ``usable`` (a condition on
    ``doc_id``) limits which labels may be seen at all.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds

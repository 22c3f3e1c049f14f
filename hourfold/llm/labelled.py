"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``mark`` (0 or 1) of at most ``per_class`` documents of each mark.

    Rows without a mark or text, and held-out ones, are never taken.  Which
    others are depends on their ids alone.
    """
    marked = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("mark"))
    parts = [marked.where(F.col("mark") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for mark in (0, 1)]
    # At most 2 * per_class ids.
    chosen = F.broadcast(parts[0].union(parts[1]))
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id")

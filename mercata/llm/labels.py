"""Labelled documents for fitting classifiers, and the fold kept for judging them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """True for a quarter of the ids, by the checksum of the id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents (id, text, label) outside the held-out fold.

    Ids are chosen by their hash, so the sample is the same in every run.  Of
    an id labelled more than once, the smallest label that is not null counts.
    The bound makes the chosen ids small enough to broadcast.
    """
    known = (
        labels.where(~held_out("doc_id") & F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min(label).cast("int").alias("label"))
    )
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("id", F.lit(label)), F.lit(total)) < max_rows)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(F.broadcast(known), "id")

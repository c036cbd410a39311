"""Labelled documents for training: which rows may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``target`` (0 or 1) of about ``max_rows`` labelled documents at most.

    All labelled documents outside the held-out third are taken if there are no more; otherwise a
    share of them, chosen by a hash of ``doc_id``.  A document labelled more than once counts once.
    The result is checkpointed, as training reads it more than once.
    """
    checkpoint_root(docs.sparkSession)
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(target).cast("int").alias(target))
    share = min(1.0, max_rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").checkpoint()

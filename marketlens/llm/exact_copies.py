"""Exact copies of texts that differ in white space only, found with two passes of Bloom filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import bloom
from marketlens.session import checkpoint_root

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without any white-space character; null counts as empty."""
    return reduce(lambda out, c: F.replace(out, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays, one row per document.

    Texts are equal when they are identical without white space.  The longest original (in code
    points) stays, then the smallest ``doc_id``; a null ``doc_id`` loses ties.  The texts are read
    once, into a table of digests.  A first pass marks the filter bits that several digests set; a
    second lets only digests under such bits be shuffled and compared, all others pass straight
    through as groups of one.  Columns other than ``doc_id`` and ``text`` are ignored; an empty
    table gives an empty result; rows repeated in full each keep their row.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.sha2(without_white_space(F.col("text")).cast("binary"), 256).alias("text_sha256"),
    ).checkpoint()
    repeated = bloom.repeated_keys(digests, F.col("text_sha256"))
    probed = bloom.with_might_contain(digests, repeated, F.col("text_sha256"), "suspect")
    alone = probed.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"), "text_sha256")
    suspects = probed.where("suspect").select("doc_id", "text_sha256", "n_chars")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    # Written out, so the join below is between two plain shuffles and a large group can be split.
    groups = suspects.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size")).checkpoint()
    compared = suspects.join(groups, "text_sha256").select("doc_id", F.col("first.keep_id").alias("keep_id"),
                                                           "group_size", "text_sha256")
    return alone.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


# DuckDB SQL for the copies of every document over view documents.
DOCUMENT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents),
grouped AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM digests)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256 FROM grouped
"""

"""Reviewer lists and review text: one row per review, reviewer activity, term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_distinct_silver

REVIEW_LISTS = ("user_id", "user_name", "review_id", "review_title")
# Terms are split at every character that is not a Unicode letter or digit.
TERM_SEPARATOR = r"[^\p{L}\p{N}]+"


def reviewer_explode(records: DataFrame, separator: str = ",",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per list position, pairing the p-th item of the four comma-joined lists.

    A NULL list has no items; shorter lists give NULL at later positions.
    Items are not trimmed, and names holding commas shift (kept as delivered).
    """
    lists = [F.coalesce(F.split(F.col(c), separator, -1), F.array().cast("array<string>")).alias(c)
             for c in REVIEW_LISTS]
    zipped = F.arrays_zip(*lists)
    exploded = records.select("product_id", "delivery_id", "line_no", *carry,
                              F.posexplode(zipped).alias("_pos", "_item"))
    return exploded.select("product_id", "delivery_id", "line_no",
                           (F.col("_pos") + 1).cast("int").alias("position"),
                           *[F.col(f"_item.{c}").alias(c) for c in REVIEW_LISTS], *carry)


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: distinct products, distinct reviews and first capture time."""
    return (reviews.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count_distinct("review_id").alias("reviews"),
                 F.min("captured_at").alias("first_seen")))


def review_term_frequency(records: DataFrame, column: str = "review_title") -> DataFrame:
    """Occurrences of each lower-cased term of ``column`` and the distinct products using it."""
    terms = records.select("product_id", F.explode(F.split(F.lower(F.col(column)), TERM_SEPARATOR, -1)).alias("term"))
    return (terms.where(F.col("term") != "")
            .groupBy("term")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("product_id").alias("products")))


_EXPLODE_SQL = """
  SELECT product_id, delivery_id, line_no, captured_at, u, n, r, t,
         greatest(len(u), len(n), len(r), len(t)) AS m
  FROM (SELECT product_id, delivery_id, line_no, captured_at,
               coalesce(string_split(user_id, ','), []) AS u, coalesce(string_split(user_name, ','), []) AS n,
               coalesce(string_split(review_id, ','), []) AS r, coalesce(string_split(review_title, ','), []) AS t
        FROM silver)
"""

_POSITIONS = f"""
  SELECT product_id, delivery_id, line_no, captured_at, CAST(p AS INTEGER) AS position,
         u[p] AS user_id, n[p] AS user_name, r[p] AS review_id, t[p] AS review_title
  FROM ({_EXPLODE_SQL}) e, range(1, m + 1) AS g(p)
"""

# DuckDB SQL for reviewer_explode over view listing_rows.
REVIEWER_EXPLODE_SQL = with_distinct_silver(f"""
SELECT product_id, delivery_id, line_no, position, user_id, user_name, review_id, review_title FROM ({_POSITIONS})
""")

# DuckDB SQL for reviewer_activity over view listing_rows.
REVIEWER_ACTIVITY_SQL = with_distinct_silver(f"""
SELECT user_id, count(DISTINCT product_id) AS products, count(DISTINCT review_id) AS reviews,
       min(captured_at) AS first_seen
FROM ({_POSITIONS}) WHERE user_id IS NOT NULL GROUP BY user_id
""")

# DuckDB SQL for review_term_frequency over view listing_rows.
REVIEW_TERM_FREQUENCY_SQL = with_distinct_silver("""
SELECT term, count(*) AS occurrences, count(DISTINCT product_id) AS products
FROM (SELECT product_id, unnest(regexp_split_to_array(lower(review_title), '[^\\p{L}\\p{N}]+')) AS term FROM silver)
WHERE term <> '' GROUP BY term
""")

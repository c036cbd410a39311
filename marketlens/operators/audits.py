"""Listing audits: inconsistent discounts, prices above list, category conflicts,
near-duplicate titles, heavy-hitter products and late arrivals."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.rounding import half_up_quotient, unscaled
from marketlens.operators.cleaning import with_silver
from marketlens.session import checkpoint_root


def discount_consistency_check(silver: DataFrame, tolerance_points: int = 1) -> DataFrame:
    """Rows whose stated discount differs by more than ``tolerance_points`` from 100 * difference / list price."""
    implied = half_up_quotient(unscaled(F.col("price_difference") * 100, 2), unscaled(F.col("actual_price"), 2), 0)
    checked = silver.where(F.col("actual_price") != 0).withColumn("implied", implied)
    off = F.abs(F.col("implied") - F.col("discount_percentage")) > F.lit(tolerance_points)
    return checked.where(off).select("delivery_id", "line_no", "product_id", "discount_percentage",
                                     F.col("implied").try_cast("int").alias("implied"))


def price_above_list_audit(silver: DataFrame) -> DataFrame:
    """Per category: rows selling above list price, their distinct products and the worst difference."""
    above = silver.where(F.col("price_difference") < 0)
    return above.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
        F.min("price_difference").alias("worst"),
    )


def product_category_conflicts(silver: DataFrame) -> DataFrame:
    """Products filed under two or more exact category strings, with the main one and variant rows."""
    per_pair = silver.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("n"))
    per_product = per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category"))).alias("_main"),
        F.sum("n").alias("_rows"),
    )
    return (per_product.where(F.col("categories") >= 2)
            .select("product_id", "categories", F.col("_main.category").alias("main_category"),
                    (F.col("_rows") + F.col("_main.neg_n")).alias("variant_rows")))


def normal_title(titles: F.Column) -> F.Column:
    """NFKC form, lower case, white-space runs as one space, trimmed.

    A pandas UDF, as Spark has no built-in NFKC normalisation.

    The function is built here so it is shipped to executors by value and needs
    no installed package there.
    """
    def normalise(batch: pd.Series) -> pd.Series:
        import unicodedata as ud
        return batch.map(lambda t: None if t is None else " ".join(ud.normalize("NFKC", t).lower().split()))

    return F.pandas_udf(normalise, T.StringType())(titles)


def near_duplicate_titles(silver: DataFrame) -> DataFrame:
    """Normalised titles held by two or more product ids, with the count and the smallest id.

    Titles are normalised once per distinct (product_id, title) pair, so the
    Python step sees each listing text once however often it was captured.
    """
    pairs = silver.select("product_id", "product_title").distinct()
    normal = pairs.select("product_id", normal_title("product_title").alias("normal_title"))
    return (normal.groupBy("normal_title")
            .agg(F.count_distinct("product_id").alias("products"), F.min("product_id").alias("first_id"))
            .where(F.col("products") >= 2))


def heavy_hitter_products(silver: DataFrame, k: int = 20) -> DataFrame:
    """Products with the most rows: rank = 1 + products with more rows, every product with rank <= k.

    Distributed top-k: per-product counts are computed once (checkpointed),
    the k-th largest count is found with a bounded ``orderBy().limit(k)``, and
    only products at or above it are ranked, against the at most k distinct
    counts above the threshold.
    """
    checkpoint_root(silver.sparkSession)
    counts = silver.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).scalar()
    threshold = counts.orderBy(F.col("rows").desc()).limit(k).agg(F.min("rows")).scalar()
    kept = counts.where(F.col("rows") >= threshold)
    levels = kept.groupBy("rows").agg(F.count(F.lit(1)).alias("_same"))
    above = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_levels = levels.withColumn("rank", (F.coalesce(F.sum("_same").over(above), F.lit(0)) + 1).cast("int"))
    share = half_up_quotient(F.col("rows"), total, 6).cast("double")
    return (kept.join(F.broadcast(ranked_levels.select("rows", "rank")), "rows")
            .where(F.col("rank") <= k)
            .select("product_id", "rows", share.alias("share"), "rank"))


def late_row_audit(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Per delivery: rows, rows captured more than ``max_delay_hours`` before landing, oldest capture."""
    delay = F.unix_micros("landed_at") - F.unix_micros("captured_at")
    limit = int(max_delay_hours * 3600 * 1_000_000)
    return raw.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(limit)).alias("late_rows"),
        F.min("captured_at").alias("oldest_capture"),
        F.max("landed_at").alias("landed_at"),
    )


# DuckDB SQL for discount_consistency_check over view listing_rows.
DISCOUNT_CONSISTENCY_CHECK_SQL = with_silver("""
SELECT delivery_id, line_no, product_id, discount_percentage, CAST(implied AS INTEGER) AS implied
FROM (SELECT *, sign(price_difference) * ((2 * abs(CAST(price_difference * 100 AS HUGEINT)) * 100
                 + CAST(actual_price * 100 AS HUGEINT)) // (2 * CAST(actual_price * 100 AS HUGEINT))) AS implied
      FROM silver WHERE actual_price <> 0)
WHERE abs(implied - discount_percentage) > 1
""")

# DuckDB SQL for price_above_list_audit over view listing_rows.
PRICE_ABOVE_LIST_AUDIT_SQL = with_silver("""
SELECT category, count(*) AS rows, count(DISTINCT product_id) AS products, min(price_difference) AS worst
FROM silver WHERE price_difference < 0 GROUP BY category
""")

# DuckDB SQL for product_category_conflicts over view listing_rows.
PRODUCT_CATEGORY_CONFLICTS_SQL = with_silver("""
SELECT product_id, count(*) AS categories,
       arg_min(category, (-n, category)) AS main_category,
       sum(n) - max(n) AS variant_rows
FROM (SELECT product_id, category, count(*) AS n FROM silver GROUP BY 1, 2)
GROUP BY product_id HAVING count(*) >= 2
""")

# DuckDB SQL for heavy_hitter_products over view listing_rows.
HEAVY_HITTER_PRODUCTS_SQL = with_silver("""
SELECT product_id, rows, CAST((2 * rows * 1000000 + total) // (2 * total) AS DOUBLE) / 1000000 AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT product_id, count(*) AS rows, sum(count(*)) OVER () AS total,
             rank() OVER (ORDER BY count(*) DESC) AS rank
      FROM silver GROUP BY product_id)
WHERE rank <= 20
""")

# DuckDB SQL for late_row_audit over view listing_rows.
LATE_ROW_AUDIT_SQL = """
SELECT delivery_id, count(*) AS rows,
       count_if(epoch_us(landed_at) - epoch_us(captured_at) > 86400000000) AS late_rows,
       min(captured_at) AS oldest_capture, max(landed_at) AS landed_at
FROM listing_rows GROUP BY delivery_id
"""

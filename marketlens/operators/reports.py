"""The four gold reports over silver listings, plus the dense ranking they use.

Aggregations are plain ``groupBy().agg()`` with partial (map-side) aggregation,
so a hot product or category is combined inside each task before the shuffle.
Top products trim every category to its first ranks before the shuffle.  Full ranks
avoid a window over all rows of a category: the distinct ranking keys are
aggregated, ranked with a range-partitioned running count, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import rounded_mean
from marketlens.functions.sqltext import duck_rounded_mean
from marketlens.operators.cleaning import add_scores, with_silver
from marketlens.operators.ordered import with_running_total

ATTRIBUTE_ORDER = ("discounted_price", "actual_price", "discount_percentage", "price_difference",
                   "product_title", "category", "rating_bucket", "rating_strength")
RANK_KEYS = ("rating_count", "rating_strength_score", "rating_bucket_score")


def product_summary(silver: DataFrame) -> DataFrame:
    """One row per product: mean rating, peak rating count, lowest price, attributes of its cheapest row.

    The attribute row is the one sorting lowest on ATTRIBUTE_ORDER (strings by
    code point), so the result does not depend on row order.
    """
    cheapest = F.min(F.struct(*[F.col(c) for c in ATTRIBUTE_ORDER])).alias("cheapest")
    rolled = silver.groupBy("product_id").agg(
        rounded_mean("rating", 6, 2).alias("avg_rating"),
        F.max("rating_count").alias("rating_count"),
        cheapest,
    )
    return rolled.select(
        "product_id",
        F.col("cheapest.product_title").alias("product_title"),
        F.col("cheapest.category").alias("category"),
        "avg_rating",
        "rating_count",
        F.col("cheapest.discounted_price").alias("discounted_price"),
        F.col("cheapest.actual_price").alias("actual_price"),
        F.col("cheapest.discount_percentage").alias("discount_percentage"),
        F.col("cheapest.price_difference").alias("price_difference"),
        F.col("cheapest.rating_bucket").alias("rating_bucket"),
        F.col("cheapest.rating_strength").alias("rating_strength"),
    )


def category_summary(silver: DataFrame) -> DataFrame:
    """One row per exact category string: row count and four rounded means."""
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_products"),
        rounded_mean("rating", 6, 2).alias("avg_rating"),
        rounded_mean("rating_count", 0, 0).alias("avg_rating_count"),
        rounded_mean("discount_percentage", 0, 2).alias("avg_discount_percentage"),
        rounded_mean("price_difference", 2, 2).alias("avg_price_difference"),
    )


def discount_effectiveness(silver: DataFrame) -> DataFrame:
    """One row per discount band present: mean rating, mean rating count, row count."""
    return silver.groupBy("discount_bucket").agg(
        rounded_mean("rating", 6, 2).alias("avg_rating"),
        rounded_mean("rating_count", 0, 2).alias("avg_rating_count"),
        F.count(F.lit(1)).alias("total_products"),
    )


def dense_ranks(scored: DataFrame, partition: str = "category", keys: tuple[str, ...] = RANK_KEYS) -> DataFrame:
    """Dense rank of every distinct descending key within ``partition``, skew-safe.

    The dense rank of a key is the running count of distinct keys up to it, so
    it is computed with a range-partitioned running total: a partition with
    very many distinct keys is spread over many tasks.
    """
    distinct = scored.select(partition, *keys).distinct().withColumn("_one", F.lit(1))
    ranked = with_running_total(distinct, partition, [F.col(k).desc() for k in keys], "_one")
    return ranked.select(partition, *keys, F.col("_upto").cast("int").alias("rank"))


def category_dense_rank(silver: DataFrame) -> DataFrame:
    """Every silver row with its dense rank inside its category (rating count, then scores, descending)."""
    scored = add_scores(silver)
    ranks = dense_ranks(scored)
    joined = scored.join(ranks, on=["category", *RANK_KEYS], how="inner")
    return joined.select("delivery_id", "line_no", "category", "rating_count", "rating_bucket_score", "rank")


def top_products(silver: DataFrame, k: int = 5) -> DataFrame:
    """Silver rows ranked in the top ``k`` of their category, every tie kept.

    Rows are ranked directly: every task drops rows outside its own top ``k`` of a category before
    the only shuffle (WindowGroupLimit).
    """
    columns = ("product_id", "product_title", "category", "rating", "rating_count", "discounted_price")
    order = Window.partitionBy("category").orderBy(*[F.col(c).desc() for c in RANK_KEYS])
    ranked = add_scores(silver).select(*columns, *[c for c in RANK_KEYS if c not in columns],
                                       F.dense_rank().over(order).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(*columns, "rank")


_PRODUCT_ROWS = """
  SELECT product_id, product_title, category, discounted_price, actual_price, discount_percentage,
         price_difference, rating_bucket, rating_strength,
         row_number() OVER (PARTITION BY product_id ORDER BY discounted_price, actual_price,
             discount_percentage, price_difference, product_title, category, rating_bucket,
             rating_strength) AS rn
  FROM silver
"""

# DuckDB SQL for product_summary over view listing_rows.
PRODUCT_SUMMARY_SQL = with_silver(f"""
SELECT a.product_id, r.product_title, r.category, a.avg_rating, a.rating_count, a.discounted_price,
       r.actual_price, r.discount_percentage, r.price_difference, r.rating_bucket, r.rating_strength
FROM (SELECT product_id, {duck_rounded_mean('rating', 6, 2)} AS avg_rating,
             max(rating_count) AS rating_count, min(discounted_price) AS discounted_price
      FROM silver GROUP BY product_id) a
JOIN ({_PRODUCT_ROWS}) r ON r.product_id = a.product_id AND r.rn = 1
""")

# DuckDB SQL for category_summary over view listing_rows.
CATEGORY_SUMMARY_SQL = with_silver(f"""
SELECT category, count(*) AS total_products,
       {duck_rounded_mean('rating', 6, 2)} AS avg_rating,
       {duck_rounded_mean('rating_count', 0, 0)} AS avg_rating_count,
       {duck_rounded_mean('discount_percentage', 0, 2)} AS avg_discount_percentage,
       {duck_rounded_mean('price_difference', 2, 2)} AS avg_price_difference
FROM silver GROUP BY category
""")

# DuckDB SQL for discount_effectiveness over view listing_rows.
DISCOUNT_EFFECTIVENESS_SQL = with_silver(f"""
SELECT discount_bucket,
       {duck_rounded_mean('rating', 6, 2)} AS avg_rating,
       {duck_rounded_mean('rating_count', 0, 2)} AS avg_rating_count,
       count(*) AS total_products
FROM silver GROUP BY discount_bucket
""")

_SCORED = """
  SELECT *,
         CASE WHEN rating_count >= 10000 THEN 4 WHEN rating_count >= 1000 THEN 3
              WHEN rating_count >= 100 THEN 2 ELSE 1 END AS rating_strength_score,
         CASE WHEN rating >= 4.5 THEN 4 WHEN rating >= 4.0 THEN 3
              WHEN rating >= 3.0 THEN 2 ELSE 1 END AS rating_bucket_score
  FROM silver
"""

_RANKED = f"""
  SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating_count DESC,
             rating_strength_score DESC, rating_bucket_score DESC) AS INTEGER) AS rank
  FROM ({_SCORED}) s
"""

# DuckDB SQL for category_dense_rank over view listing_rows.
CATEGORY_DENSE_RANK_SQL = with_silver(f"""
SELECT delivery_id, line_no, category, rating_count, CAST(rating_bucket_score AS INTEGER) AS rating_bucket_score, rank
FROM ({_RANKED}) r
""")

# DuckDB SQL for top_products over view listing_rows.
TOP_PRODUCTS_SQL = with_silver(f"""
SELECT product_id, product_title, category, rating, rating_count, discounted_price, rank
FROM ({_RANKED}) r WHERE rank <= 5
""")

# DuckDB SQL for layer_row_counts over view listing_rows.
LAYER_ROW_COUNTS_SQL = with_silver(f"""
SELECT 'raw' AS layer, (SELECT count(*) FROM listing_rows) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'product_summary', (SELECT count(DISTINCT product_id) FROM silver)
UNION ALL SELECT 'category_summary', (SELECT count(DISTINCT category) FROM silver)
UNION ALL SELECT 'top_products', (SELECT count(*) FROM ({_RANKED}) r WHERE rank <= 5)
UNION ALL SELECT 'discount_effectiveness', (SELECT count(DISTINCT discount_bucket) FROM silver)
""")

# DuckDB SQL for conform_to_contract (category_summary in serving types) over view listing_rows.
CONFORM_TO_CONTRACT_SQL = with_silver(f"""
SELECT category, CAST(count(*) AS INTEGER) AS total_products,
       CAST({duck_rounded_mean('rating', 6, 2)} AS FLOAT) AS avg_rating,
       CAST({duck_rounded_mean('rating_count', 0, 0)} AS FLOAT) AS avg_rating_count,
       CAST({duck_rounded_mean('discount_percentage', 0, 2)} AS FLOAT) AS avg_discount_percentage,
       CAST({duck_rounded_mean('price_difference', 2, 2)} AS FLOAT) AS avg_price_difference
FROM silver GROUP BY category
""")

# DuckDB SQL for parquet_overwrite (discount report of rows landed before 2024-07-01) over view listing_rows.
PARQUET_OVERWRITE_SQL = with_silver(f"""
SELECT discount_bucket,
       {duck_rounded_mean('rating', 6, 2)} AS avg_rating,
       {duck_rounded_mean('rating_count', 0, 2)} AS avg_rating_count,
       count(*) AS total_products
FROM silver WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY discount_bucket
""")

# DuckDB SQL for silver_partitioned_write over view listing_rows.
SILVER_PARTITIONED_WRITE_SQL = with_silver("""
SELECT strftime(timezone('UTC', captured_at), '%Y-%m') AS capture_month, count(*) AS row_count
FROM silver GROUP BY 1
""")

_SILVER_TYPES = (("product_id", "string"), ("product_title", "string"), ("category", "string"),
                 ("discounted_price", "decimal(18,2)"), ("actual_price", "decimal(18,2)"),
                 ("discount_percentage", "int"), ("rating", "decimal(9,6)"), ("rating_count", "int"),
                 ("about_product", "string"), ("user_id", "string"), ("user_name", "string"),
                 ("review_id", "string"), ("review_title", "string"), ("review_content", "string"),
                 ("img_link", "string"), ("product_link", "string"), ("delivery_id", "bigint"),
                 ("line_no", "bigint"), ("captured_at", "timestamp"), ("landed_at", "timestamp"),
                 ("price_difference", "decimal(19,2)"), ("rating_bucket", "string"),
                 ("rating_strength", "string"), ("discount_bucket", "string"))

# DuckDB SQL for parquet_scan (silver's declared types, row count, no NULLs) over view listing_rows.
PARQUET_SCAN_SQL = with_silver(
    "SELECT column_name, data_type, (SELECT count(*) FROM silver) AS row_count, CAST(0 AS BIGINT) AS null_count\n"
    "FROM (VALUES " + ", ".join(f"('{c}', '{t}')" for c, t in _SILVER_TYPES) + ") AS t(column_name, data_type)")

"""Multi-dimensional roll-ups of silver listings: category path levels, pivots, cubes, months.

All are single ``groupBy``/``cube``/``pivot`` aggregations with map-side
partial aggregation; explode-style fan-out (one row per path level) happens
before the partial aggregate, so it never crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.functions.rounding import rounded_mean
from marketlens.functions.sqltext import duck_rounded_mean
from marketlens.operators.cleaning import with_silver

PATH_SEPARATOR = "|"


def category_level_rollup(silver: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Rows, distinct products and mean rating at every prefix depth of the category path."""
    levels = F.split(F.col("category"), "\\" + separator if separator in "|.^$*+?()[]{}\\" else separator, -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(levels)),
        lambda d: F.struct(d.cast("int").alias("depth"),
                           F.array_join(F.slice(levels, 1, d), separator).alias("path")))
    exploded = (silver.select("product_id", "rating", F.explode(prefixes).alias("_p"))
                .select("_p.depth", "_p.path", "product_id", "rating"))
    return exploded.groupBy("depth", "path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
        rounded_mean("rating", 6, 2).alias("avg_rating"),
    )


def _snake(label: str) -> str:
    return label.lower().replace(" ", "_")


def discount_band_pivot(silver: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Rows per top-level category and discount band, one column per band, plus the total."""
    labels = list(specs.DISCOUNT_BANDS.labels)
    top = F.substring_index(F.col("category"), separator, 1).alias("top_category")
    pivoted = silver.select(top, "discount_bucket").groupBy("top_category").pivot("discount_bucket", labels).count()
    counts = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(_snake(label)) for label in labels]
    out = pivoted.select("top_category", *counts)
    return out.withColumn("total", sum((F.col(_snake(label)) for label in labels), F.lit(0)).cast("bigint"))


def rating_discount_cube(silver: DataFrame) -> DataFrame:
    """Rows and mean rating count for every rating band x discount band, with subtotals and total."""
    return silver.cube("rating_bucket", "discount_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        rounded_mean("rating_count", 0, 2).alias("avg_rating_count"),
    )


def capture_month(c: str = "captured_at") -> F.Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86_400).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def monthly_discount_effectiveness(silver: DataFrame) -> DataFrame:
    """The discount-effectiveness report per capture month."""
    return silver.groupBy(capture_month().alias("capture_month"), "discount_bucket").agg(
        rounded_mean("rating", 6, 2).alias("avg_rating"),
        rounded_mean("rating_count", 0, 2).alias("avg_rating_count"),
        F.count(F.lit(1)).alias("total_products"),
    )


# DuckDB SQL for category_level_rollup over view listing_rows.
CATEGORY_LEVEL_ROLLUP_SQL = with_silver(f"""
SELECT CAST(depth AS INTEGER) AS depth, path, count(*) AS rows, count(DISTINCT product_id) AS products,
       {duck_rounded_mean('rating', 6, 2)} AS avg_rating
FROM (SELECT product_id, rating, d AS depth,
             array_to_string(list_slice(string_split(category, '|'), 1, d), '|') AS path
      FROM silver, range(1, len(string_split(category, '|')) + 1) AS t(d))
GROUP BY depth, path
""")

# DuckDB SQL for discount_band_pivot over view listing_rows.
DISCOUNT_BAND_PIVOT_SQL = with_silver("""
SELECT split_part(category, '|', 1) AS top_category,
       count_if(discount_bucket = 'Very High Discount') AS very_high_discount,
       count_if(discount_bucket = 'High Discount') AS high_discount,
       count_if(discount_bucket = 'Medium Discount') AS medium_discount,
       count_if(discount_bucket = 'Low Discount') AS low_discount,
       count(*) AS total
FROM silver GROUP BY 1
""")

# DuckDB SQL for rating_discount_cube over view listing_rows.
RATING_DISCOUNT_CUBE_SQL = with_silver(f"""
SELECT rating_bucket, discount_bucket, count(*) AS rows, {duck_rounded_mean('rating_count', 0, 2)} AS avg_rating_count
FROM silver GROUP BY CUBE (rating_bucket, discount_bucket)
""")

# DuckDB SQL for monthly_discount_effectiveness over view listing_rows.
MONTHLY_DISCOUNT_EFFECTIVENESS_SQL = with_silver(f"""
SELECT strftime(timezone('UTC', captured_at), '%Y-%m') AS capture_month, discount_bucket,
       {duck_rounded_mean('rating', 6, 2)} AS avg_rating,
       {duck_rounded_mean('rating_count', 0, 2)} AS avg_rating_count,
       count(*) AS total_products
FROM silver GROUP BY 1, 2
""")

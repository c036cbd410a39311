"""Silver listings as a star schema: product, category, reviewer, snapshot and review tables for BI tools.

Keys follow from what they identify, so the same input gives the same keys in every run, and rows that
stay keep their keys when others come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import history, reviewers
from marketlens.operators.cleaning import distinct_landed, with_distinct_silver
from marketlens.session import checkpoint_root
from marketlens.sources import versions

#: The key of each table, and the keys that refer to other tables.
TABLES = {
    "product": ("product_id", {"category_key": "category"}),
    "category": ("category_key", {}),
    "reviewer": ("reviewer_key", {}),
    "snapshot": ("snapshot_key", {"product_id": "product", "category_key": "category"}),
    "review": ("review_key", {"snapshot_key": "snapshot", "reviewer_key": "reviewer"}),
}


def star_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The five tables by name; a record that was landed twice counts once."""
    category_key, snapshot_key = F.md5("category").alias("category_key"), F.concat_ws("-", "delivery_id", "line_no").alias("snapshot_key")
    measures = ("discounted_price", "actual_price", "discount_percentage", "rating", "rating_count")
    described = ("product_title", "about_product", "img_link", "product_link")
    latest = history.latest_snapshot(silver.select("product_id", "category", *history.SNAPSHOT_ORDER, *described))
    records = distinct_landed(silver.select("product_id", "category", *history.SNAPSHOT_ORDER, *measures, *reviewers.REVIEW_LISTS))
    reviews = reviewers.reviewer_explode(records)
    return {
        "product": latest.select("product_id", category_key, *described),
        "category": silver.select("category").distinct().select(category_key, "category"),
        "reviewer": silver.select(F.explode(F.split("user_id", ",", -1)).alias("user_id")).distinct().select(
            F.md5("user_id").alias("reviewer_key"), "user_id"),
        "snapshot": records.select(snapshot_key, "product_id", category_key, "captured_at", *measures),
        "review": reviews.select(F.concat_ws("-", "delivery_id", "line_no", "position").alias("review_key"), snapshot_key,
                                 F.md5("user_id").alias("reviewer_key"), "position", "review_id", "review_title"),
    }


def _orphans(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """How many rows have a key that ``known`` lacks.  Rows are counted per key first, so a common key costs little."""
    used = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(known_key)).agg(F.count("*").alias("n"))
    return used.join(known.select(known_key), known_key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"))


def write_star_schema(silver: DataFrame, root: str) -> DataFrame:
    """Write the five tables below ``root``, check their keys, and publish them together.

    Returns ``table_name``, ``row_count`` and ``orphan_rows`` (rows whose key finds no row in the table it
    refers to).  If a key occurs twice or a row is orphaned, it raises and published tables stay as they were.
    """
    spark, root = silver.sparkSession, root.rstrip("/")
    checkpoint_root(spark)
    written = {name: versions.write(rows, f"{root}/{name}") for name, rows in star_tables(silver).items()}
    tables = {name: spark.read.parquet("/".join(place)) for name, place in written.items()}
    report = []
    for name, (key, references) in TABLES.items():
        repeated = tables[name].groupBy(key).agg(F.count("*").alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys")).first()
        orphans = sum(_orphans(tables[name], own, tables[other], TABLES[other][0]).first()[0] for own, other in references.items())
        if repeated["repeated_keys"] or orphans:
            raise ValueError(f"{name}: {repeated['repeated_keys']} keys occur more than once, {orphans} rows are orphaned")
        report.append((name, repeated["row_count"], orphans))
    versions.switch(spark, list(written.values()))
    return spark.createDataFrame(report, "table_name STRING, row_count BIGINT, orphan_rows BIGINT")


_COUNTS = {
    "product": "SELECT count(DISTINCT product_id) FROM silver",
    "category": "SELECT count(DISTINCT category) FROM silver",
    "reviewer": "SELECT count(DISTINCT u) FROM (SELECT unnest(string_split(user_id, ',')) AS u FROM silver)",
    "snapshot": "SELECT count(*) FROM silver",
    "review": "SELECT sum(greatest(" + ", ".join(f"len(string_split({c}, ','))" for c in reviewers.REVIEW_LISTS) + ")) FROM silver",
}

# DuckDB SQL for the star schema's report over view listing_rows.
STAR_SCHEMA_SQL = with_distinct_silver("\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(({sql}) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS orphan_rows" for name, sql in _COUNTS.items()))

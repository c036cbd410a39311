"""Serving tables: contracts, checks, conforming casts, de-duplication, upsert and diff.

A serving table is a versioned Parquet table (``marketlens.sources.versions``) with a
declared contract (``marketlens.specs.TableContract``).  Checks return violation rows (empty when
clean) so they can gate a write; ``conform`` raises instead of letting a value
wrap or vanish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.session import checkpoint_root
from marketlens.sources import versions


class ContractViolation(ValueError):
    """Raised when rows do not fit a serving table's contract."""


def ensure_table(spark: SparkSession, path: str, contract: specs.TableContract) -> DataFrame:
    """Create the table at ``path`` with its declared columns if absent; existing rows are kept.

    Raises if the stored columns are not the declared ones.
    """
    if versions.current_path(spark, path) is None:
        versions.replace(spark.createDataFrame([], contract.schema), path)
    table = versions.read(spark, path)
    declared = [(f.name, f.dataType) for f in contract.schema.fields]
    if [(f.name, f.dataType) for f in table.schema.fields] != declared:
        raise ContractViolation(f"{contract.name}: the stored columns are {table.schema.simpleString()}")
    return table


def ensure_tables(spark: SparkSession, root: str,
                  contracts: dict[str, specs.TableContract] | None = None) -> DataFrame:
    """Ensure every serving table below ``root``; one row per table with its columns and rows."""
    contracts = contracts or specs.SERVING_CONTRACTS
    parts = []
    for name, contract in contracts.items():
        table = ensure_table(spark, f"{root.rstrip('/')}/{name}", contract)
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_violations(df: DataFrame, domains: tuple[tuple[str, tuple[str, ...]], ...]) -> DataFrame:
    """Per column and offending value (NULL allowed), the rows holding a value outside the domain."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c, _ in domains]))
    cells = df.select(pairs.alias("_c")).select("_c.*")
    allowed = None
    for c, labels in domains:
        cond = (F.col("column_name") == c) & F.col("value").isin(*labels)
        allowed = cond if allowed is None else (allowed | cond)
    return (cells.where(F.col("value").isNotNull() & ~allowed)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


def not_null_violations(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Per required column, the number of NULLs (0 included), in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                                           for c in required])).alias("_r")).select("_r.*")


def conform(df: DataFrame, contract: specs.TableContract) -> DataFrame:
    """Cast ``df`` to the contract's column types, raising if any value would not fit.

    Every non-NULL value must survive its cast (an integer overflow gives NULL
    under ``try_cast`` and is caught).  One aggregation pass checks all columns
    before any row is returned.
    """
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in contract.schema.fields}
    lost = [F.count_if(F.col(name).isNotNull() & cast.isNull()).alias(name) for name, cast in casts.items()]
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()  # checked and returned, but computed once
    counts = df.agg(*lost).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ContractViolation(f"{contract.name}: values do not fit the declared types: {bad}")
    return df.select(*[cast.alias(name) for name, cast in casts.items()])


def conform_checked(df: DataFrame, contract: specs.TableContract) -> DataFrame:
    """``conform`` plus the NOT NULL and label-domain checks, all in one aggregation pass.

    Raises ``ContractViolation`` naming every failing column; returns the rows
    cast to the declared types otherwise.
    """
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in contract.schema.fields}
    aggs = [F.count_if(F.col(name).isNotNull() & cast.isNull()).alias(f"lost {name}") for name, cast in casts.items()]
    aggs += [F.count_if(casts[c].isNull()).alias(f"null {c}") for c in contract.required]
    aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*labels)).alias(f"outside domain {c}")
             for c, labels in contract.domains]
    counts = df.agg(*aggs).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ContractViolation(f"{contract.name}: {bad}")
    return df.select(*[cast.alias(name) for name, cast in casts.items()])


def serving_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equals NULL), with how many copies there were."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedup_table(spark: SparkSession, path: str) -> DataFrame:
    """Replace the serving table's rows by one copy of each distinct row; return them with their copies."""
    counted = serving_dedup(versions.read(spark, path))
    checkpoint_root(spark)
    counted = counted.checkpoint()
    versions.replace(counted.drop("copies"), path)
    return counted


def _nulls_last(columns: list[str]) -> F.Column:
    """A struct whose ordering puts NULLs after values, column by column."""
    fields = []
    for c in columns:
        fields += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*fields)


def latest_published(published: DataFrame, key: str = "product_id", stamp: str = "published_at") -> DataFrame:
    """Every published row carrying its product's latest publish time."""
    latest = published.groupBy(key).agg(F.max(stamp).alias(stamp))
    return published.join(latest, [key, stamp], "left_semi")


def upsert_product_summary(fresh: DataFrame, published: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Fresh summary rows replace a product's rows; other products keep one latest published row."""
    contract = specs.PRODUCT_SUMMARY_CONTRACT
    columns = [f.name for f in contract.schema.fields]
    checkpoint_root(fresh.sparkSession)
    fresh_rows = conform(fresh, contract).withColumn("published_at", F.lit(run_time).cast("timestamp")).checkpoint()
    others = latest_published(published).join(fresh_rows.select("product_id"), "product_id", "left_anti")
    rest = [c for c in columns if c != "product_id"]
    kept = (others.groupBy("product_id", "published_at").agg(F.min(_nulls_last(rest)).alias("_row"))
            .select("product_id", *[F.col(f"_row.{c}").alias(c) for c in rest], "published_at"))
    return fresh_rows.select(*columns, "published_at").unionByName(kept.select(*columns, "published_at"))


def upsert_serving_table(spark: SparkSession, path: str, fresh: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Merge a fresh product summary into the serving table at ``path``, replacing its rows in one step.

    Rerunning with the same input leaves the same rows.
    """
    versions.replace(upsert_product_summary(fresh, versions.read(spark, path), run_time), path)
    return versions.read(spark, path)


def published_vs_fresh(fresh: DataFrame, published: DataFrame) -> DataFrame:
    """Products added (only fresh), removed (only published) or changed (no latest published row matches).

    Both sides are reduced to comparison keys and grouped together twice: first
    by product and key (NULL equals NULL there), which tells whether some
    published row matches the fresh one, then by product.  Each input is read
    once and no product is paired with anything.
    """
    def keyed(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "product_id",
            F.round(F.col("avg_rating").cast("double").cast("decimal(38,10)"), 2).alias("k_rating"),
            F.col("rating_count").cast("bigint").alias("k_count"),
            F.round(F.col("discounted_price").cast("double").cast("decimal(38,10)"), 2).alias("k_price"),
            F.col("rating_bucket").alias("k_bucket"),
            F.lit(side == "fresh").alias("is_fresh"), F.lit(side == "published").alias("is_published"))

    both = keyed(fresh, "fresh").unionByName(keyed(latest_published(published), "published"))
    per_key = both.groupBy("product_id", "k_rating", "k_count", "k_price", "k_bucket").agg(
        F.max("is_fresh").alias("f"), F.max("is_published").alias("p"))
    per_product = per_key.groupBy("product_id").agg(
        F.max("f").alias("has_fresh"), F.max("p").alias("has_published"), F.max(F.col("f") & F.col("p")).alias("matched"))
    change = (F.when(F.col("has_fresh") & ~F.col("has_published"), "added")
              .when(~F.col("has_fresh") & F.col("has_published"), "removed")
              .when(~F.col("matched"), "changed"))
    return per_product.select("product_id", change.alias("change")).where(F.col("change").isNotNull())


# DuckDB SQL for domain_violations over view published_products.
DOMAIN_VIOLATIONS_SQL = """
SELECT 'rating_bucket' AS column_name, rating_bucket AS value, count(*) AS row_count FROM published_products
WHERE rating_bucket IS NOT NULL AND rating_bucket NOT IN ('Excellent', 'Good', 'Average', 'Poor') GROUP BY 2
UNION ALL
SELECT 'rating_strength', rating_strength, count(*) FROM published_products
WHERE rating_strength IS NOT NULL AND rating_strength NOT IN ('Very High', 'High', 'Medium', 'Low') GROUP BY 2
"""

# DuckDB SQL for not_null_violations over view published_top_products.
NOT_NULL_VIOLATIONS_SQL = """
SELECT 'rank' AS column_name, count(*) - count(rank) AS null_count FROM published_top_products
"""

# DuckDB SQL for serving_dedup over view published_products.
SERVING_DEDUP_SQL = """
SELECT *, count(*) AS copies FROM published_products GROUP BY ALL
"""


def _published_vs_fresh_sql() -> str:
    from marketlens.operators.reports import PRODUCT_SUMMARY_SQL
    return f"""
WITH fresh AS ({PRODUCT_SUMMARY_SQL}),
pub AS (SELECT * FROM published_products p
        WHERE published_at = (SELECT max(published_at) FROM published_products q WHERE q.product_id = p.product_id)),
fk AS (SELECT product_id, round(CAST(CAST(avg_rating AS DOUBLE) AS DECIMAL(38,10)), 2) AS r, rating_count AS c,
              round(CAST(CAST(discounted_price AS DOUBLE) AS DECIMAL(38,10)), 2) AS p, rating_bucket AS b FROM fresh),
pk AS (SELECT product_id, round(CAST(CAST(avg_rating AS DOUBLE) AS DECIMAL(38,10)), 2) AS r, rating_count AS c,
              round(CAST(CAST(discounted_price AS DOUBLE) AS DECIMAL(38,10)), 2) AS p, rating_bucket AS b FROM pub)
SELECT product_id, 'added' AS change FROM (SELECT DISTINCT product_id FROM fresh)
WHERE product_id NOT IN (SELECT product_id FROM published_products)
UNION ALL
SELECT DISTINCT product_id, 'removed' FROM published_products WHERE product_id NOT IN (SELECT product_id FROM fresh)
UNION ALL
SELECT product_id, 'changed' FROM fk
WHERE product_id IN (SELECT product_id FROM published_products)
  AND NOT EXISTS (SELECT 1 FROM pk WHERE pk.product_id = fk.product_id AND pk.r IS NOT DISTINCT FROM fk.r
                  AND pk.c IS NOT DISTINCT FROM fk.c AND pk.p IS NOT DISTINCT FROM fk.p
                  AND pk.b IS NOT DISTINCT FROM fk.b)
"""


# DuckDB SQL for published_vs_fresh_diff over views listing_rows and published_products.
PUBLISHED_VS_FRESH_DIFF_SQL = _published_vs_fresh_sql()


def _upsert_sql() -> str:
    from marketlens.operators.reports import PRODUCT_SUMMARY_SQL
    rest = ("product_title, category, avg_rating, rating_count, discounted_price, actual_price, discount_percentage, "
            "price_difference, rating_bucket, rating_strength")
    order = ", ".join(f"{c.strip()} NULLS LAST" for c in rest.split(","))
    return f"""
WITH fresh AS ({PRODUCT_SUMMARY_SQL}),
latest AS (SELECT * FROM published_products p
           WHERE published_at = (SELECT max(published_at) FROM published_products q WHERE q.product_id = p.product_id)
             AND product_id NOT IN (SELECT product_id FROM fresh)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS rn FROM latest)
SELECT product_id, product_title, category, avg_rating, rating_count, CAST(discounted_price AS FLOAT) AS discounted_price,
       CAST(actual_price AS FLOAT) AS actual_price, discount_percentage,
       CAST(price_difference AS FLOAT) AS price_difference, rating_bucket, rating_strength,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS published_at
FROM fresh
UNION ALL
SELECT product_id, {rest}, published_at FROM ranked WHERE rn = 1
"""


# DuckDB SQL for product_summary_upsert (run time 2025-01-01 UTC) over views listing_rows and published_products.
PRODUCT_SUMMARY_UPSERT_SQL = _upsert_sql()

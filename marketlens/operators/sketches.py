"""Approximate and exact distribution summaries, top-n and sampling of silver listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_distinct_silver, with_silver
from marketlens.operators.ordered import with_running_total

QUARTILES = (("q1", "0.25"), ("median", "0.5"), ("q3", "0.75"))


def approx_distinct_products(silver: DataFrame, group: str = "category", log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct products per group, from ``2 ** log_registers`` registers.

    The sketch is a partial aggregate of bounded size.  It lists the values of small groups, which
    makes their counts exact; for large ones the standard error is under 1%.
    """
    return silver.groupBy(group).agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", F.lit(log_registers))), F.lit(1))
        .cast("bigint").alias("est_products"))


def approx_price_quantiles(silver: DataFrame, group: str = "category", accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of discounted price per group from a mergeable quantile sketch.

    Rank error is about n / accuracy; returned values are actual prices.
    """
    q = F.percentile_approx("discounted_price", [0.5, 0.9], accuracy)
    return (silver.groupBy(group).agg(q.alias("_q"))
            .select(group, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def exact_price_quantiles(silver: DataFrame, group: str = "discount_bucket") -> DataFrame:
    """Exact quartiles of discounted price per group, linear between closest ranks, as DOUBLE.

    Works on distinct (group, price) counts rather than rows: cumulative counts
    (range-partitioned, so a large group is spread over many tasks) locate the
    two ranks each quartile needs, and the interpolation is exact decimal
    arithmetic.
    """
    counts = silver.groupBy(group, "discounted_price").agg(F.count(F.lit(1)).alias("_n"))
    cumulated = with_running_total(counts, group, [F.col("discounted_price")], "_n")
    def holds(rank: F.Column) -> F.Column:
        return (F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))

    aggs = []
    for name, q in QUARTILES:
        h = F.lit(1) + (F.col("_total") - 1).cast("decimal(20,0)") * F.lit(q).cast("decimal(3,2)")
        lo = F.floor(h)
        aggs.append(F.max(F.when(holds(lo), F.col("discounted_price"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(holds(lo + 1), F.col("discounted_price"))).alias(f"{name}_hi"))
        aggs.append(F.max(h - lo).alias(f"{name}_frac"))
    picked = cumulated.groupBy(group).agg(*aggs)
    out = [F.col(group)]
    for name, _ in QUARTILES:
        lo_v, hi_v, frac = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_frac")
        exact = lo_v + F.when(frac > 0, frac * (hi_v - lo_v)).otherwise(F.lit(0))
        out.append(exact.cast("double").alias(name))
    return picked.select(*out)


def top_discounted_listings(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most deeply discounted distinct listing records, with their position.

    Distinct records are first counted per discount to find the lowest one that can still matter;
    only records from there up are de-duplicated and sorted.
    """
    order = [F.desc("discount_percentage"), F.desc("price_difference"), F.asc("delivery_id"), F.asc("line_no")]
    records = silver.select("product_id", "delivery_id", "line_no", "discount_percentage", "price_difference")
    per_discount = records.groupBy("discount_percentage").agg(F.count_distinct("delivery_id", "line_no").alias("records"))
    higher = Window.orderBy(F.desc("discount_percentage")).rowsBetween(Window.unboundedPreceding, -1)
    needed = per_discount.withColumn("above", F.coalesce(F.sum("records").over(higher), F.lit(0))).where(F.col("above") < n)
    cut = needed.agg(F.min("discount_percentage")).first()[0]
    top = (records.where(F.col("discount_percentage") >= F.lit(cut))
           .dropDuplicates(["delivery_id", "line_no"]).orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "product_id", "delivery_id", "line_no", "discount_percentage", "price_difference")


def sample_fraction_of(keys: list[str], seed: int) -> F.Column:
    """A uniform number in [0, 1) fixed by the seed and the row's key columns."""
    bits = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42,
                      keys: tuple[str, ...] = ("delivery_id", "line_no")) -> DataFrame:
    """Keep each row with probability ``fraction``, the same in every category, reproducibly.

    The decision is a hash of the seed and the row's record key, so it does not
    depend on partitioning or task order.
    """
    return silver.where(sample_fraction_of(list(keys), seed) < F.lit(fraction))


# DuckDB SQL for exact_price_quantiles over view listing_rows.
EXACT_PRICE_QUANTILES_SQL = with_silver("""
SELECT discount_bucket,
       quantile_cont(CAST(discounted_price AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(discounted_price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(discounted_price AS DOUBLE), 0.75) AS q3
FROM silver GROUP BY discount_bucket
""")

# DuckDB SQL for top_discounted_listings over view listing_rows.
TOP_DISCOUNTED_LISTINGS_SQL = with_distinct_silver("""
SELECT CAST(position AS INTEGER) AS position, product_id, delivery_id, line_no, discount_percentage, price_difference
FROM (SELECT *, row_number() OVER (ORDER BY discount_percentage DESC, price_difference DESC,
                                   delivery_id, line_no) AS position FROM silver)
WHERE position <= 100
""")

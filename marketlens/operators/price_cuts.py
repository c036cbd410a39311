"""Whether an advertised discount is a real price cut: prices against the product's own recent lowest price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_silver
from marketlens.operators.ordered import with_preceding

DAY_MICROS = 86_400_000_000


def genuine_discounts(silver: DataFrame, days: int = 30) -> DataFrame:
    """Every snapshot's price and advertised discount beside the lowest price in force in the ``days`` before it.

    Of snapshots taken at the same moment the last landed counts.  A price is in force until the product's
    next snapshot, so one set before the period counts if it still held when the period began.
    ``prior_low`` is NULL for a product's first snapshot; ``real_discount`` is the cut from it in per cent,
    negative after a rise, and NULL where ``prior_low`` is NULL or 0.

    Each snapshot carries the price that it ended.  The lowest price of a period is then the lowest one that
    ended within it, a window over time.  Windows run within stretches of ``days``, each with a copy of
    the stretch before, so that a product with very many snapshots is spread over tasks.
    """
    last = F.max(F.struct("delivery_id", "line_no", "discounted_price", "discount_percentage")).alias("last")
    moments = silver.groupBy("product_id", "captured_at").agg(last).select(
        "product_id", "captured_at", "last.discounted_price", "last.discount_percentage")
    ended = F.get("preceding", F.lit(0))["discounted_price"]
    period = days * DAY_MICROS
    at = F.unix_micros("captured_at")
    snapshots = with_preceding(moments, "product_id", ["captured_at"], ["discounted_price"], 1).select(
        *moments.columns, ended.alias("ended"), at.alias("at"), F.floor(at / F.lit(period)).alias("own"))
    stretches = snapshots.withColumn("stretch", F.explode(F.array("own", F.col("own") + 1)))
    before = Window.partitionBy("product_id", "stretch").orderBy("at").rangeBetween(1 - period, 0)
    lows = stretches.withColumn("prior_low", F.min("ended").over(before)).where("stretch = own")
    cut = (F.col("prior_low") - F.col("discounted_price")).cast("double") * 100 / F.nullif(F.col("prior_low").cast("double"), F.lit(0.0))
    return lows.select(*moments.columns, "prior_low", cut.alias("real_discount"))


# DuckDB SQL for genuine discounts (30 days) over view listing_rows.
GENUINE_DISCOUNTS_SQL = with_silver("""
, moments AS (
  SELECT DISTINCT ON (product_id, captured_at) product_id, captured_at, discounted_price, discount_percentage
  FROM silver ORDER BY product_id, captured_at, delivery_id DESC, line_no DESC),
periods AS (SELECT *, lead(captured_at) OVER (PARTITION BY product_id ORDER BY captured_at) AS until FROM moments),
lows AS (
  SELECT m.*, (SELECT min(p.discounted_price) FROM periods p
               WHERE p.product_id = m.product_id AND p.captured_at < m.captured_at
                 AND p.until > m.captured_at - INTERVAL 720 HOUR) AS prior_low
  FROM moments m)
SELECT *, CASE WHEN prior_low <> 0 THEN CAST(prior_low - discounted_price AS DOUBLE) * 100 / CAST(prior_low AS DOUBLE) END AS real_discount
FROM lows
""")

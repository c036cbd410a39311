"""Per-product history over time: latest snapshot, price history, changes, smoothing, velocity.

A product's snapshots are ordered by (captured_at, delivery_id, line_no).
Aggregates use ``min``/``max`` of a struct that leads with that ordering, which
Spark combines map-side, so a hot product costs one partial row per task.  The
two ordered computations (price changes, moving average) use the range-
partitioned window of ``marketlens.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.rounding import half_up_quotient, rounded_mean, unscaled
from marketlens.functions.sqltext import duck_rounded_mean
from marketlens.operators.cleaning import with_distinct_silver, with_silver
from marketlens.operators.ordered import with_preceding

SNAPSHOT_ORDER = ("captured_at", "delivery_id", "line_no")


def _ordered_struct(*fields: str) -> F.Column:
    return F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], *[F.col(c) for c in fields])


def latest_snapshot(silver: DataFrame) -> DataFrame:
    """Each product's last snapshot with all its columns (a later re-sent copy wins ties)."""
    columns = silver.columns
    rest = [c for c in columns if c not in SNAPSHOT_ORDER and c != "product_id"]
    # Written as text, which is put together much faster than column by column: streams do it for every batch.
    last = F.expr(f"max(struct({', '.join(f'`{c}`' for c in [*SNAPSHOT_ORDER, *rest])})) AS _last")
    return silver.groupBy("product_id").agg(last).selectExpr(*[c if c == "product_id" else f"_last.`{c}`" for c in columns])


def price_history(silver: DataFrame) -> DataFrame:
    """Per product: snapshot count, first/last/min/max price, distinct prices, first and last seen."""
    records = silver.select("product_id", *SNAPSHOT_ORDER, "discounted_price").distinct()
    rolled = records.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(_ordered_struct("discounted_price")).alias("_first"),
        F.max(_ordered_struct("discounted_price")).alias("_last"),
        F.min("discounted_price").alias("min_price"),
        F.max("discounted_price").alias("max_price"),
        F.count_distinct("discounted_price").alias("distinct_prices"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )
    return rolled.select("product_id", "snapshots",
                         F.col("_first.discounted_price").alias("first_price"),
                         F.col("_last.discounted_price").alias("last_price"),
                         "min_price", "max_price", "distinct_prices", "first_seen", "last_seen")


def price_change_events(silver: DataFrame) -> DataFrame:
    """One row per snapshot whose price differs from the product's previous snapshot.

    Copies of a record sit next to each other in snapshot order and carry the
    same price, so they never create an event and need no removal first.
    """
    records = silver.select("product_id", *SNAPSHOT_ORDER, "discounted_price")
    with_prev = with_preceding(records, "product_id", SNAPSHOT_ORDER, ["discounted_price"], 1)
    old = F.element_at(F.col("preceding"), 1)["discounted_price"]
    changed = with_prev.where((F.size("preceding") > 0) & (old != F.col("discounted_price")))
    change = half_up_quotient(unscaled((F.col("discounted_price") - old) * 100, 2), unscaled(old, 2), 2)
    return changed.select(
        "product_id",
        F.col("captured_at").alias("changed_at"),
        old.alias("old_price"),
        F.col("discounted_price").alias("new_price"),
        change.try_cast("decimal(12,2)").alias("change_pct"),
    )


def rating_moving_average(silver: DataFrame, window: int = 3, places: int = 4) -> DataFrame:
    """Each snapshot's rating with the mean of it and up to ``window - 1`` preceding snapshots."""
    records = silver.select("product_id", *SNAPSHOT_ORDER, "rating").distinct()
    with_prev = with_preceding(records, "product_id", SNAPSHOT_ORDER, ["rating"], window - 1)
    ratings = F.concat(F.array(F.col("rating")), F.transform("preceding", lambda r: r["rating"]))
    total = F.aggregate(ratings, F.lit(0).cast("decimal(20,6)"), lambda acc, x: (acc + x).cast("decimal(20,6)"))
    mean = half_up_quotient(unscaled(total, 6), F.size(ratings) * F.lit(10 ** 6), places)
    return with_prev.select("product_id", "delivery_id", "line_no", "rating",
                            mean.cast("double").alias("rating_ma3"))


def rating_count_velocity(silver: DataFrame) -> DataFrame:
    """Per product with snapshots at two or more times: rating-count growth per day."""
    rolled = silver.groupBy("product_id").agg(
        F.min(_ordered_struct("rating_count")).alias("_first"),
        F.max(_ordered_struct("rating_count")).alias("_last"),
    )
    micros = F.unix_micros("_last.captured_at") - F.unix_micros("_first.captured_at")
    days = micros / F.lit(86_400_000_000.0)
    return (rolled.where(micros > 0)
            .select("product_id",
                    F.col("_first.rating_count").alias("first_count"),
                    F.col("_last.rating_count").alias("last_count"),
                    days.alias("days"),
                    ((F.col("_last.rating_count") - F.col("_first.rating_count")) / days).alias("per_day")))


def discount_engagement_effect(silver: DataFrame) -> DataFrame:
    """Per discount band: ratings gained per day and change of rating while it applied to a product.

    Two consecutive snapshots of a product bound an interval, which belongs to
    the earlier one's band.  Of snapshots taken at the same moment the last
    landed counts.
    """
    state = F.max(F.struct("delivery_id", "line_no", "discount_bucket", "rating", "rating_count")).alias("_s")
    moments = silver.groupBy("product_id", "captured_at").agg(state).select(
        "product_id", "captured_at", F.unix_micros("captured_at").alias("at"), "_s.*")
    values = ["at", "discount_bucket", "rating", "rating_count"]
    before = F.element_at("preceding", 1)
    intervals = with_preceding(moments, "product_id", ["captured_at"], values, 1).where(F.size("preceding") > 0).select(
        "product_id", before["discount_bucket"].alias("discount_bucket"),
        (F.col("at") - before["at"]).alias("micros"),
        (F.col("rating_count").cast("long") - before["rating_count"]).alias("gained"),
        (F.col("rating") - before["rating"]).cast("decimal(10,6)").alias("change"))
    days = F.sum("micros") / F.lit(86_400_000_000.0)
    return intervals.groupBy("discount_bucket").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("intervals"), days.alias("days"),
        F.sum("gained").alias("ratings_gained"), (F.sum("gained") / days).alias("ratings_per_day"),
        rounded_mean("change", 6, 4).alias("avg_rating_change"))


# DuckDB SQL for the discount engagement effect over view listing_rows.
DISCOUNT_ENGAGEMENT_EFFECT_SQL = with_distinct_silver(f"""
SELECT discount_bucket, count(DISTINCT product_id) AS products, count(*) AS intervals, sum(micros) / 86400000000.0 AS days,
       CAST(sum(gained) AS BIGINT) AS ratings_gained, sum(gained) / (sum(micros) / 86400000000.0) AS ratings_per_day,
       {duck_rounded_mean('change', 6, 4)} AS avg_rating_change
FROM (SELECT product_id, discount_bucket, epoch_us(lead(captured_at) OVER w) - epoch_us(captured_at) AS micros,
             lead(rating_count) OVER w - rating_count AS gained, lead(rating) OVER w - rating AS change
      FROM (SELECT DISTINCT ON (product_id, captured_at) * FROM silver
            ORDER BY product_id, captured_at, delivery_id DESC, line_no DESC)
      WINDOW w AS (PARTITION BY product_id ORDER BY captured_at))
WHERE micros IS NOT NULL GROUP BY 1
""")

_ALL = ("product_id, product_title, category, discounted_price, actual_price, discount_percentage, rating, "
        "rating_count, about_product, user_id, user_name, review_id, review_title, review_content, img_link, "
        "product_link, delivery_id, line_no, captured_at, landed_at, price_difference, rating_bucket, "
        "rating_strength, discount_bucket")

_W = "PARTITION BY product_id ORDER BY captured_at, delivery_id, line_no"

# DuckDB SQL for latest_listing_snapshot over view listing_rows.
LATEST_LISTING_SNAPSHOT_SQL = with_distinct_silver(f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY captured_at DESC, delivery_id DESC, line_no DESC) AS rn
  FROM silver) WHERE rn = 1
""")

# DuckDB SQL for price_history over view listing_rows.
PRICE_HISTORY_SQL = with_distinct_silver(f"""
SELECT product_id, count(*) AS snapshots,
       arg_min(discounted_price, (captured_at, delivery_id, line_no)) AS first_price,
       arg_max(discounted_price, (captured_at, delivery_id, line_no)) AS last_price,
       min(discounted_price) AS min_price, max(discounted_price) AS max_price,
       count(DISTINCT discounted_price) AS distinct_prices,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM silver GROUP BY product_id
""")

# DuckDB SQL for price_change_events over view listing_rows.
PRICE_CHANGE_EVENTS_SQL = with_distinct_silver(f"""
SELECT product_id, changed_at, old_price, new_price,
       CASE WHEN old_price = 0 THEN NULL ELSE
         CAST(sign(new_price - old_price) *
              ((2 * abs(CAST((new_price - old_price) * 100 AS HUGEINT)) * 10000 + CAST(old_price * 100 AS HUGEINT))
               // (2 * CAST(old_price * 100 AS HUGEINT))) / 100 AS DECIMAL(12,2)) END AS change_pct
FROM (SELECT product_id, captured_at AS changed_at, discounted_price AS new_price,
             lag(discounted_price) OVER ({_W}) AS old_price FROM silver)
WHERE old_price IS NOT NULL AND old_price <> new_price
""")

# DuckDB SQL for rating_moving_average over view listing_rows.
RATING_MOVING_AVERAGE_SQL = with_distinct_silver(f"""
SELECT product_id, delivery_id, line_no, rating,
       CAST(sign(s) * ((2 * abs(s) * 10000 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 10000 AS rating_ma3
FROM (SELECT *, sum(CAST(rating * 1000000 AS HUGEINT)) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
             CAST(count(*) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) AS n FROM silver)
""")

# DuckDB SQL for rating_count_velocity over view listing_rows.
RATING_COUNT_VELOCITY_SQL = with_silver("""
SELECT product_id, first_count, last_count, days, (last_count - first_count) / days AS per_day
FROM (SELECT product_id,
             arg_min(rating_count, (captured_at, delivery_id, line_no)) AS first_count,
             arg_max(rating_count, (captured_at, delivery_id, line_no)) AS last_count,
             (epoch_us(max(captured_at)) - epoch_us(min(captured_at))) / 86400000000.0 AS days
      FROM silver GROUP BY product_id)
WHERE days > 0
""")

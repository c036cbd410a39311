"""Jobs that keep a result current as deliveries land, without computing it anew.

* the product history: every version of a product's listing with the period it was valid;
* the change feed of the product summary: what each delivery added or changed.

Both may be stopped at any time and run again (see ``marketlens.sources.ledger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import mean_from_parts, mean_parts
from marketlens.operators import reports
from marketlens.operators.cleaning import silver_listings, with_distinct_silver, with_silver
from marketlens.operators.ordered import with_preceding
from marketlens.session import checkpoint_root
from marketlens.sources import ledger

#: A change in any of these columns starts a new version of a product.
TRACKED = ("product_title", "category", "discounted_price", "actual_price", "discount_percentage", "rating_bucket", "rating_strength")

_TRACKED_TYPES = ("product_title STRING, category STRING, discounted_price DECIMAL(18,2), actual_price DECIMAL(18,2), "
                  "discount_percentage INT, rating_bucket STRING, rating_strength STRING")
SNAPSHOTS = f"product_id STRING, captured_at TIMESTAMP, delivery_id BIGINT, line_no BIGINT, {_TRACKED_TYPES}"
HISTORY = f"product_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN, {_TRACKED_TYPES}"

SUMMARY = ("product_title STRING, category STRING, avg_rating DOUBLE, rating_count INT, discounted_price DECIMAL(18,2), actual_price DECIMAL(18,2), "
           "discount_percentage INT, price_difference DECIMAL(19,2), rating_bucket STRING, rating_strength STRING")
FEED = f"delivery_id BIGINT, landed_at TIMESTAMP, product_id STRING, op STRING, {SUMMARY}"


def _of(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Silver listings of some deliveries."""
    return silver_listings(raw.join(deliveries.select("delivery_id"), "delivery_id", "left_semi").select(*raw.columns))


def one_per_time(snapshots: DataFrame) -> DataFrame:
    """Of a product's snapshots with the same ``captured_at``, the last by ``delivery_id``, then ``line_no``."""
    last = F.max(F.struct("delivery_id", "line_no", *TRACKED)).alias("last")
    return snapshots.groupBy("product_id", "captured_at").agg(last).select("product_id", "captured_at", "last.*")


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """Runs of a product's snapshots without a change in a tracked column, each with the time it was valid.

    ``snapshots`` has one row per product and time.  A product with very many is spread over tasks.
    """
    before = with_preceding(snapshots, "product_id", ["captured_at"], list(TRACKED), 1)
    same = F.coalesce(F.get("preceding", F.lit(0)) == F.struct(*TRACKED), F.lit(False))
    starts = before.where(~same).drop("preceding").withColumn("back", -F.unix_micros("captured_at"))
    ends = with_preceding(starts, "product_id", ["back"], ["captured_at"], 1)
    valid_to = F.get("preceding", F.lit(0))["captured_at"]
    return ends.select("product_id", F.col("captured_at").alias("valid_from"), valid_to.alias("valid_to"),
                       valid_to.isNull().alias("is_current"), *TRACKED)


def update_product_history(raw: DataFrame, root: str, max_deliveries: int | None = None) -> DataFrame:
    """Take in the deliveries that landed since the last run and return the whole history.

    Next to the history, one snapshot per product and time is stored, so late rows find their place and
    may split, extend or replace versions.  Versions are computed anew for products that the new
    deliveries hold, and only the buckets of such products are written.  The order of deliveries and
    repeated rows don't matter; without new deliveries nothing is written.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    checkpoint_root(spark)
    pending = ledger.pending_deliveries(raw, root, max_deliveries)
    if not pending.isEmpty():
        new = one_per_time(_of(raw, pending)).checkpoint()
        buckets = ledger.touched_buckets(new, "product_id")
        stored = ledger.read(spark, root, "snapshots", SNAPSHOTS, buckets)
        snapshots = one_per_time(stored.unionByName(new)).checkpoint()
        products = new.select("product_id").distinct().checkpoint()
        versions = listing_versions(snapshots.join(products, "product_id", "left_semi"))
        others = ledger.read(spark, root, "history", HISTORY, buckets).join(products, "product_id", "left_anti")
        ledger.commit(spark, root, {"snapshots": (snapshots, "product_id"), "history": (others.unionByName(versions), "product_id")},
                      {"deliveries": pending})
    return ledger.read(spark, root, "history", HISTORY)


TOTALS = ("product_id STRING, rating__sum DECIMAL(38,6), rating__n BIGINT, rating_count INT, cheapest STRUCT<discounted_price: DECIMAL(18,2), "
          "actual_price: DECIMAL(18,2), discount_percentage: INT, price_difference: DECIMAL(19,2), product_title: STRING, category: STRING, "
          "rating_bucket: STRING, rating_strength: STRING>")


def update_summary_feed(raw: DataFrame, root: str, max_deliveries: int | None = None) -> DataFrame:
    """Append what each new delivery changed in the product summary to a stored feed, and return the whole feed.

    Deliveries follow each other by the time they landed, then ``delivery_id``.  After each, every product whose
    summary row is new (``insert``) or differs from the one before (``update``) gets a row.  A summary
    follows from a few totals that can be added up: those of earlier runs are stored, and those of new deliveries
    are taken once per product and delivery, so all deliveries of a run are handled together.

    Feed, totals and the list of deliveries change in one step, so a delivery's changes appear exactly once,
    also after a stop.  A delivery is expected to land after those taken in before it; one that
    doesn't is added after them.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    checkpoint_root(spark)
    pending = ledger.pending_deliveries(raw, root, max_deliveries)
    if not pending.isEmpty():
        clean = _of(raw, pending)
        parts = clean.groupBy("product_id", "delivery_id").agg(
            *mean_parts("rating", 6, "rating"), F.max("rating_count").alias("rating_count"), F.min(F.struct(*reports.ATTRIBUTE_ORDER)).alias("cheapest"),
            F.max("landed_at").alias("landed_at")).checkpoint()
        landed = parts.groupBy("delivery_id").agg(F.max("landed_at").alias("landed_at"))
        parts = parts.drop("landed_at").join(landed, "delivery_id")
        buckets = ledger.touched_buckets(parts, "product_id")
        stored = ledger.read(spark, root, "totals", TOTALS, buckets)
        steps = stored.unionByName(parts, allowMissingColumns=True).checkpoint()

        # Stored totals come first: their delivery is NULL.
        order = Window.partitionBy("product_id").orderBy("landed_at", "delivery_id")
        upto = order.rowsBetween(Window.unboundedPreceding, 0)
        sums = [F.sum("rating__sum").over(upto).alias("rating__sum"), F.sum("rating__n").over(upto).alias("rating__n"),
                F.max("rating_count").over(upto).alias("rating_count"), F.min("cheapest").over(upto).alias("cheapest")]
        names = [field.split(" ")[0] for field in SUMMARY.split(", ")]
        summary = steps.select("delivery_id", "landed_at", "product_id", *sums).withColumn("avg_rating", mean_from_parts("rating", 6, 2))
        summary = summary.select("delivery_id", "landed_at", "product_id", F.struct(
            *[F.col(n) if n in ("avg_rating", "rating_count") else F.col("cheapest")[n].alias(n) for n in names]).alias("now"))
        before = summary.withColumn("before", F.lag("now").over(order))
        changed = before.where("delivery_id is not null and (before is null or before <> now)")
        op = F.when(F.col("before").isNull(), "insert").otherwise("update")
        totals = steps.groupBy("product_id").agg(F.sum("rating__sum").cast("decimal(38,6)").alias("rating__sum"), F.sum("rating__n").alias("rating__n"),
                                                 F.max("rating_count").alias("rating_count"), F.min("cheapest").alias("cheapest"))
        ledger.commit(spark, root, {"totals": (totals, "product_id")},
                      {"feed": changed.select("delivery_id", "landed_at", "product_id", op.alias("op"), "now.*"), "deliveries": pending})
    return ledger.read(spark, root, "feed", FEED)


# DuckDB SQL for the product history over view listing_rows.
PRODUCT_HISTORY_SQL = with_distinct_silver(f"""
, snapshots AS (
  SELECT product_id, captured_at, {', '.join(TRACKED)} FROM silver
  QUALIFY row_number() OVER (PARTITION BY product_id, captured_at ORDER BY delivery_id DESC, line_no DESC) = 1),
starts AS (
  SELECT * FROM snapshots
  QUALIFY ({', '.join(TRACKED)}) IS DISTINCT FROM lag(({', '.join(TRACKED)})) OVER (PARTITION BY product_id ORDER BY captured_at))
SELECT product_id, captured_at AS valid_from, lead(captured_at) OVER w AS valid_to, lead(captured_at) OVER w IS NULL AS is_current,
       {', '.join(TRACKED)}
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY captured_at)
""")

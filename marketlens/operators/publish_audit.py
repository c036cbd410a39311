"""What a serving table got wrong at the time it was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_silver
from marketlens.operators.history import SNAPSHOT_ORDER

#: Published columns that are compared with the listing, and the type both are compared in.
COMPARED = {"product_title": "string", "category": "string", "discounted_price": "float", "actual_price": "float", "discount_percentage": "int"}


def listing_as_of(snapshots: DataFrame, times: DataFrame) -> DataFrame:
    """The last snapshot of a product at or before given times: ``product_id``, ``at`` and the snapshot as ``listing``.

    ``times`` has ``product_id`` and ``at``.  Every snapshot first counts for the next of its product's
    times only, where the last one is picked while rows are still spread over tasks; what each time then
    lacks is taken from the time before.  So no product's snapshots meet in one task, and only as many
    rows as there are times are put in order.  ``listing`` is NULL before a product's first snapshot.
    """
    times = times.select("product_id", "at").distinct()
    asked = times.groupBy("product_id").agg(F.sort_array(F.collect_list("at")).alias("times"))
    following = F.get(F.filter("times", lambda t: t >= F.col("captured_at")), F.lit(0))
    rest = [c for c in snapshots.columns if c not in (*SNAPSHOT_ORDER, "product_id")]
    last = snapshots.join(asked, "product_id").select("product_id", following.alias("at"), F.struct(*SNAPSHOT_ORDER, *rest).alias("listing"))
    last = last.where("at is not null").groupBy("product_id", "at").agg(F.max("listing").alias("listing"))
    upto = Window.partitionBy("product_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return times.join(last, ["product_id", "at"], "left").select("product_id", "at", F.max("listing").over(upto).alias("listing"))


def listing_at_publish_time(published: DataFrame, silver: DataFrame) -> DataFrame:
    """Every published product beside its listing in force at ``published_at``, with the names of the columns that differ."""
    snapshots = silver.select("product_id", *SNAPSHOT_ORDER, *COMPARED)
    listings = listing_as_of(snapshots, published.select("product_id", F.col("published_at").alias("at")))
    both = published.join(listings.withColumnRenamed("at", "published_at"), ["product_id", "published_at"])
    differs = [F.when(~F.col(c).cast(t).eqNullSafe(F.col("listing")[c].cast(t)), F.lit(c)) for c, t in COMPARED.items()]
    wrong = F.when(F.col("listing").isNotNull(), F.concat_ws(",", *differs))
    return both.select("product_id", "published_at", F.col("discounted_price").alias("published_price"),
                       *[F.col("listing")[c].alias(c) for c in ("captured_at", *COMPARED)], wrong.alias("wrong_columns"))


_WRONG = ", ".join(f"CASE WHEN CAST(p.{c} AS {t}) IS DISTINCT FROM CAST(s.{c} AS {t}) THEN '{c}' END" for c, t in COMPARED.items())

# DuckDB SQL for listing_at_publish_time over views published_products and listing_rows.
LISTING_AT_PUBLISH_TIME_SQL = with_silver(f"""
, numbered AS (SELECT *, row_number() OVER () AS n FROM published_products),
in_force AS (
  SELECT p.n, s.* FROM numbered p JOIN silver s ON s.product_id = p.product_id AND s.captured_at <= p.published_at
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY s.captured_at DESC, s.delivery_id DESC, s.line_no DESC) = 1)
SELECT p.product_id, p.published_at, p.discounted_price AS published_price, s.captured_at, s.product_title, s.category,
       s.discounted_price, s.actual_price, s.discount_percentage,
       CASE WHEN s.product_id IS NOT NULL THEN concat_ws(',', {_WRONG}) END AS wrong_columns
FROM numbered p LEFT JOIN in_force s USING (n)
""")

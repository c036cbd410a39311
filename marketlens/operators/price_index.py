"""How prices move in a category, whatever products enter or leave it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_silver
from marketlens.operators.history import SNAPSHOT_ORDER
from marketlens.operators.rollups import capture_month


def monthly_prices(silver: DataFrame) -> DataFrame:
    """Each product's price in every month from its first to its last snapshot: ``product_id``, ``category``, ``month``, ``price``.

    A month's price is that of the last snapshot up to its end; the category is that of a product's very
    last snapshot.  Only one row per product and month is put in order.
    """
    month = F.to_date(F.concat(capture_month(), F.lit("-01")))
    last = F.max(F.struct(*SNAPSHOT_ORDER, "category", "discounted_price")).alias("last")
    months = silver.where("discounted_price <> 0").groupBy("product_id", month.alias("month")).agg(last)
    product = Window.partitionBy("product_id")
    until = F.add_months(F.lead("month").over(product.orderBy("month")), -1)
    months = months.select("product_id", F.max("last").over(product)["category"].alias("category"), "month",
                           F.col("last.discounted_price").alias("price"), until.alias("until"))
    return months.select("product_id", "category", F.explode(F.expr("sequence(month, coalesce(until, month), interval 1 month)")).alias("month"), "price")


def category_price_index(silver: DataFrame) -> DataFrame:
    """Per category and month: products with a price, those that had one the month before, and the chained index.

    The index starts at 100 and follows the geometric mean of price changes of products priced in both
    months, so products that enter or leave don't move it.  Months in which a category has no priced
    product are listed too.
    """
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("month"))
    prices = monthly_prices(silver).withColumn("before", before)
    change = F.avg(F.ln(F.col("price").cast("double") / F.col("before").cast("double")))
    months = prices.groupBy("category", "month").agg(F.count("*").alias("products"), F.count("before").alias("matched_products"), change.alias("change"))
    order = Window.partitionBy("category").orderBy("month")
    following = F.lead("month").over(order)
    # The months up to the next one with a price have no products.
    months = months.withColumn("until", F.coalesce(F.add_months(following, -1), "month"))
    months = months.select("*", F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("step", "at"))
    own = lambda c: F.when(F.col("step") == 0, F.col(c)).otherwise(F.lit(0).cast("long")).alias(c)
    change = F.when(F.col("step") == 0, F.col("change"))
    months = months.select("category", F.col("at").alias("month"), own("products"), own("matched_products"), change.alias("change"))
    index = 100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return months.select("category", "month", "products", "matched_products", index.alias("price_index"))


def category_price_alerts(silver: DataFrame, jump: float = 0.05, min_products: int = 5) -> DataFrame:
    """Months in which a category's prices moved by ``jump`` (a share) or more, up or down, from the month before.

    ``price_change`` is that of the price index: the geometric mean over products priced in both months,
    of which there must be ``min_products``, since one product's sale is no news about its category.
    ``product_id``, ``price_before`` and ``price`` are those of the product that moved most in its ratio,
    of several the last by id, as the place to look first.
    """
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("month"))
    prices = monthly_prices(silver).withColumn("price_before", before).where("price_before is not null")
    step = F.ln(F.col("price").cast("double") / F.col("price_before").cast("double"))
    most = F.max(F.struct(F.round(F.abs(step), 9), "product_id", "price_before", "price")).alias("most")
    months = prices.groupBy("category", "month").agg(F.count("*").alias("matched_products"), (F.exp(F.avg(step)) - 1).alias("price_change"), most)
    return months.where((F.col("matched_products") >= min_products) & (F.abs("price_change") >= jump)).select(
        "category", "month", "matched_products", "price_change", "most.product_id", "most.price_before", "most.price")


_MATCHED_PRICES = """
, priced AS (SELECT *, CAST(date_trunc('month', timezone('UTC', captured_at)) AS DATE) AS m FROM silver WHERE discounted_price <> 0),
spans AS (SELECT product_id, min(m) AS first, max(m) AS last, arg_max(category, (captured_at, delivery_id, line_no)) AS category
          FROM priced GROUP BY product_id),
grid AS (SELECT product_id, category, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
prices AS (SELECT g.product_id, g.category, g.month, arg_max(p.discounted_price, (p.captured_at, p.delivery_id, p.line_no)) AS price
           FROM grid g JOIN priced p ON p.product_id = g.product_id AND p.m <= g.month GROUP BY ALL),
matched AS (SELECT a.*, b.price AS before FROM prices a
            LEFT JOIN prices b ON a.product_id = b.product_id AND b.month = a.month - INTERVAL 1 MONTH)"""

# DuckDB SQL for category_price_index over view listing_rows; the index is rounded to six places.
CATEGORY_PRICE_INDEX_SQL = with_silver(_MATCHED_PRICES + """,
months AS (SELECT category, month, count(*) AS products, count(before) AS matched_products,
                  avg(ln(CAST(price AS DOUBLE) / CAST(before AS DOUBLE))) AS change FROM matched GROUP BY ALL),
every AS (SELECT category, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM months GROUP BY category)
SELECT e.category, e.month, coalesce(m.products, 0) AS products, coalesce(m.matched_products, 0) AS matched_products,
       round(100 * exp(sum(coalesce(m.change, 0)) OVER (PARTITION BY e.category ORDER BY e.month)), 6) AS price_index
FROM every e LEFT JOIN months m ON m.category = e.category AND m.month = e.month
""")

# DuckDB SQL for category_price_alerts over view listing_rows; the change is rounded to six places.
CATEGORY_PRICE_ALERTS_SQL = with_silver(_MATCHED_PRICES + """,
steps AS (SELECT category, month, product_id, before, price, ln(CAST(price AS DOUBLE) / CAST(before AS DOUBLE)) AS step
          FROM matched WHERE before IS NOT NULL)
SELECT category, month, count(*) AS matched_products, round(exp(avg(step)) - 1, 6) AS price_change,
       arg_max(product_id, (round(abs(step), 9), product_id)) AS product_id,
       arg_max(before, (round(abs(step), 9), product_id)) AS price_before,
       arg_max(price, (round(abs(step), 9), product_id)) AS price
FROM steps GROUP BY ALL HAVING count(*) >= 5 AND abs(exp(avg(step)) - 1) >= 0.05
""")

"""Small listing tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens import specs

RAW_SCHEMA = ", ".join(f"{c} STRING" for c in specs.LISTING_COLUMNS) + \
    ", delivery_id BIGINT, line_no BIGINT, captured_at TIMESTAMP, landed_at TIMESTAMP"

CAPTURED = dt.datetime(2024, 3, 1, 12, 0, 0)
LANDED = dt.datetime(2024, 3, 2, 0, 0, 0)

# The twelve-row pipeline example: (product_id, name, category, discounted, actual, pct, rating, count).
GOLDEN = [
    ("A", "cable", "wires", "₹399", "₹1,099", "64%", "4.2", "24,269"),
    ("A", "cable", "wires", "₹349", "₹1,099", "68%", "4.5", "24,270"),
    ("B", "plug", "wires", "₹200", "₹1,000", "80%", "4.0", "10,000"),
    ("B", "plug", "wires", "₹200", "₹1,000", "80%", "4.0", "10,000"),
    ("C", "hub", "wires", "₹500", "₹1,000", "50%", "4.4", "10,000"),
    ("D", "lead", "wires", "₹80", "₹100", "20%", "3.0", "10,000"),
    ("E", "clip", "wires", "₹87.50", "₹100", "12.5%", "2.9", "1,000"),
    ("F", "tie", "wires", "₹10", "₹10", "0%", "5.0", "99"),
    ("G", "lamp", "home", "₹1,499", "₹2,999", "50%", "3.9", "100"),
    ("H", "fan", "home", "₹900", "₹1,000", "10%", "n/a", "500"),
    ("I", "mop", "home", "₹90", "₹100", "10%", "4.1", None),
    ("J", "pan", "home", "Rs. 499", "₹998", "50%", "4.1", "700"),
]


def listing_row(product_id, name, category, discounted, actual, pct, rating, count, *, delivery_id=1, line_no=1,
                captured_at=CAPTURED, landed_at=LANDED, users="x", texts="x"):
    values = {c: texts for c in specs.LISTING_COLUMNS}
    values.update(product_id=product_id, product_name=name, category=category, discounted_price=discounted,
                  actual_price=actual, discount_percentage=pct, rating=rating, rating_count=count,
                  user_id=users, user_name=users, review_id=users, review_title=users)
    return tuple(values[c] for c in specs.LISTING_COLUMNS) + (delivery_id, line_no, captured_at, landed_at)


def golden_rows(spark: SparkSession) -> DataFrame:
    rows = [listing_row(*r, line_no=i + 1) for i, r in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)

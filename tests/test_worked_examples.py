"""Small listing tables whose answers were worked out by hand (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.operators import alerts, audits, cleaning, history, profiling, reviewers, rollups, serving
from tests.listings import RAW_SCHEMA, frame, listing_row


def day(n, hour=12):
    return dt.datetime(2024, 3, n, hour)


@pytest.fixture(scope="module")
def raw(spark):
    landed = {"landed_at": day(5)}
    second = listing_row("A", "cable", "wires|thin", "₹80", "₹200", "60%", "5", "16", line_no=2, captured_at=day(3), **landed)
    return frame(spark, [
        listing_row("A", "cable", "wires|thin", "₹100", "₹200", "50%", "4", "10", line_no=1, captured_at=day(1), **landed),
        second, second,
        listing_row("A", "cable", "Wires|thin", "₹80", "₹200", "60%", "3", "12", line_no=3, captured_at=day(4, 18), **landed),
        listing_row("B", "plug", "wires", "₹300", "₹200", "10%", "4", "5", line_no=4, captured_at=day(1), users="u1,u2", **landed),
        listing_row("C", "hub", "wires", "N/A", "₹200", "10%", "4", "5", line_no=5, captured_at=day(1), **landed),
    ]).cache()


@pytest.fixture(scope="module")
def silver(raw):
    return cleaning.silver_listings(raw).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_history(silver):
    assert rows(history.latest_snapshot(silver), "product_id", "line_no") == [("A", 3), ("B", 4)]
    assert rows(history.price_history(silver), "product_id", "snapshots", "first_price", "last_price", "min_price", "max_price",
                "distinct_prices") == [("A", 3, D(100), D(80), D(80), D(100), 2), ("B", 1, D(300), D(300), D(300), D(300), 1)]
    assert rows(history.price_change_events(silver)) == [("A", day(3), D(100), D(80), D(-20))]
    assert rows(history.rating_moving_average(silver), "line_no", "rating_ma3") == [(1, 4.0), (2, 4.5), (3, 4.0), (4, 4.0)]
    assert rows(history.rating_count_velocity(silver)) == [("A", 10, 12, 3.25, 2 / 3.25)]


def test_discount_engagement(silver):
    got = rows(history.discount_engagement_effect(silver), "products", "intervals", "days", "ratings_gained", "avg_rating_change")
    # 50% held for two days (10 to 16 ratings, 4 to 5 stars), 60% for 1.25 days (16 to 12, 5 to 3); both are one band.
    assert got == [(1, 2, 3.25, 2, -0.5)]


def test_rollups(silver):
    assert rows(rollups.category_level_rollup(silver)) == [
        (1, "Wires", 1, 1, 3.0), (1, "wires", 4, 2, 4.5), (2, "Wires|thin", 1, 1, 3.0), (2, "wires|thin", 3, 1, 4.67)]
    assert rows(rollups.discount_band_pivot(silver), "top_category", "total") == [("Wires", 1), ("wires", 4)]
    total = rollups.rating_discount_cube(silver).where("rating_bucket is null and discount_bucket is null")
    assert rows(total, "rows", "avg_rating_count") == [(5, 11.8)]


def test_months_are_utc_in_any_session(spark, silver):
    zone = spark.conf.get("spark.sql.session.timeZone")
    edge = silver.limit(1).selectExpr("* except (captured_at)", "timestamp_seconds(1704070800) as captured_at")  # 2024-01-01 01:00 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(rollups.monthly_discount_effectiveness(edge), "capture_month", "total_products") == [("2024-01", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_audits(raw, silver):
    assert rows(audits.discount_consistency_check(silver)) == [(1, 4, "B", 10, -50)]
    assert rows(audits.price_above_list_audit(silver)) == [("wires", 1, 1, D(-100))]
    assert rows(audits.product_category_conflicts(silver)) == [("A", 2, "wires|thin", 1)]
    assert rows(audits.late_row_audit(raw)) == [(1, 6, 5, day(1), day(5))]


def test_profiles(raw, silver):
    reasons = {r[0]: r[1:] for r in rows(profiling.drop_reason_counts(cleaning.parse_measures(raw)))}
    assert reasons == {"discounted_price": (1, 1), "*": (1, None)}
    profile = {r[0]: r[1:] for r in rows(profiling.numeric_profile(silver))}
    assert profile["rating_count"] == (5, D(59)) and profile["price_difference"] == (5, D(360))


def test_prices_with_a_line_break_are_violations(spark):
    odd = frame(spark, [listing_row("A", "x", "c", price, "₹2", "5%", "4", "1") for price in ("₹499", "₹499\n", " ₹499", None)])
    assert rows(profiling.format_violations(odd), "discounted_price") == [(" ₹499",), ("₹499\n",)]


def test_reviews(silver):
    exploded = reviewers.reviewer_explode(cleaning.distinct_landed(silver), carry=("captured_at",))
    assert rows(exploded.where("product_id = 'B'"), "position", "user_id", "review_title") == [(1, "u1", "u1"), (2, "u2", "u2")]
    assert rows(reviewers.reviewer_activity(exploded)) == [("u1", 1, 1, day(1)), ("u2", 1, 1, day(1)), ("x", 1, 1, day(1))]
    assert rows(reviewers.review_term_frequency(cleaning.distinct_landed(silver))) == [("u1", 1, 1), ("u2", 1, 1), ("x", 3, 1)]


def test_published_against_fresh(spark):
    schema = "product_id STRING, avg_rating DOUBLE, rating_count INT, discounted_price FLOAT, rating_bucket STRING, published_at TIMESTAMP"
    published = spark.createDataFrame([("same", 4.0, 1, 2.5, "Good", day(2)), ("same", 1.0, 9, 9.0, "Poor", day(1)),
                                       ("gone", 4.0, 1, 2.5, "Good", day(2)), ("moved", 4.0, 1, 2.5, "Good", day(2))], schema)
    fresh = spark.createDataFrame([("same", 4.0, 1, 2.5, "Good", None), ("moved", 4.0, 2, 2.5, "Good", None),
                                   ("new", 4.0, 1, 2.5, "Good", None)], schema)
    assert rows(serving.published_vs_fresh(fresh, published)) == [("gone", "removed"), ("moved", "changed"), ("new", "added")]


def test_delivery_alerts(spark):
    made = []
    for delivery, missing in ((1, 1), (2, 1), (3, 9)):
        made += [listing_row("A", "x", "c", "₹1", "₹2", "5%", None if i < missing else "4", "1", delivery_id=delivery, line_no=i,
                             landed_at=day(delivery)) for i in range(10)]
    got = alerts.delivery_quality(spark.createDataFrame(made + made[:3], RAW_SCHEMA)).where("column_name = 'rating'")
    assert rows(got, "delivery_id", "rows", "null_rows", "prior_share", "alert") == [
        (1, 10, 1, None, False), (2, 10, 1, 0.1, False), (3, 10, 9, 0.1, True)]

"""Advertised discounts against the lowest price of the days before."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlens import entrypoints as E
from marketlens.operators import price_cuts
from tests.oracle import assert_same

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def snapshots(spark, rows):
    """``rows``: product, hours after the start, line, price."""
    values = [(p, START + dt.timedelta(hours=h), 1, line, Decimal(price), 50) for p, h, line, price in rows]
    return spark.createDataFrame(values, "product_id string, captured_at timestamp, delivery_id long, line_no long, "
                                         "discounted_price decimal(18,2), discount_percentage int")


def lows(result):
    return {(r["product_id"], round((r["captured_at"].astimezone(dt.timezone.utc) - START).total_seconds() / 3600)): (r["prior_low"], r["real_discount"])
            for r in result.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_duckdb_sql(spark, tables, folder):
    assert_same(E.genuine_discount_audit(spark, f"{tables}/{folder}"), f"{tables}/{folder}", price_cuts.GENUINE_DISCOUNTS_SQL)


def test_periods_by_hand(spark):
    rows = [("A", 0, 1, 80), ("A", 24, 1, 100), ("A", 24 + 240, 1, 50), ("A", 24 + 241, 1, 90), ("B", 5, 1, 7), ("B", 5, 2, 0), ("B", 6, 1, 3)]
    got = lows(price_cuts.genuine_discounts(snapshots(spark, rows + rows[:2]), days=10))
    # The price of 80 ended exactly when the period before hour 264 began, so only 100 was in force in it.
    assert got == {("A", 0): (None, None), ("A", 24): (80, -25.0), ("A", 264): (100, 50.0), ("A", 265): (50, -80.0),
                   ("B", 5): (None, None), ("B", 6): (0, None)}


def test_random_snapshots_equal_a_scan_of_all_earlier_ones(spark):
    r = random.Random(4)
    rows = [("hot" if i % 3 else f"p{i % 7}", r.randrange(-500, 2000), i, r.randrange(1, 60)) for i in range(900)]
    last = {}
    for p, h, line, price in rows:
        last[p, h] = price
    want = {}
    for p, h in last:
        times = sorted(t for q, t in last if q == p and t <= h)
        held = [last[p, a] for a, b in zip(times, times[1:]) if b > h - 72]
        want[p, h] = min(held) if held else None
    assert {k: low for k, (low, _) in lows(price_cuts.genuine_discounts(snapshots(spark, rows), days=3)).items()} == want

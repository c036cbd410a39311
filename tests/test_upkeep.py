"""Jobs that keep stored results current: any split into runs, and any stop, gives the same tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens import entrypoints as E
from marketlens.operators import reports
from marketlens.operators.cleaning import silver_listings
from marketlens.plans import upkeep
from marketlens.sources import ledger
from tests.listings import frame, listing_row
from tests.oracle import assert_same

DAY = dt.datetime(2024, 3, 1)


def rows_of(df):
    return sorted(map(str, df.collect()))


def random_listings(spark, seed: int, deliveries: int = 6):
    """Snapshots that arrive in any order, some at the same time and some twice."""
    r, rows = random.Random(seed), []
    for d in range(1, deliveries + 1):
        for line in range(1, 13):
            price = r.choice(["₹100", "₹120"])
            rows.append(listing_row(r.choice("AAABC"), r.choice(["cup", "mug"]), "home", price, "₹200", "50%", r.choice(["4.0", "4.6", "n/a"]),
                                    r.choice(["90", "100"]), delivery_id=d, line_no=line, captured_at=DAY + dt.timedelta(days=r.randrange(15)),
                                    landed_at=DAY + dt.timedelta(days=20 + d)))
    return frame(spark, rows + rows[::9])


def plain_history(raw) -> list:
    """Versions by going through each product's snapshots one by one."""
    last = {}
    for s in silver_listings(raw).collect():
        at = (s["product_id"], s["captured_at"])
        if at not in last or (s["delivery_id"], s["line_no"]) >= (last[at]["delivery_id"], last[at]["line_no"]):
            last[at] = s
    out = []
    for (product, time), s in sorted(last.items()):
        values = tuple(s[c] for c in upkeep.TRACKED)
        if out and out[-1][0] == product and out[-1][4:] == values:
            continue
        if out and out[-1][0] == product:
            out[-1] = (*out[-1][:2], time, False, *out[-1][4:])
        out.append((product, time, None, True, *values))
    return out


def test_only_buckets_of_touched_products_are_written(spark, scratch):
    rows = [listing_row(p, "cup", "home", "₹100", "₹200", "50%", "4.0", "90", delivery_id=1, line_no=i) for i, p in enumerate("ABCDEFGH")]
    upkeep.update_product_history(frame(spark, rows), scratch)
    stored = {(r["name"], r["bucket"]): r["path"] for r in ledger._index(spark, scratch)}
    late = listing_row("C", "mug", "home", "₹100", "₹200", "50%", "4.0", "90", delivery_id=2, captured_at=DAY)
    assert upkeep.update_product_history(frame(spark, rows + [late]), scratch).where("product_id = 'C'").count() == 2
    now = {(r["name"], r["bucket"]): r["path"] for r in ledger._index(spark, scratch)}
    changed = {b for name, b in now if name == "history" and now[name, b] != stored[name, b]}
    assert changed == set(ledger.touched_buckets(frame(spark, [late]), "product_id"))


def plain_feed(raw) -> list:
    """Changes by computing the whole summary after each delivery."""
    clean = silver_listings(raw)
    landed = {r[0]: r[1] for r in clean.groupBy("delivery_id").agg({"landed_at": "max"}).collect()}
    out, before = [], {}
    order = sorted(landed, key=lambda d: (landed[d], d))
    for i, d in enumerate(order):
        for s in reports.product_summary(clean.where(clean["delivery_id"].isin(order[:i + 1]))).collect():
            old = before.get(s["product_id"])
            if old != s:
                out.append((d, landed[d], s["product_id"], "update" if old else "insert", *s[1:]))
                before[s["product_id"]] = s
    return out


def test_last_feed_rows_are_the_summary(spark, tables):
    folder = f"{tables}/sf0.01"
    feed = E.product_summary_change_feed(spark, folder)
    feed.createOrReplaceTempView("summary_feed")
    columns = ", ".join(c for c in feed.columns if c not in ("delivery_id", "landed_at", "op"))
    last = spark.sql(f"""SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, delivery_id DESC) AS n
                         FROM summary_feed) WHERE n = 1""")
    assert_same(last, folder, reports.PRODUCT_SUMMARY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_duckdb_sql(spark, tables, folder):
    assert_same(E.product_dimension_history(spark, f"{tables}/{folder}"), f"{tables}/{folder}", upkeep.PRODUCT_HISTORY_SQL)

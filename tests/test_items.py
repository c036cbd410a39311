"""Price index, listings as of a time, star schema and item matching."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens import entrypoints as E
from marketlens.operators import item_matching, price_index, publish_audit
from marketlens.operators.cleaning import silver_listings
from marketlens.plans import star
from tests.listings import frame, listing_row
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_duckdb_sql(spark, tables, folder):
    folder = f"{tables}/{folder}"
    assert_same(E.listing_at_publish_time(spark, folder), folder, publish_audit.LISTING_AT_PUBLISH_TIME_SQL)
    assert_same(E.bi_star_schema(spark, folder), folder, star.STAR_SCHEMA_SQL)
    rounded = E.category_price_index(spark, folder).withColumn("price_index", F.round("price_index", 6))
    assert_same(rounded, folder, price_index.CATEGORY_PRICE_INDEX_SQL)
    rounded = E.category_price_alerts(spark, folder).withColumn("price_change", F.round("price_change", 6))
    assert_same(rounded, folder, price_index.CATEGORY_PRICE_ALERTS_SQL)


def priced(product, price, month, category="home", line=1):
    return listing_row(product, "cup", category, f"₹{price}", "₹900", "5%", "4.0", "90", line_no=line, captured_at=dt.datetime(2024, month, 9))


def test_price_index_by_hand(spark):
    rows = [priced("A", 100, 1), priced("A", 200, 2), priced("A", 200, 4), priced("B", 800, 2), priced("B", 400, 3), priced("C", 10, 6), priced("A", 0, 3)]
    got = price_index.category_price_index(silver_listings(frame(spark, rows))).orderBy("month").collect()
    # February: A doubles, B enters.  March: A stays, B halves, so the index falls by the square root of two.  May has no product.
    want = [(1, 1, 0, 100), (2, 2, 1, 200), (3, 2, 2, 200 / 2**0.5), (4, 1, 1, 200 / 2**0.5), (5, 0, 0, 200 / 2**0.5), (6, 1, 0, 200 / 2**0.5)]
    assert [(r["month"].month, r["products"], r["matched_products"], round(r["price_index"], 9)) for r in got] == [
        (m, p, n, round(i, 9)) for m, p, n, i in want]


def test_price_alerts_by_hand(spark):
    rows = [priced(p, price, m) for m, prices in ((1, (100, 100, 100)), (2, (121, 100, 100)), (3, (121, 50, 200)), (4, (121, 50, 100)))
            for p, price in zip("ABC", prices)] + [priced("Z", price, m, category="toys") for m, price in ((1, 10), (2, 90))]
    silver = silver_listings(frame(spark, rows))
    got = price_index.category_price_alerts(silver, jump=0.06, min_products=3).orderBy("month").collect()
    # March: one halves, one doubles, so the category stays.  April: C halves.  Toys are a single product.
    assert [(r["category"], r["month"].month, r["product_id"], r["price_before"], r["price"]) for r in got] == [
        ("home", 2, "A", 100, 121), ("home", 4, "C", 200, 100)]
    assert [round(r["price_change"], 9) for r in got] == [round(1.21 ** (1 / 3) - 1, 9), round(0.5 ** (1 / 3) - 1, 9)]


def words(title):
    lower = unicodedata.normalize("NFKC", title).lower()
    return {w for w in re.split(r"[^\w]+|_", lower) if w}


def test_similar_titles_and_items_equal_all_pairs(spark):
    r = random.Random(9)
    vocabulary = [f"w{i}" for i in range(30)] + ["２", "2", "3pack", "USB", "usb"]
    titles = {f"p{i:03d}": " ".join(r.choice(vocabulary[:12] if i % 2 else vocabulary) for _ in range(r.randrange(0, 9))) for i in range(200)}
    titles |= {"q1": "Usb-Cable, 2 m", "q2": "cable usb ２ M m", "q3": "usb cable 3 m", "q4": "--", "q5": "a b c d e f g", "q6": "a b c d e f g h i j"}
    latest = spark.createDataFrame([(p, t, 1) for p, t in titles.items()], "product_id string, product_title string, n int")
    sets = {p: words(t) for p, t in titles.items()}
    want, links = set(), []
    for a, b in combinations(sorted(titles), 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and 10 * shared >= 7 * union:
            want.add((a, b, shared, shared / union))
            if {w for w in sets[a] if re.search(r"\d", w)} == {w for w in sets[b] if re.search(r"\d", w)}:
                links.append((a, b))
    assert {tuple(x) for x in item_matching.same_item_candidates(latest).collect()} == want
    item = {p: p for p in titles}
    for _ in titles:
        for a, b in links:
            item[a] = item[b] = min(item[a], item[b])
    assert {x["product_id"]: x["item_id"] for x in item_matching.product_items(latest).collect()} == item


@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.7, 1.0])
def test_similar_sets_of_all_sizes_equal_all_pairs(spark, threshold):
    r = random.Random(4)
    # Short sets, and long ones with more words than there are bits for them, each with some close to it.
    sets = {frozenset(r.sample(range(25), r.randrange(1, 5))) for _ in range(60)}
    for size in (9, 30, 120):
        first = r.sample(range(400), size)
        sets |= {frozenset(first[r.randrange(size // 2):] + r.sample(range(400), r.randrange(3))) for _ in range(15)}
    rows = spark.createDataFrame([(sorted(f"w{i}" for i in s),) for s in sets], "words array<string>")
    got = item_matching.similar_sets(rows, threshold).collect()
    want = {frozenset((a, b)): len(a & b) for a, b in combinations(sets, 2) if len(a & b) >= threshold * len(a | b) and a & b}
    as_set = lambda words: frozenset(int(w[1:]) for w in words)
    assert len(got) == len(want) and {frozenset((as_set(x["one"]), as_set(x["two"]))): x["shared"] for x in got} == want
    assert all(len(x["one"]) >= len(x["two"]) for x in got)


def test_sets_with_a_common_word_meet_without_their_words(spark):
    rows = spark.createDataFrame([(["cable", "usb"],), (["cable", "red", "usb"],)], "words array<string>")
    plan = item_matching.similar_sets(rows, 0.6)._jdf.queryExecution().optimizedPlan().toString()
    met = [line for line in plan.splitlines() if "Join Inner" in line and "(word#" in line]
    assert met and not any("array_intersect" in line for line in met)


def test_item_master_by_hand(spark, tables):
    latest = spark.createDataFrame([("A", "9.50", "4.0", 10), ("B", "7.00", "5.0", 30), ("C", "7.00", "1.0", 0)], "product_id string, p string, r string, rating_count int")
    latest = latest.selectExpr("product_id", "cast(p as decimal(18,2)) discounted_price", "cast(r as decimal(9,6)) rating", "rating_count")
    items = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "C")], "product_id string, item_id string")
    got = {r["item_id"]: tuple(map(str, r[1:])) for r in item_matching.item_master(latest, items).collect()}
    assert got == {"A": ("2", "7.00", "9.50", "B", "40", "4.75"), "C": ("1", "7.00", "7.00", "C", "0", "None")}
    folder = f"{tables}/sf0.01"
    assert E.item_master(spark, folder).agg(F.sum("products")).first()[0] == E.latest_listing_snapshot(spark, folder).count()

"""Approximate summaries within their stated error, sampling bounds, and brute-force audits."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from marketlens import entrypoints as E
from marketlens.operators import audits, sketches
from tests.listings import frame, listing_row


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def silver_rows(request, spark, tables):
    return E.silver(spark, f"{tables}/{request.param}").cache()


def test_approx_distinct_within_ten_percent(silver_rows):
    est = {r["category"]: r["est_products"] for r in sketches.approx_distinct_products(silver_rows).collect()}
    exact = {r["category"]: r["n"] for r in
             silver_rows.groupBy("category").agg(F.count_distinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.10 * exact[c] and est[c] >= 1 for c in exact)


def test_approx_quantiles_rank_error(silver_rows):
    values = {}
    for r in silver_rows.select("category", "discounted_price").collect():
        values.setdefault(r["category"], []).append(r["discounted_price"])
    for r in sketches.approx_price_quantiles(silver_rows).collect():
        vals = sorted(values[r["category"]])
        n = len(vals)
        assert r["p50"] <= r["p90"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            # With tied prices a value covers the ranks from (values below it) + 1 to (values up to it).
            low = sum(1 for x in vals if x < v) + 1
            high = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            assert low - (0.01 * n + 1) <= target <= high + (0.01 * n + 1)


def test_stratified_sample_is_reproducible_and_bounded(silver_rows):
    a = sketches.stratified_sample(silver_rows, 0.3, seed=11)
    b = sketches.stratified_sample(silver_rows.repartition(5), 0.3, seed=11)
    assert sorted(a.select("delivery_id", "line_no").collect()) == sorted(b.select("delivery_id", "line_no").collect())
    kept = {r["category"]: r["count"] for r in a.groupBy("category").count().collect()}
    total = {r["category"]: r["count"] for r in silver_rows.groupBy("category").count().collect()}
    for c, n in total.items():
        bound = 4 * math.sqrt(n * 0.3 * 0.7) + 1
        assert abs(kept.get(c, 0) - n * 0.3) <= bound
    assert a.columns == silver_rows.columns


def test_near_duplicate_titles_brute_force(silver_rows):
    groups = {}
    for r in silver_rows.select("product_id", "product_title").distinct().collect():
        key = " ".join(unicodedata.normalize("NFKC", r["product_title"]).lower().split())
        groups.setdefault(key, set()).add(r["product_id"])
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["normal_title"]: (r["products"], r["first_id"]) for r in audits.near_duplicate_titles(silver_rows).collect()}
    assert got == want


def test_near_duplicates_ignore_case_space_and_width(spark):
    # Made-up titles: the same words in other case, spacing and full-width digits.
    rows = [listing_row("P1", "Fast  Cable 2m", "c", "₹1", "₹2", "5%", "4", "1", line_no=1),
            listing_row("P2", "fast cable ２m", "c", "₹1", "₹2", "5%", "4", "1", line_no=2),
            listing_row("P3", "fast cable, 2m", "c", "₹1", "₹2", "5%", "4", "1", line_no=3)]
    from marketlens.operators import cleaning
    got = audits.near_duplicate_titles(cleaning.silver_listings(frame(spark, rows))).collect()
    assert [(r["normal_title"], r["products"], r["first_id"]) for r in got] == [("fast cable 2m", 2, "P1")]


def test_exact_quantiles_interpolate(spark):
    rows = [listing_row("P", "t", "c", f"₹{p}", "₹1000", "10%", "4", "1", line_no=i) for i, p in
            enumerate([10, 20, 30, 40])]
    from marketlens.operators import cleaning
    got = sketches.exact_price_quantiles(cleaning.silver_listings(frame(spark, rows))).first()
    assert (got["q1"], got["median"], got["q3"]) == (17.5, 25.0, 32.5)


def test_heavy_hitters_keep_ties_at_the_boundary(spark):
    rows = []
    counts = {"A": 5, "B": 3, "C": 3, "D": 1}
    for pid, n in counts.items():
        rows += [listing_row(pid, "t", "c", "₹1", "₹2", "5%", "4", "1", line_no=len(rows) + i) for i in range(n)]
    from marketlens.operators import cleaning
    got = {r["product_id"]: (r["rows"], r["rank"], r["share"]) for r in
           audits.heavy_hitter_products(cleaning.silver_listings(frame(spark, rows)), k=2).collect()}
    assert got == {"A": (5, 1, 0.416667), "B": (3, 2, 0.25), "C": (3, 2, 0.25)}


def test_top_discounts_with_copies_across_partitions(spark):
    import random
    rng = random.Random(5)
    rows = [(f"P{i % 13}", i, 1, rng.randint(0, 60), i % 7) for i in range(300)]
    rows += [r for r in rows if r[3] > 50] * 3
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "product_id STRING, delivery_id INT, line_no INT, discount_percentage INT, price_difference INT")
    got = sketches.top_discounted_listings(df.repartition(11), 10).orderBy("position").collect()
    ranked = sorted(set(rows), key=lambda r: (-r[3], -r[4], r[1], r[2]))[:10]
    assert [tuple(r) for r in got] == [(i, *row) for i, row in enumerate(ranked, 1)]
    assert sketches.top_discounted_listings(df.limit(0), 10).count() == 0


def test_distinct_estimates_of_small_groups_are_exact(spark):
    df = spark.range(27_000).selectExpr("cast(id % 3000 as string) as category", "cast(id as string) as product_id")
    rows = sketches.approx_distinct_products(df)
    assert rows.where("abs(est_products - 9) > 0.9").count() == 0

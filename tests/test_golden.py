"""The twelve-row pipeline example, scalar parsing cases and band edges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.functions.banding import band_label, band_score
from marketlens.functions.parsing import lenient_decimal, parse_decimal_text, parse_int_text
from marketlens.operators import cleaning, profiling, reports
from tests.listings import golden_rows


@pytest.fixture(scope="module")
def silver(spark):
    return cleaning.silver_listings(golden_rows(spark)).cache()


def test_silver_keeps_rows_one_to_nine(silver):
    assert sorted(r["line_no"] for r in silver.collect()) == list(range(1, 10))
    assert [f.dataType.simpleString() for f in silver.schema.fields][:8] == [
        "string", "string", "string", "decimal(18,2)", "decimal(18,2)", "int", "decimal(9,6)", "int"]
    assert silver.columns[-4:] == list(specs.DERIVED_COLUMNS)


def test_product_summary(silver):
    got = {r["product_id"]: r for r in reports.product_summary(silver).collect()}
    expected = {
        "A": (4.35, 24270, "349.00", "1099.00", 68, "750.00", "Excellent", "Very High"),
        "B": (4.00, 10000, "200.00", "1000.00", 80, "800.00", "Good", "Very High"),
        "C": (4.40, 10000, "500.00", "1000.00", 50, "500.00", "Good", "Very High"),
        "D": (3.00, 10000, "80.00", "100.00", 20, "20.00", "Average", "Very High"),
        "E": (2.90, 1000, "87.50", "100.00", 12, "12.50", "Poor", "High"),
        "F": (5.00, 99, "10.00", "10.00", 0, "0.00", "Excellent", "Low"),
        "G": (3.90, 100, "1499.00", "2999.00", 50, "1500.00", "Average", "Medium"),
    }
    assert set(got) == set(expected)
    for pid, (avg, count, price, actual, pct, diff, bucket, strength) in expected.items():
        r = got[pid]
        assert (r["avg_rating"], r["rating_count"], r["discounted_price"], r["actual_price"],
                r["discount_percentage"], r["price_difference"], r["rating_bucket"], r["rating_strength"]) == (
            avg, count, Decimal(price), Decimal(actual), pct, Decimal(diff), bucket, strength)


def test_category_summary(silver):
    got = {r["category"]: tuple(r)[1:] for r in reports.category_summary(silver).collect()}
    assert got == {"wires": (8, 4.00, 11205.0, 46.75, 447.81), "home": (1, 3.90, 100.0, 50.00, 1500.00)}


def test_discount_effectiveness(silver):
    got = {r["discount_bucket"]: tuple(r)[1:] for r in reports.discount_effectiveness(silver).collect()}
    assert got == {
        "Very High Discount": (4.00, 10000.00, 2),
        "High Discount": (4.25, 14659.75, 4),
        "Medium Discount": (3.00, 10000.00, 1),
        "Low Discount": (3.95, 549.50, 2),
    }


def test_top_products_keep_ties(silver, spark):
    ranked = reports.category_dense_rank(silver)
    ranks = {r["line_no"]: r["rank"] for r in ranked.collect()}
    assert ranks == {2: 1, 1: 2, 3: 3, 4: 3, 5: 3, 6: 4, 7: 5, 8: 6, 9: 1}
    top = reports.top_products(silver)
    assert top.count() == 8
    assert top.where("category = 'wires'").count() == 7


def test_profiles_on_golden(spark):
    raw = golden_rows(spark)
    violations = profiling.format_violations(raw).collect()
    assert [r["discounted_price"] for r in violations] == ["Rs. 499"]
    silver = cleaning.silver_listings(raw)
    dup = profiling.duplicate_rows(silver).collect()
    assert [(r["product_id"], r["count"]) for r in dup] == [("B", 2)]
    audit = {r["key_columns"]: r["duplicate_groups"] for r in profiling.duplicate_key_audit(silver).collect()}
    assert audit["product_id"] == 2
    assert len(audit) == 8


def test_empty_silver_gives_empty_reports_with_schemas(spark):
    empty = cleaning.silver_listings(golden_rows(spark).limit(0))
    for build in (reports.product_summary, reports.category_summary, reports.top_products,
                  reports.discount_effectiveness):
        out = build(empty)
        assert out.count() == 0
        assert len(out.columns) >= 4


SCALAR_CASES = [
    ("₹1,099", Decimal("1099.00"), 1099),
    ("₹1,39,900.01", Decimal("139900.01"), 139900),
    ("12.5%", Decimal("12.50"), 12),
    ("-5", Decimal("5.00"), 5),
    ("1e3", Decimal("13.00"), 13),
    ("10-20", Decimal("1020.00"), 1020),
    ("3,000,000,000", Decimal("3000000000.00"), None),
    ("Rs. 499", None, None),
    ("5.", None, None),
    ("1.2.3", None, None),
    ("N/A", None, None),
    (None, None, None),
    ("1.2k", Decimal("1.20"), 1),
    ("₹１５７", None, None),
]


def test_scalar_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SCALAR_CASES], "t STRING")
    got = df.select(parse_decimal_text("t").alias("d"), parse_int_text("t").alias("i")).collect()
    assert [(r["d"], r["i"]) for r in got] == [(d, i) for _, d, i in SCALAR_CASES]


def test_lenient_rating(spark):
    cases = [("4", Decimal("4")), (" 4.1 ", Decimal("4.1")), ("4.2.1", None), ("|", None), ("", None),
             ("4.5 out of 5 stars", None), (None, None), ("999.9999995", None), ("4.4999994", Decimal("4.499999"))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    got = [r[0] for r in df.select(lenient_decimal("t")).collect()]
    assert got == [e for _, e in cases]


@pytest.mark.parametrize("spec,values", [
    (specs.RATING_BANDS, [(None, 1), ("2.99", 1), ("3.0", 2), ("3.99", 2), ("4.0", 3), ("4.499", 3), ("4.5", 4),
                          ("7.0", 4)]),
    (specs.STRENGTH_BANDS, [(None, 1), ("0", 1), ("99", 1), ("100", 2), ("999", 2), ("1000", 3), ("9999", 3),
                            ("10000", 4)]),
    (specs.DISCOUNT_BANDS, [(None, 1), ("0", 1), ("19", 1), ("20", 2), ("49", 2), ("50", 3), ("79", 3), ("80", 4),
                            ("150", 4)]),
])
def test_band_edges(spark, spec, values):
    df = spark.createDataFrame([(v,) for v, _ in values], "v STRING").select(
        F.col("v").cast("decimal(12,3)").alias("v"))
    got = df.select(band_score("v", spec).alias("s"), band_label("v", spec).alias("l")).collect()
    assert [r["s"] for r in got] == [s for _, s in values]
    assert all(spec.score_of(r["l"]) == r["s"] for r in got)

"""Properties of the parsers and exact means against plain-Python versions."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.parsing import lenient_decimal, parse_decimal_text, parse_int_text
from marketlens.functions.rounding import rounded_mean

TEXT = st.text(alphabet="0123456789.,₹-% e１Rs", max_size=24)


def ref_decimal(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", kept):
        return None
    value = Decimal(kept).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def ref_int(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", kept):
        return None
    whole = int(kept.split(".")[0])
    return whole if whole <= 2**31 - 1 else None


def ref_lenient(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        ctx.Emax = 10_000
        value = Decimal(t)
        if abs(value) >= 1000:
            return None
        value = value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value + 0 if abs(value) < 1000 else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(parse_decimal_text("t").alias("d"), parse_int_text("t").alias("i")).collect()
    assert [(r["d"], r["i"]) for r in got] == [(ref_decimal(t), ref_int(t)) for t in texts]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-e |", max_size=10),
                          st.decimals(min_value=-2000, max_value=2000, places=7).map(str)), min_size=1, max_size=30))
def test_lenient_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_decimal("t")).collect()]
    assert got == [ref_lenient(t) for t in texts]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2), min_size=0, max_size=50),
       st.integers(min_value=0, max_value=4))
def test_rounded_mean_is_exact_half_up(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "v DECIMAL(18,2)").repartition(3)
    got = df.agg(rounded_mean("v", 2, places)).first()[0]
    if not values:
        assert got is None
        return
    exact = sum(values, Decimal(0)) / len(values)
    want = float(abs(exact).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)) * (1 if exact >= 0 else -1)
    assert got == want


def test_results_ignore_row_order_and_partitioning(spark, tables):
    from marketlens import entrypoints as E
    from marketlens.operators import reports
    folder = f"{tables}/sf0.01"
    silver = E.silver(spark, folder)
    shuffled = silver.repartition(7, F.rand(3))
    for build in (reports.category_summary, reports.product_summary, reports.top_products):
        assert sorted(build(silver).collect()) == sorted(build(shuffled).collect())


def test_null_and_non_null_counts_add_up(spark, tables):
    from marketlens import entrypoints as E
    folder = f"{tables}/odd"
    rows = E.listing_rows(spark, folder).count()
    nulls = {r["column_name"]: r["null_count"] for r in E.null_counts(spark, folder).where("stage = 'raw'").collect()}
    non_nulls = {r["column_name"]: r["non_null_count"] for r in E.non_null_counts(spark, folder).collect()}
    assert nulls.keys() == non_nulls.keys()
    assert all(nulls[c] + non_nulls[c] == rows for c in nulls)
    complete = E.null_counts(spark, folder).where("stage = 'complete'").collect()
    assert all(r["null_count"] == 0 for r in complete)


def test_report_totals_equal_silver_rows(spark, tables):
    from marketlens import entrypoints as E
    folder = f"{tables}/odd"
    n = E.silver(spark, folder).count()
    assert E.category_summary(spark, folder).agg(F.sum("total_products")).first()[0] == n
    assert E.discount_effectiveness(spark, folder).agg(F.sum("total_products")).first()[0] == n
    assert E.category_level_rollup(spark, folder).where("depth = 1").agg(F.sum("rows")).first()[0] == n


def test_silver_same_under_ansi_off(spark, tables):
    from marketlens import entrypoints as E
    folder = f"{tables}/odd"
    before = sorted(E.silver(spark, folder).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(E.silver(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after

"""Serving contracts, sinks and refresh jobs: checks, reruns and resuming after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import entrypoints as E
from marketlens import specs
from marketlens.operators import cleaning, reports, serving
from marketlens.plans import refresh
from marketlens.sources import parquet


def test_conform_raises_on_overflow(spark):
    df = spark.createDataFrame([("c", 2_147_483_648, 1.0, 1.0, 1.0, 1.0)],
                               "category STRING, total_products BIGINT, avg_rating DOUBLE, avg_rating_count DOUBLE, "
                               "avg_discount_percentage DOUBLE, avg_price_difference DOUBLE")
    with pytest.raises(serving.ContractViolation):
        serving.conform(df, specs.CATEGORY_SUMMARY_CONTRACT)
    ok = serving.conform(df.withColumn("total_products", F.lit(5).cast("bigint")), specs.CATEGORY_SUMMARY_CONTRACT)
    assert dict(ok.dtypes)["total_products"] == "int" and dict(ok.dtypes)["avg_rating"] == "float"


def test_domain_and_not_null_checks(spark):
    df = spark.createDataFrame([("Very High", 1), ("very high", None), (None, 0)], "rating_strength STRING, rank INT")
    bad = serving.domain_violations(df, (("rating_strength", specs.STRENGTH_BANDS.labels),)).collect()
    assert [(r["value"], r["row_count"]) for r in bad] == [("very high", 1)]
    nulls = serving.not_null_violations(df, ("rank",)).collect()
    assert [(r["column_name"], r["null_count"]) for r in nulls] == [("rank", 1)]


def test_upsert_is_idempotent(spark, tables):
    folder = f"{tables}/odd"
    fresh = reports.product_summary(E.silver(spark, folder))
    published = E.published_products(spark, folder)
    when = dt.datetime(2025, 1, 1)
    once = serving.upsert_product_summary(fresh, published, when).cache()
    assert once.count() == once.select("product_id").distinct().count()
    twice = serving.upsert_product_summary(fresh, once, when)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_parquet_overwrite_leaves_latest_rows(spark, scratch):
    path = f"{scratch}/t"
    parquet.overwrite(spark.createDataFrame([(1,), (2,)], "x INT"), path)
    parquet.overwrite(spark.createDataFrame([(3,)], "x INT"), path)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [3]


def test_gold_publish_on_empty_silver(spark, tables, scratch):
    silver = cleaning.silver_listings(E.listing_rows(spark, f"{tables}/sf0.001").limit(0))
    counts = refresh.publish_gold(silver, f"{scratch}/gold", f"{scratch}/serving").collect()
    assert len(counts) == 8 and all(r["row_count"] == 0 for r in counts)


def test_full_refresh_layers_agree(spark, tables, scratch):
    folder = f"{tables}/sf0.01"
    out = {(r["report"], r["sink"]): r["row_count"] for r in
           refresh.full_refresh(E.csv_records(spark, folder), E.deliveries(spark, folder), scratch).collect()}
    assert out[("bronze", "parquet")] == E.csv_scan_multiline(spark, folder).count()
    assert out[("silver", "parquet")] <= out[("bronze", "parquet")]
    again = {(r["report"], r["sink"]): r["row_count"] for r in
             refresh.full_refresh(E.csv_records(spark, folder), E.deliveries(spark, folder), scratch).collect()}
    assert again == out


def test_conform_checked_reports_nulls_and_domains(spark):
    rows = spark.createDataFrame([("Very High Discount", 1.0, 2.0, 3), ("Huge", 1.0, 2.0, None)],
                                 "discount_bucket STRING, avg_rating DOUBLE, avg_rating_count DOUBLE, "
                                 "total_products BIGINT")
    with pytest.raises(serving.ContractViolation) as err:
        serving.conform_checked(rows, specs.DISCOUNT_EFFECTIVENESS_CONTRACT)
    assert "null total_products" in str(err.value) and "outside domain discount_bucket" in str(err.value)


def test_jdbc_write_failure_names_the_table(spark):
    from marketlens.sources import jdbc
    df = spark.createDataFrame([(1,)], "x INT")
    # No database is involved: no JDBC driver accepts this made-up URL, so the write fails at once.
    with pytest.raises(jdbc.SinkError, match="category_summary"):
        jdbc.write_table(df, "jdbc:unknown-vendor://nowhere/db", "category_summary")

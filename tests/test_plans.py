"""Physical plans have the intended shape: no Python in the hot path, few shuffles, pushed-down scans."""

from __future__ import annotations

from marketlens import entrypoints as E


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_is_one_stage_without_python(spark, tables):
    text = plan(E.silver(spark, f"{tables}/sf0.01"))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_reports_shuffle_once(spark, tables):
    folder = f"{tables}/sf0.01"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for query in (E.category_summary, E.discount_effectiveness, E.product_summary):
            assert plan(query(spark, folder)).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_products_limits_ranks_before_the_shuffle(spark, tables):
    text = plan(E.top_products(spark, f"{tables}/sf0.01"))
    assert "WindowGroupLimit" in text
    assert text.count("FileScan") == 1 and text.count("Exchange") == 1
    assert text.index("WindowGroupLimit", text.index("Exchange")) > 0  # trimmed below the shuffle


def test_profile_columns_pruned_at_the_scan(spark, tables):
    text = plan(E.format_violations(spark, f"{tables}/sf0.01"))
    assert "ReadSchema: struct<product_id:string,discounted_price:string,delivery_id:bigint,line_no:bigint>" in text
    assert "PushedFilters: [IsNotNull(discounted_price)]" in text


def test_late_audit_reads_only_needed_columns(spark, tables):
    text = plan(E.late_row_audit(spark, f"{tables}/sf0.01"))
    assert "ReadSchema: struct<delivery_id:bigint,captured_at:timestamp,landed_at:timestamp>" in text


def test_ordered_window_never_partitions_by_product_alone(spark, tables):
    import re
    text = plan(E.price_change_events(spark, f"{tables}/sf0.01"))
    assert "hashpartitioning(_part" in text
    assert not re.search(r"hashpartitioning\(product_id#\d+, \d+\)", text)


def test_dense_ranks_and_quartiles_window_per_range_partition(spark, tables):
    import re
    folder = f"{tables}/sf0.01"
    for query, row_column in ((E.category_dense_rank, "rating_count"), (E.exact_price_quantiles, "discounted_price")):
        text = plan(query(spark, folder))
        windows = re.findall(r"windowspecdefinition\(([^)]*)", text)
        row_level = [w for w in windows if row_column in w]
        assert row_level, text
        # Windows over rows are keyed by range partition first; the others run on one row per partition.
        assert all(w.startswith("_part") for w in row_level)


def test_top_discounted_listings_sorts_only_candidates(spark, tables):
    text = plan(E.top_discounted_listings(spark, f"{tables}/sf0.01"))
    assert "TakeOrderedAndProject" in text and "Python" not in text

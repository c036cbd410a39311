"""Streaming jobs give the batch results after stops and restarts on the same checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens import entrypoints as E
from marketlens.operators import cleaning, history, reports
from marketlens.streaming import listings as S


def land(spark, raw, landing, deliveries, order):
    """Write the given deliveries as one file each, file times in landing order."""
    part = raw.where(F.col("delivery_id").isin(deliveries))
    part.repartition("delivery_id").write.mode("append").partitionBy("delivery_id").parquet(landing)
    for i, d in enumerate(order):
        folder = os.path.join(landing, f"delivery_id={d}")
        if os.path.isdir(folder):
            for name in os.listdir(folder):
                os.utime(os.path.join(folder, name), (1_700_000_000 + 10 * i,) * 2)


@pytest.fixture(scope="module")
def source(spark, tables):
    raw = E.listing_rows(spark, f"{tables}/odd")
    order = [r["delivery_id"] for r in raw.groupBy("delivery_id").agg(F.max("landed_at").alias("l"))
             .orderBy("l", "delivery_id").collect()]
    return raw, order


def run_in_two_waves(spark, source, root, start):
    raw, order = source
    landing = f"{root}/landing"
    half = max(1, len(order) // 2)
    land(spark, raw, landing, order[:half], order)
    start(S.listing_stream(spark, landing, raw.schema), f"{root}/checkpoint").awaitTermination()
    land(spark, raw, landing, order[half:], order)
    start(S.listing_stream(spark, landing, raw.schema), f"{root}/checkpoint").awaitTermination()
    start(S.listing_stream(spark, landing, raw.schema), f"{root}/checkpoint").awaitTermination()


def same_rows(a, b):
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_silver_stream_exactly_once(spark, source, scratch):
    run_in_two_waves(spark, source, scratch, lambda s, ck: S.start_silver(s, f"{scratch}/silver", ck))
    assert same_rows(spark.read.parquet(f"{scratch}/silver"), cleaning.silver_listings(source[0]))


def test_dedup_stream_passes_each_record_once(spark, source, scratch):
    run_in_two_waves(spark, source, scratch, lambda s, ck: S.start_dedup(s, f"{scratch}/rows", ck))
    got = spark.read.parquet(f"{scratch}/rows").select(*S.RAW_COLUMNS)
    assert same_rows(got, cleaning.distinct_landed(source[0]))


def test_latest_snapshot_and_top_products(spark, source, scratch):
    run_in_two_waves(spark, source, f"{scratch}/a", lambda s, ck: S.start_latest_snapshot(s, f"{scratch}/latest", ck, merge_every=2))
    assert same_rows(S.latest_snapshots(spark, f"{scratch}/latest"),
                     history.latest_snapshot(cleaning.silver_listings(source[0])))
    run_in_two_waves(spark, source, f"{scratch}/b", lambda s, ck: S.start_top_products(s, f"{scratch}/top", ck))
    assert same_rows(S.top_products_so_far(spark, f"{scratch}/top"),
                     reports.top_products(cleaning.silver_listings(source[0])))


def test_daily_counts_drop_late_rows(spark, source, scratch, tables):
    from tests.oracle import assert_same
    run_in_two_waves(spark, source, scratch,
                     lambda s, ck: S.start_daily_capture_counts(s, f"{scratch}/days", ck))
    days = S.daily_capture_counts(spark, f"{scratch}/days", f"{scratch}/checkpoint")
    assert days.agg(F.sum("rows")).first()[0] <= source[0].count()
    assert_same(days.select("window_start", "window_end", "rows", "products"), f"{tables}/odd",
                S.DAILY_CAPTURE_COUNTS_SQL)


def test_dedup_stream_keeps_records_read_late(spark, source, scratch):
    raw, order = source
    landing = f"{scratch}/landing"
    first = raw.where(F.col("delivery_id") == order[-1])
    # Made up: the same delivery again, and another whose landing time is a year earlier.
    late = first.withColumns({"delivery_id": F.lit(-1).cast("long"), "landed_at": F.col("landed_at") - F.expr("INTERVAL 365 DAYS")})
    for part in (first, first, late):
        part.coalesce(1).write.mode("append").partitionBy("delivery_id").parquet(landing)
        S.start_dedup(S.listing_stream(spark, landing, raw.schema), f"{scratch}/rows", f"{scratch}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{scratch}/rows")
    assert got.count() == 2 * cleaning.distinct_landed(first).count()


def test_interrupted_batch_leaves_the_table_readable(spark, scratch):
    merge = history_of_numbers
    apply = S.add_batches(scratch, merge, merge_every=3)
    for n in range(8):
        apply(spark.createDataFrame([(n % 3, n)], "k INT, v INT"), n)
        # A batch that stopped half-way has no success marker and is not read.
        spark.createDataFrame([(9, 9)], "k INT, v INT").write.parquet(f"{scratch}/batch={n + 100}")
        os.remove(f"{scratch}/batch={n + 100}/_SUCCESS")
        assert sorted(map(tuple, S.merged_rows(spark, scratch, merge).collect())) == sorted(
            {k: (k, v) for v in range(n + 1) for k in [v % 3]}.values())
    apply(spark.createDataFrame([(1, 7)], "k INT, v INT"), 7)
    assert S.merged_rows(spark, scratch, merge).count() == 3


def history_of_numbers(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_progress_on_a_local_disk_is_written_without_other_processes(spark, scratch):
    with S.stream_settings(spark, f"{scratch}/checkpoint"):
        assert spark.conf.get(S.PROGRESS_FILES) == S.PLAIN_FILES
    assert spark.conf.get(S.PROGRESS_FILES, None) is None


def state_parts(checkpoint):
    return len([n for n in os.listdir(f"{checkpoint}/state/0") if n.isdigit()])


def test_dedup_state_has_few_parts_whatever_the_session_shuffles_into(spark, source, scratch):
    land(spark, source[0], f"{scratch}/landing", source[1][:1], source[1])
    with S.session_setting(spark, "spark.sql.shuffle.partitions", "23"):
        S.start_dedup(S.listing_stream(spark, f"{scratch}/landing", source[0].schema), f"{scratch}/rows", f"{scratch}/ck").awaitTermination()
    assert state_parts(f"{scratch}/ck") == S.STATE_PARTITIONS


def test_daily_count_state_has_few_parts(spark, source, scratch):
    land(spark, source[0], f"{scratch}/landing", source[1][:1], source[1])
    with S.session_setting(spark, "spark.sql.shuffle.partitions", "23"):
        S.start_daily_capture_counts(S.listing_stream(spark, f"{scratch}/landing", source[0].schema), f"{scratch}/days", f"{scratch}/ck").awaitTermination()
    assert state_parts(f"{scratch}/ck") == S.STATE_PARTITIONS


@pytest.mark.parametrize("name", ["discount_effectiveness", "category_summary"])
def test_report_state_has_few_parts(spark, source, scratch, name):
    land(spark, source[0], f"{scratch}/landing", source[1][:1], source[1])
    with S.session_setting(spark, "spark.sql.shuffle.partitions", "23"):
        S.start_report(S.listing_stream(spark, f"{scratch}/landing", source[0].schema), name, f"{scratch}/served", f"{scratch}/ck").awaitTermination()
    assert state_parts(f"{scratch}/ck") == S.STATE_PARTITIONS


def test_merges_rewrite_recent_batches_only_and_can_be_replayed(spark, scratch):
    apply = S.add_batches(scratch, history_of_numbers, merge_every=2)
    for n in range(10):
        rows = spark.createDataFrame([(n, n), (0, n)], "k INT, v INT")
        apply(rows, n)
        if n in (3, 5):  # stopped after its merge, before its commit
            apply = S.add_batches(scratch, history_of_numbers, merge_every=2)
            apply(rows, n)
        assert sorted(map(tuple, S.merged_rows(spark, scratch, history_of_numbers).collect())) == [(0, n), *((k, k) for k in range(1, n + 1))]
    assert sorted(r["k"] for r in spark.read.parquet(f"{scratch}/part=9").collect()) == [0, 8, 9]


def test_sources_are_open_before_the_settings_go_back(spark, source, scratch):
    land(spark, source[0], f"{scratch}/landing", source[1][:1], source[1])
    query = S.start_top_products(S.listing_stream(spark, f"{scratch}/landing", source[0].schema), f"{scratch}/top", f"{scratch}/ck")
    assert not query.status["message"].startswith("Initializing")
    query.awaitTermination()

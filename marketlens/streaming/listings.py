"""Continuous listing jobs on Structured Streaming.

The source is a landing folder of Parquet files, one per delivery, read as a
file stream (``maxFilesPerTrigger`` files per micro-batch, oldest first).
Every query keeps its progress, and any aggregate state, in its checkpoint
folder, so a restart resumes after the last committed batch:

* silver and de-duplicated rows go to the file sink, which commits each
  batch exactly once;
* running reports are stateful aggregations whose complete result replaces the
  served report after each batch;
* daily capture counts use an event-time watermark, emit each day once when the
  watermark passes its end, and can drain still-open days from the state store
  when a bounded run ends;
* the latest-snapshot table and the top-products report are merged on reading:
  each batch adds a folder with its own rows, named by its batch id so
  that a replay replaces it; now and then the latest of these folders are merged
  into one, and more rarely all so far.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens import specs
from marketlens.functions.rounding import mean_from_parts, mean_parts
from marketlens.operators import cleaning, history, reports
from marketlens.session import path_exists
from marketlens.sources import versions

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PROGRESS_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: Parts of a query's state, fixed by the first run on a checkpoint.  Every batch commits each of them, however few rows it has.
STATE_PARTITIONS = 4

RAW_COLUMNS = specs.LISTING_COLUMNS + specs.LANDING_COLUMNS


def listing_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Listing rows landing as files below ``landing`` (partition folders allowed), in export column order."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("basePath", landing).parquet(landing))
    return stream.select(*RAW_COLUMNS)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting for queries started within the block; the session's own value comes back afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _with_sources(query: StreamingQuery) -> StreamingQuery:
    """The started query, once it has opened its sources, which read the session's settings only then."""
    while query.isActive and query.status["message"].startswith("Initializing"):
        time.sleep(0.01)
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool, interval: str):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def stream_settings(spark: SparkSession, checkpoint: str, **settings: str) -> Iterator[None]:
    """Settings for a query started within the block.

    On a local disk Spark's default way to write progress files starts a process for each, three
    times a batch; there they are written and renamed by the plain file system instead.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if local and spark.conf.get(PROGRESS_FILES, None) is None:
        settings[PROGRESS_FILES] = PLAIN_FILES
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def start_silver(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Clean each row as it lands and append it to the silver folder exactly once."""
    silver = cleaning.silver_listings(stream)
    with stream_settings(stream.sparkSession, checkpoint):
        return _with_sources(_writer(silver, checkpoint, available_now, interval).format("parquet").outputMode("append").start(sink))


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                interval: str = "1 minute", state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Pass each landed record (delivery_id, line_no) once; replays of it are dropped, however late they come.

    Seen keys are never forgotten, so they are kept in RocksDB, on local disk and
    in the checkpoint rather than in memory.
    """
    deduped = stream.dropDuplicates(["delivery_id", "line_no"])
    with stream_settings(stream.sparkSession, checkpoint, **{
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB, "spark.sql.shuffle.partitions": str(state_partitions)}):
        return _with_sources(_writer(deduped, checkpoint, available_now, interval).format("parquet").outputMode("append").start(sink))


# Running reports: group key, exact mean parts (column, scale, places), and whether to count rows.
REPORT_SPECS = {
    "discount_effectiveness": ("discount_bucket",
                               (("avg_rating", "rating", 6, 2), ("avg_rating_count", "rating_count", 0, 2))),
    "category_summary": ("category",
                         (("avg_rating", "rating", 6, 2), ("avg_rating_count", "rating_count", 0, 0),
                          ("avg_discount_percentage", "discount_percentage", 0, 2),
                          ("avg_price_difference", "price_difference", 2, 2))),
}


def finish_report(name: str, parts: DataFrame) -> DataFrame:
    """The report from its running sums and counts."""
    key, means = REPORT_SPECS[name]
    out = [F.col(key)]
    if name == "category_summary":
        out.append(F.col("total_products"))
    out += [mean_from_parts(alias, scale, places).alias(alias) for alias, _, scale, places in means]
    if name == "discount_effectiveness":
        out.append(F.col("total_products"))
    return parts.select(*out)


def start_report(stream: DataFrame, name: str, served: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute", state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Maintain report ``name`` over all rows so far.

    After each batch a new version takes the place of the served one in one step, so readers
    (``versions.read``) always find a whole report, also if a batch stops half-way.
    """
    key, means = REPORT_SPECS[name]
    aggs = [F.count(F.lit(1)).alias("total_products")]
    for alias, column, scale, _ in means:
        aggs += mean_parts(column, scale, alias)
    running = finish_report(name, cleaning.silver_listings(stream).groupBy(key).agg(*aggs))
    replace = versions.replacer(served)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace(batch)

    with stream_settings(stream.sparkSession, checkpoint, **{"spark.sql.shuffle.partitions": str(state_partitions)}):
        return _with_sources(_writer(running, checkpoint, available_now, interval).outputMode("complete").foreachBatch(publish).start())


def daily_product_counts(stream: DataFrame, delay: str = "48 hours") -> DataFrame:
    """Rows per UTC capture day and product, closing days ``delay`` behind the latest capture.

    Keying the state by (day, product) keeps every state row small however many
    products a day has; per-day totals and distinct products are the sum and
    count of these rows.
    """
    per_product = (stream.withWatermark("captured_at", delay)
                   .groupBy(F.window("captured_at", "1 day"), "product_id").agg(F.count(F.lit(1)).alias("n")))
    return per_product.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                              "product_id", "n")


def start_daily_capture_counts(stream: DataFrame, sink: str, checkpoint: str, delay: str = "48 hours",
                               available_now: bool = True, interval: str = "1 minute",
                               state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Append each (day, product) count to ``sink`` once, after the watermark passes the day's end.

    The query runs with a single stateful operator so that rows are judged late
    against the watermark of the current batch (the latest capture of all
    earlier batches minus ``delay``).
    """
    with stream_settings(stream.sparkSession, checkpoint, **{
            "spark.sql.streaming.statefulOperator.allowMultiple": "false", "spark.sql.shuffle.partitions": str(state_partitions)}):
        counts = daily_product_counts(stream, delay)
        return _with_sources(_writer(counts, checkpoint, available_now, interval).format("parquet").outputMode("append").start(sink))


def open_day_products(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(day, product) counts still held in the state of a stopped daily-count query."""
    state = spark.read.format("statestore").load(checkpoint)
    value = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        F.col("key.product_id").alias("product_id"), F.col(f"value.{value}").alias("n"))


def daily_capture_counts(spark: SparkSession, sink: str, checkpoint: str | None = None) -> DataFrame:
    """Per capture day: rows and distinct products, from the emitted (day, product) counts.

    With ``checkpoint``, days the watermark has not closed yet are added from
    the query's state, which completes a bounded run.
    """
    parts = []
    if path_exists(spark, sink):
        parts.append(spark.read.parquet(sink))
    if checkpoint is not None:
        parts.append(open_day_products(spark, checkpoint))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("window_start", "window_end").agg(F.sum("n").alias("rows"),
                                                          F.count(F.lit(1)).alias("products"))


def _complete_folders(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Batch ids N of the completely written folders ``root/kind=N``, ascending."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{kind}=*/_SUCCESS"))
    return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in done)


def _folders_since(spark: SparkSession, root: str, start: int, end: int | None) -> list[str]:
    """Folders that hold the batches after ``start`` and before ``end`` (None: all later ones)."""
    held, paths = start, []
    for kind in ("part", "batch"):
        found = [n for n in _complete_folders(spark, root, kind) if n > held and (end is None or n < end)]
        paths += [f"{root}/{kind}={n}" for n in found]
        held = max([held, *found])
    return paths


def merged_rows(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], before: int | None = None,
                more: tuple[str, ...] = ()) -> DataFrame:
    """The table kept by ``add_batches`` below ``root``, with the batches before ``before`` (default: all) and folders ``more``."""
    bases = [n for n in _complete_folders(spark, root, "base") if before is None or n < before]
    paths = [f"{root}/base={n}" for n in bases[-1:]] + _folders_since(spark, root, bases[-1] if bases else -1, before)
    return merge(spark.read.parquet(*paths, *more))


def add_batches(root: str, merge: Callable[[DataFrame], DataFrame], merge_every: int) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that keeps a merged table below ``root``.

    A batch writes only its own rows, as they are, to a folder of its own; they
    count from then on, since readers merge what they find.  Every
    ``merge_every`` batches are merged into one part, and every ``merge_every`` parts
    all rows so far become one base folder, so a row is rewritten rarely however
    large the table is.  Folders that this run wrote and no reader needs any more
    are removed a round later.  ``merge`` must be idempotent, so a batch replayed
    after a stop at any point gives the same table.
    """
    batches: list[str] = []
    merged: list[str] = []
    outdated: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = f"{root}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(latest)
        batches.append(latest)
        if (batch_id + 1) % merge_every:
            return
        whole = (batch_id + 1) % merge_every ** 2 == 0
        target = f"{root}/{'base' if whole else 'part'}={batch_id}"
        if whole:
            table = merged_rows(spark, root, merge, batch_id, (latest,))
        else:
            held = max([-1, *(n for kind in ("base", "part") for n in _complete_folders(spark, root, kind) if n < batch_id)])
            table = merge(spark.read.parquet(*_folders_since(spark, root, held, batch_id), latest))
        table.write.mode("overwrite").parquet(target)
        for folder in outdated:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        outdated[:] = [f for f in batches + (merged if whole else []) if f != target]
        merged[:] = [target] if whole else [*merged, target]
        batches.clear()

    return apply


def start_latest_snapshot(stream: DataFrame, root: str, checkpoint: str, merge_every: int = 50,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep each product's latest silver snapshot; older or late snapshots never replace newer ones."""
    silver = cleaning.silver_listings(stream)
    with stream_settings(stream.sparkSession, checkpoint):
        return _with_sources(_writer(silver, checkpoint, available_now, interval).foreachBatch(
            add_batches(root, history.latest_snapshot, merge_every)).start())


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``start_latest_snapshot`` keeps."""
    return merged_rows(spark, root, history.latest_snapshot)


TOP_COLUMNS = ("product_id", "product_title", "category", "rating", "rating_count", "discounted_price")


def _top(k: int) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: reports.top_products(rows.select(*TOP_COLUMNS), k)


def start_top_products(stream: DataFrame, root: str, checkpoint: str, k: int = 5, merge_every: int = 50,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the per-category top-k report over all rows so far.

    A row outside the top k of some batches can never be in the report, so once
    merged, these keep only their own top k.
    """
    candidates = cleaning.silver_listings(stream).select(*TOP_COLUMNS)
    with stream_settings(stream.sparkSession, checkpoint):
        return _with_sources(_writer(candidates, checkpoint, available_now, interval).foreachBatch(
            add_batches(root, _top(k), merge_every)).start())


def top_products_so_far(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The report that ``start_top_products`` keeps."""
    return merged_rows(spark, root, _top(k))


# DuckDB SQL for the daily capture counts over view listing_rows: one batch per delivery in
# (landed_at, delivery_id) order; a row is late when its day ends 48 hours or more before the
# latest capture of earlier batches.
DAILY_CAPTURE_COUNTS_SQL = """
WITH d AS (SELECT delivery_id, max(landed_at) AS l, max(captured_at) AS m FROM listing_rows GROUP BY 1),
o AS (SELECT delivery_id, max(m) OVER (ORDER BY l, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prev_m FROM d),
r AS (SELECT product_id, date_trunc('day', timezone('UTC', captured_at)) AS ws, timezone('UTC', prev_m) AS prev_m
      FROM listing_rows JOIN o USING (delivery_id))
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, count(*) AS rows, count(DISTINCT product_id) AS products
FROM r WHERE prev_m IS NULL OR ws + INTERVAL 1 DAY > prev_m - INTERVAL 48 HOURS
GROUP BY 1, 2
"""

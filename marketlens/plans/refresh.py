"""The refresh jobs: CSV deliveries -> bronze -> silver -> four gold reports -> sinks.

Each layer is written once and read back by the next, so no layer is computed
twice; counts come from ``Observation`` metrics collected during the writes,
not from extra jobs.  Every job raises at its first failure.  Reports and serving
tables are versioned (``marketlens.sources.versions``): new contents are written
and checked beside the old ones, and only when all are good do they take their
place, so a failure leaves every published table as it was and a rerun on the
same input gives the same tables.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import specs
from marketlens.operators import cleaning, reports, serving
from marketlens.session import checkpoint_root
from marketlens.sources import bronze, parquet, versions
from marketlens.sources import jdbc as jdbc_sink

log = logging.getLogger(__name__)

REPORT_BUILDERS = {
    "product_summary": reports.product_summary,
    "category_summary": reports.category_summary,
    "top_products": reports.top_products,
    "discount_effectiveness": reports.discount_effectiveness,
}


def build_silver(raw: DataFrame, silver_path: str, complete_columns: Sequence[str] | None = None) -> DataFrame:
    """Clean ``raw`` into silver at ``silver_path`` (replacing it), log the row count, return it read back."""
    observed = Observation("silver")
    clean = cleaning.silver_listings(raw, complete_columns).observe(observed, F.count(F.lit(1)).alias("rows"))
    parquet.overwrite(clean, silver_path)
    log.info("silver rows written: %s", observed.get["rows"])
    return raw.sparkSession.read.parquet(silver_path)


def publish_gold(silver: DataFrame, gold_root: str, serving_root: str | None = None,
                 jdbc: dict | None = None) -> DataFrame:
    """Build the four reports and publish each as a Parquet table and a serving table.

    All four are written as new versions below ``gold_root`` and their contracts
    checked before anything is published; if one fails, nothing changes.
    Serving tables keep their declared column types (counts as INT, prices as
    FLOAT) and have their rows replaced: versioned Parquet tables below
    ``serving_root``, or database tables when ``jdbc`` gives ``url`` (and
    optionally ``user``, ``password``, ``driver``), written from the Parquet
    reports so no report is computed twice.  Returns one row per report and
    sink with the rows the sink holds afterwards.
    """
    spark = silver.sparkSession
    gold_root = gold_root.rstrip("/")

    def build_and_check(name: str) -> tuple[list[tuple[str, str]], DataFrame]:
        written = [versions.write(REPORT_BUILDERS[name](silver), f"{gold_root}/{name}")]
        rows = serving.conform_checked(spark.read.parquet("/".join(written[0])), specs.SERVING_CONTRACTS[name])
        if serving_root is not None:
            written.append(versions.write(rows, f"{serving_root.rstrip('/')}/{name}"))
        return written, rows

    # The four reports are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(REPORT_BUILDERS)) as pool:
        futures = {name: pool.submit(build_and_check, name) for name in REPORT_BUILDERS}
        built = {name: future.result() for name, future in futures.items()}
    ready = [version for written, _ in built.values() for version in written]
    if serving_root is not None:
        serving.ensure_tables(spark, serving_root).collect()
    if jdbc is not None:
        connection = {k: v for k, v in jdbc.items() if k != "url"}
        for name, (_, rows) in built.items():
            jdbc_sink.write_table(rows, jdbc["url"], name, mode="overwrite", **connection)
    versions.switch(spark, ready)
    counts = []
    for name in REPORT_BUILDERS:
        counts.append(_count(versions.read(spark, f"{gold_root}/{name}"), name, "parquet"))
        if serving_root is not None:
            counts.append(_count(versions.read(spark, f"{serving_root.rstrip('/')}/{name}"), name, "serving"))
        if jdbc is not None:
            reader = {k: v for k, v in jdbc.items() if k in ("user", "password", "driver")}
            counts.append(_count(jdbc_sink.read_table(spark, jdbc["url"], name, **reader), name, "serving"))
    return _union(counts)


def _count(df: DataFrame, report: str, sink: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), F.lit(sink).alias("sink"), "row_count")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_from_bronze(bronze_rows: DataFrame, silver_path: str) -> DataFrame:
    """Silver over bronze: only the listing columns and derived columns decide completeness."""
    renamed = [specs.RENAMES.get(c, c) for c in specs.LISTING_COLUMNS]
    return build_silver(bronze_rows, silver_path, renamed + list(specs.DERIVED_COLUMNS))


def full_refresh(records: DataFrame, deliveries: DataFrame, root: str, expected_files: int = 1) -> DataFrame:
    """Ensure serving tables, land CSV deliveries, build silver, publish gold; stop at the first failure."""
    spark = records.sparkSession
    root = root.rstrip("/")
    serving.ensure_tables(spark, f"{root}/serving").collect()
    landed = bronze.ingest(records, deliveries, f"{root}/bronze", f"{root}/quarantine", expected_files)
    silver = silver_from_bronze(landed, f"{root}/silver")
    gold = publish_gold(silver, f"{root}/gold", f"{root}/serving")
    layers = [_count(landed, "bronze", "parquet"),
              _count(spark.read.parquet(f"{root}/silver"), "silver", "parquet")]
    return _union(layers).unionByName(gold)


COMMIT_SCHEMA = "delivery_id BIGINT, silver_rows BIGINT, landed_at TIMESTAMP, run STRING"


def committed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery processed so far, with its silver rows and the run that wrote them."""
    return versions.read(spark, f"{root.rstrip('/')}/commits", T.StructType.fromDDL(COMMIT_SCHEMA))


def committed_silver(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The silver rows of all committed runs (each run has a folder of its own)."""
    runs = [r["run"] for r in committed_deliveries(spark, root).where("silver_rows > 0").select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/silver/{run}" for run in sorted(runs)])


def incremental_refresh(raw: DataFrame, deliveries: DataFrame, root: str, max_deliveries: int | None = None) -> DataFrame:
    """Add the silver rows of all deliveries not yet processed and rebuild the reports; return the commit log.

    One run takes everything pending, in (delivered_at, delivery_id) order up to
    ``max_deliveries`` if given.  It writes its silver rows to a folder of its
    own; the commit log, replaced in one step, is what makes them count.  A run
    that stops before that leaves a folder nobody reads, and the next run starts
    over.  The reports note the log they were built from, so a run that stops
    after the commit has them rebuilt by the next one, even if nothing is pending.
    """
    spark = raw.sparkSession
    root = root.rstrip("/")
    checkpoint_root(spark)
    done = committed_deliveries(spark, root)
    pending = (raw.groupBy("delivery_id").agg(F.max("landed_at").alias("landed_at"))
               .join(done.select("delivery_id"), "delivery_id", "left_anti"))
    if max_deliveries is not None:
        order = deliveries.groupBy("delivery_id").agg(F.min("delivered_at").alias("delivered_at"))
        pending = (pending.join(order, "delivery_id", "left")
                   .orderBy(F.col("delivered_at").asc_nulls_last(), "delivery_id").limit(max_deliveries).drop("delivered_at"))
    pending = pending.checkpoint()
    schema = cleaning.silver_listings(raw).schema
    if not pending.isEmpty():
        run = f"run-{uuid.uuid4().hex[:16]}"
        clean = cleaning.silver_listings(raw.join(pending.select("delivery_id"), "delivery_id", "left_semi").select(*raw.columns))
        clean.write.parquet(f"{root}/silver/{run}")
        added = spark.read.schema(schema).parquet(f"{root}/silver/{run}").groupBy("delivery_id").agg(F.count(F.lit(1)).alias("silver_rows"))
        entries = pending.join(added, "delivery_id", "left").select(
            "delivery_id", F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"), "landed_at", F.lit(run).alias("run"))
        versions.replace(done.unionByName(entries), f"{root}/commits")
    log_version = versions.current_path(spark, f"{root}/commits")
    built_from = versions.read(spark, f"{root}/gold/built_from", T.StructType.fromDDL("log STRING")).first()
    if log_version is not None and (built_from is None or built_from["log"] != log_version):
        publish_gold(committed_silver(spark, root, schema), f"{root}/gold")
        versions.replace(spark.createDataFrame([(log_version,)], "log STRING"), f"{root}/gold/built_from")
    return committed_deliveries(spark, root).select("delivery_id", "silver_rows", "landed_at")


_REPORT_COUNT_SQL = {
    "product_summary": "SELECT count(DISTINCT product_id) FROM silver",
    "category_summary": "SELECT count(DISTINCT category) FROM silver",
    "top_products": f"SELECT count(*) FROM ({reports._RANKED}) r WHERE rank <= 5",
    "discount_effectiveness": "SELECT count(DISTINCT discount_bucket) FROM silver",
}

# DuckDB SQL for gold_publish over view listing_rows.
GOLD_PUBLISH_SQL = reports.with_silver("\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, '{sink}' AS sink, ({sql}) AS row_count"
    for name, sql in _REPORT_COUNT_SQL.items() for sink in ("parquet", "serving")))

# DuckDB SQL for incremental_refresh over view listing_rows.
INCREMENTAL_REFRESH_SQL = reports.with_silver("""
SELECT l.delivery_id, coalesce(s.n, 0) AS silver_rows, l.landed_at
FROM (SELECT delivery_id, max(landed_at) AS landed_at FROM listing_rows GROUP BY delivery_id) l
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM silver GROUP BY delivery_id) s USING (delivery_id)
""")


def _full_refresh_sql() -> str:
    from marketlens.operators.cleaning import _duck_decimal, _duck_int, _duck_label, _duck_lenient
    from marketlens.sources.bronze import BRONZE_INGEST_SQL
    listing = [specs.RENAMES.get(c, c) for c in specs.LISTING_COLUMNS]
    parsed = f"""
  SELECT product_id, product_name AS product_title, category,
         {_duck_decimal('discounted_price', 'DECIMAL(18,2)')} AS discounted_price,
         {_duck_decimal('actual_price', 'DECIMAL(18,2)')} AS actual_price,
         {_duck_int('discount_percentage')} AS discount_percentage,
         {_duck_lenient('rating', 'DECIMAL(9,6)')} AS rating,
         {_duck_int('rating_count')} AS rating_count,
         about_product, user_id, user_name, review_id, review_title, review_content, img_link, product_link,
         seller_note, delivery_id, record_no
  FROM bronze"""
    silver = f"""
  SELECT *, {_duck_label('rating', specs.RATING_BANDS)} AS rating_bucket,
         {_duck_label('discount_percentage', specs.DISCOUNT_BANDS)} AS discount_bucket
  FROM ({parsed}) p WHERE {' AND '.join(f'{c} IS NOT NULL' for c in listing)}"""
    counts = [("bronze", "parquet", "SELECT count(*) FROM bronze"), ("silver", "parquet", "SELECT count(*) FROM silver")]
    counts += [(name, sink, sql) for name, sql in _REPORT_COUNT_SQL.items() for sink in ("parquet", "serving")]
    body = "\nUNION ALL\n".join(f"SELECT '{r}' AS report, '{k}' AS sink, ({q}) AS row_count" for r, k, q in counts)
    return f"WITH bronze AS ({BRONZE_INGEST_SQL}),\nsilver AS ({silver})\n{body}"


# DuckDB SQL for full_refresh (rows per layer and sink) over views raw_csv_records and deliveries.
FULL_REFRESH_SQL = _full_refresh_sql()

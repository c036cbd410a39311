"""Stored tables that a job keeps up to date delivery by delivery.

The tables of a job lie below one root.  Rows are kept in buckets (by product, say), and a run writes
only the buckets it changes, to a folder of its own.  An index, replaced in one step, says where
the current rows of every table and bucket are.  So all tables of a job change together: a run that
stops before that leaves files nobody reads, and the next run starts over.  Files of earlier runs stay
on storage until the owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import versions

INDEX = "name STRING, bucket INT, path STRING"
BUCKETS = 64

#: The deliveries a job has taken in.
DELIVERIES = "delivery_id BIGINT, landed_at TIMESTAMP"


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _index(spark: SparkSession, root: str) -> list:
    """One row per table, bucket and folder: few, however large the tables are."""
    return versions.read(spark, f"{root}/index", T.StructType.fromDDL(INDEX)).collect()


def read(spark: SparkSession, root: str, name: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The current rows of a table, or of some of its buckets; an absent table is empty."""
    wanted = None if buckets is None else set(buckets)
    paths = [r["path"] for r in _index(spark, root) if r["name"] == name and (wanted is None or r["bucket"] in wanted)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(f"{root}/{p}" for p in paths))


def touched_buckets(rows: DataFrame, key: str) -> list[int]:
    return sorted(r[0] for r in rows.select(bucket_of(key)).distinct().collect())


def commit(spark: SparkSession, root: str, replaced: Mapping[str, tuple[DataFrame, str]], added: Mapping[str, DataFrame]) -> None:
    """Store a run's results in one step.

    ``replaced`` gives, for each table, all rows of the buckets that change, and the column they are
    bucketed by.  ``added`` gives rows that come after those a table has.
    """
    run = f"run-{uuid.uuid4().hex[:16]}"
    index = _index(spark, root)
    for name, (rows, key) in replaced.items():
        # Few files for each bucket, and several tasks for a large one.
        rows = rows.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(f"{root}/{name}/{run}")
        written = {r[0] for r in spark.read.parquet(f"{root}/{name}/{run}").select("bucket").distinct().collect()}
        index = [(n, b, path) for n, b, path in index if n != name or b not in written]
        index += [(name, b, f"{name}/{run}/bucket={b}") for b in sorted(written)]
    for name, rows in added.items():
        rows.write.parquet(f"{root}/{name}/{run}")
        index.append((name, None, f"{name}/{run}"))
    versions.replace(spark.createDataFrame(index, INDEX).coalesce(1), f"{root}/index")


def pending_deliveries(raw: DataFrame, root: str, most: int | None = None) -> DataFrame:
    """Deliveries with landed rows that the job has not taken in, in order of landing, ``most`` of them at most."""
    done = read(raw.sparkSession, root, "deliveries", DELIVERIES)
    landed = raw.groupBy("delivery_id").agg(F.max("landed_at").alias("landed_at"))
    pending = landed.join(done.select("delivery_id"), "delivery_id", "left_anti")
    return (pending if most is None else pending.orderBy("landed_at", "delivery_id").limit(most)).checkpoint()

"""Parquet datasets: replace, partitioned replace, round-trip profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.profiling import unpivot_wide


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned dataset at ``path`` so a rerun leaves only the latest rows."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def round_trip_profile(written: DataFrame) -> DataFrame:
    """Per column of a dataset read back: its type, the row count and the NULL count, in one pass."""
    cols = written.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{c}") for c in cols]
    wide = written.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"row_count__{c}", F.col("_rows"))
    profile = unpivot_wide(wide, cols, ["row_count", "null_count"])
    types = written.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in written.schema.fields], "column_name STRING, data_type STRING")
    return types.join(profile, "column_name").select("column_name", "data_type", "row_count", "null_count")

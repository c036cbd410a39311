"""Ordered per-key computations that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task, so a product
holding a tenth of all rows becomes a tenth of the job in a single task.  Here
rows are range-partitioned on (key, ordering columns) instead: a hot key is
spread over many consecutive partitions, each partition computes its local
window, and the few rows that cross a partition boundary are stitched in from a
carry table whose size is bounded by partitions x k (so it is safe to broadcast).
The range-partitioned rows are checkpointed once (an eager job), so the
partition numbers are computed a single time and shared by every branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def with_preceding(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], k: int,
                   output: str = "preceding", partitions: int | None = None) -> DataFrame:
    """Add ``output``: the ``values`` of the up to ``k`` rows before each row within its key.

    Rows are ordered by ``order`` (ascending, unique within a key).  The array
    holds structs of ``values``, nearest row first, and is shorter than ``k``
    for the first rows of a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    values = list(values)
    checkpoint_root(spark)
    # Materialise the range partitioning once: every branch below sees the same partition numbers,
    # and a lost executor recomputes from the checkpoint rather than re-sampling range bounds.
    ranged = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    local_group = Window.partitionBy("_part", key)
    forward = local_group.orderBy(*order)
    backward = local_group.orderBy(*[F.col(c).desc() for c in order])
    local = ranged.withColumns({
        "_prev": F.collect_list(F.struct(*values)).over(forward.rowsBetween(-k, -1)),
        "_rpos": F.row_number().over(backward),
    })

    bounds = ranged.groupBy("_part").agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    carry = (local.where(F.col("_rpos") <= k)
             .join(F.broadcast(bounds.select("_part", "_last_key")),
                   (local["_part"] == bounds["_part"]) & (local[key] == bounds["_last_key"]))
             .select(local["_part"].alias("_from_part"), local[key].alias("_carry_key"),
                     F.struct(*[local[c] for c in order + values]).alias("_row")))
    # Each partition asks, just before its own carried rows, for the k rows before it.  Between two
    # carried rows of a key stands one question at most, so 2k places back hold them.
    questions = bounds.select(F.col("_first_key").alias("_carry_key"), F.col("_part").alias("_from_part"),
                              F.lit(0).alias("_asked"))
    places = questions.unionByName(carry.withColumn("_asked", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy("_carry_key").orderBy("_from_part", "_asked", "_row").rowsBetween(-2 * k, -1)
    prefix = (places.withColumn("_carried", F.slice(F.reverse(F.collect_list("_row").over(before)), 1, k))
              .where("_asked = 0").select(F.col("_from_part").alias("_part"), F.col("_carry_key").alias("_first_key"), "_carried"))

    joined = local.join(F.broadcast(prefix),
                        (local["_part"] == prefix["_part"]) & (local[key] == prefix["_first_key"]), "left")
    carried = F.transform(F.coalesce(F.col("_carried"), F.array()),
                          lambda r: F.struct(*[r[v].alias(v) for v in values]))
    preceding = F.slice(F.concat(F.reverse(F.col("_prev")), carried), 1, k)
    return joined.select(*[local[c] for c in df.columns], preceding.alias(output))


def with_running_total(df: DataFrame, group: str, order: Sequence[F.Column], weight: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``_upto`` (sum of ``weight`` over rows up to and including this one within ``group``, in
    ``order``) and ``_total`` (the group's whole sum).

    A group is spread over consecutive range partitions; each partition sums
    locally and adds the totals of the group's earlier partitions, taken from a
    table of one row per (partition, group).  So no group, however large, is
    summed in a single task.  ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local_upto",
        F.sum(weight).over(Window.partitionBy("_part", group).orderBy(*order)
                           .rowsBetween(Window.unboundedPreceding, 0)))
    per_part = ranged.groupBy("_part", group).agg(F.sum(weight).alias("_part_sum"))
    earlier = Window.partitionBy(group).orderBy("_part")
    offsets = per_part.select(
        "_part", group,
        F.coalesce(F.sum("_part_sum").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_part_sum").over(Window.partitionBy(group)).alias("_total"))
    joined = local.join(offsets, ["_part", group])
    return joined.select(*df.columns, (F.col("_local_upto") + F.col("_offset")).alias("_upto"), "_total")

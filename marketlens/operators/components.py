"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

#: A node with more neighbours than this (or than a 10,000th of all edges) is handled apart, so at
#: most 20,000 such nodes exist and their table can be broadcast.
MANY_NEIGHBOURS = 10_000


def _star(edges: DataFrame, n_edges: int, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    The large star links the larger neighbours, the small star the smaller ones and the node itself.
    """
    pairs = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = pairs.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("_degree"))
    around = around.withColumn("low", F.least("a", "low")).checkpoint()
    limit = max(MANY_NEIGHBOURS, n_edges // 10_000)
    hubs = F.broadcast(around.where(F.col("_degree") > limit).drop("_degree"))
    others = around.where(F.col("_degree") <= limit).drop("_degree")
    linked = pairs.join(hubs, "a").unionByName(pairs.join(hubs.select("a"), "a", "left_anti").join(others, "a"))
    if smaller_only:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            around.select("a", F.col("low").alias("b")))
    else:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is connected with: ``node`` and ``component``.

    ``edges`` has two columns of one orderable type.  Large and small stars alternate until the
    edges no longer change, which takes few rounds even for long chains; every round is written to
    the checkpoint folder.  Edges with a NULL end are ignored.  Nodes that only have an edge to
    themselves, and nodes without edges, do not appear.
    """
    checkpoint_root(edges.sparkSession)
    one, two = edges.columns
    # Every edge points from its larger to its smaller node.
    edges = edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"),
                         (F.col(one).isNotNull() & F.col(two).isNotNull()).alias("_whole"))
    edges = edges.where("_whole and a > b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        digest = F.xxhash64("a", "b")
        seen = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(digest).alias("x"),
                         F.sum(digest.cast("decimal(38,0)")).alias("s")).first()
        if seen == state or not seen["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
        large = _star(edges, seen["n"], smaller_only=False).checkpoint()
        edges = _star(large, seen["n"], smaller_only=True).checkpoint()

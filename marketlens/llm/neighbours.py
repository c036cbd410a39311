"""Approximate nearest neighbours with robust-pruned graphs, one per shard of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

#: Distinct vectors in a shard; each shard is one task's graph.
SHARD_VECTORS = 5_000

#: Queries searched at a time, which bounds the working arrays.
QUERY_BATCH = 512


def _distances(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every query to its own row of ``ids``; infinite where an id is negative."""
    gap = vectors[ids] - queries[:, None, :]
    return np.where(ids < 0, np.inf, np.einsum("qnd,qnd->qn", gap, gap))


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query and their squared distances, nearest first.

    All queries walk the graph together: each expands its nearest node not yet expanded, until every
    node of its beam has been.  Ids of -1 fill beams that found fewer.
    """
    n = len(queries)
    ids = np.full((n, beam), -1)
    ids[:, 0] = entry
    distance = np.full((n, beam), np.inf)
    distance[:, 0] = _distances(vectors, ids[:, :1], queries)[:, 0]
    expanded = np.zeros((n, beam), bool)
    active = np.arange(n)
    while len(active):
        waiting = np.where(expanded[active] | (ids[active] < 0), np.inf, distance[active])
        best = waiting.argmin(axis=1)
        open_ = np.isfinite(waiting[np.arange(len(active)), best])
        active, best = active[open_], best[open_]
        if not len(active):
            break
        expanded[active, best] = True
        near = edges[ids[active, best]]
        seen = (near[:, :, None] == ids[active][:, None, :]).any(axis=2)
        near = np.where(seen, -1, near)
        all_ids = np.concatenate([ids[active], near], axis=1)
        all_distance = np.concatenate([distance[active], _distances(vectors, near, queries[active])], axis=1)
        all_expanded = np.concatenate([expanded[active], np.zeros(near.shape, bool)], axis=1)
        order = np.argsort(all_distance, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        distance[active] = np.take_along_axis(all_distance, order, 1)
        expanded[active] = np.take_along_axis(all_expanded, order, 1)
    return ids, distance


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for every node out of its row of candidates (-1: none).

    The nearest candidate left is kept, and every other that is ``relax`` times closer to it than to
    the node is struck out, over and over.
    """
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)[:, ::-1]
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    distance = _distances(vectors, candidates, vectors[nodes])
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    points = vectors[candidates]
    norm = np.einsum("qnd,qnd->qn", points, points)
    kept = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for k in range(degree):
        best = distance.argmin(axis=1)
        there = np.isfinite(distance[rows, best])
        if not there.any():
            break
        kept[there, k] = candidates[there, best[there]]
        between = norm + norm[rows, best][:, None] - 2 * np.matmul(points, points[rows, best][:, :, None])[:, :, 0]
        distance = np.where((relax**2 * between <= distance) & there[:, None], np.inf, distance)
        distance[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2, seed: int = 3) -> tuple[np.ndarray, int]:
    """Neighbours of every vector (rows padded with -1) and the node at which searches start.

    Vectors are inserted in random order in batches that double: each searches the graph so far,
    keeps pruned neighbours among what it met, and becomes a neighbour of those in turn.
    """
    n = len(vectors)
    edges = np.full((n, degree), -1)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    for _ in range(2):  # a second pass lets early vectors meet late ones
        done = 1
        while done < n:
            batch = order[done:done + min(max(done, 8), QUERY_BATCH)]
            found, _ = beam_search(vectors, edges, entry, vectors[batch], beam)
            # Vectors of one batch may also be near each other.
            inner = ((vectors[batch][:, None, :] - vectors[batch][None, :, :]) ** 2).sum(axis=2)
            close = batch[np.argsort(inner, axis=1)[:, :min(9, len(batch))]]
            edges[batch] = robust_prune(vectors, batch, np.concatenate([found, close, edges[batch]], axis=1), degree, relax)
            source = np.repeat(batch, degree)
            target = edges[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), int(count.max(initial=0))), -1)
            back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            for at in range(0, len(nodes), QUERY_BATCH):
                part = slice(at, at + QUERY_BATCH)
                edges[nodes[part]] = robust_prune(vectors, nodes[part], np.concatenate([edges[nodes[part]], back[part]], axis=1),
                                                  degree, relax)
            done += len(batch)
    return edges, entry


def rescaled(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """``points`` as 32-bit floats about the median of ``vectors`` and in units of their usual distance from it.

    So vectors that differ little beside their size stay apart, and squares of very large components stay
    finite.  Halves are subtracted, since the difference of two doubles may exceed the largest one.
    """
    centre = np.median(vectors / 2, axis=0)
    gaps = np.abs(vectors / 2 - centre)
    unit = np.median(gaps) or gaps.max() or 1.0
    with np.errstate(over="ignore"):
        return np.clip((points / 2 - centre) / unit, -1e15, 1e15).astype(np.float32)


def near_equal_groups(vectors: np.ndarray) -> np.ndarray:
    """For every vector the one that stands for it in the graph.

    Vectors much closer to each other than neighbours usually are would fill a search's whole beam
    and keep it from going on.  Each is represented by the first one within half the distance that
    separates nearest neighbours at the 90th percentile.
    """
    norm = np.einsum("nd,nd->n", vectors, vectors)
    nearest = np.empty(len(vectors), vectors.dtype)
    for at in range(0, len(vectors), QUERY_BATCH):
        part = np.arange(at, min(at + QUERY_BATCH, len(vectors)))
        square = norm[part][:, None] + norm - 2 * vectors[part] @ vectors.T
        square[np.arange(len(part)), part] = np.inf
        nearest[part] = square.min(axis=1)
    radius = np.quantile(nearest, 0.9) / 4 if len(vectors) > 1 else 0
    head = np.full(len(vectors), -1)
    for i in range(len(vectors)):
        if head[i] < 0:
            head[(head < 0) & (norm + norm[i] - 2 * vectors @ vectors[i] <= radius)] = i
            head[i] = i
    return head


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, beam: int = 96) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance in double
    precision, ties go to the smaller ``vec_id``, and a vector is no neighbour of its own id.
    Equal vectors are one node of the graph: of each the ``k + 1`` smallest ids are kept, as no
    other can be among the ``k`` nearest.  Distinct vectors are dealt at random into shards of about
    ``SHARD_VECTORS``, and nearly equal ones share a node there; every shard builds its graph in one
    task, and blocks of as many queries search it.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do null ids;
    vectors of another length than most neither.  Rows repeated in full count once; an empty table
    gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()

    vectors = usable(vectors)
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == width["width"]
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = vectors.where(fits).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    nodes = nodes.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(shard["embedding"].to_numpy()).astype(np.float64)
        rough = rescaled(points, points)
        head = near_equal_groups(rough)
        edges, entry = build_graph(rough[np.unique(head)])
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "entry": entry, "points": [points.tobytes()],
                             "head": [head.astype(np.int32).tobytes()], "edges": [edges.astype(np.int32).tobytes()],
                             "ids": [shard["ids"].tolist()]})

    graphs = dealt.groupBy("shard").applyInPandas(
        build, "shard int, entry int, points binary, head binary, edges binary, ids array<array<long>>").checkpoint()
    asked = usable(queries).where(fits)
    blocks = max(1, -(-asked.count() // SHARD_VECTORS))
    asked = asked.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph):
            graph = graph.iloc[0]
            ids = graph["ids"]
            exact = np.frombuffer(graph["points"]).reshape(len(ids), -1)
            heads, of_head = np.unique(np.frombuffer(graph["head"], np.int32), return_inverse=True)
            members = np.split(np.argsort(of_head, kind="stable"), np.cumsum(np.bincount(of_head))[:-1])
            rough = rescaled(exact, exact[heads])
            edges = np.frombuffer(graph["edges"], np.int32).reshape(len(heads), -1)
            for at in range(0, len(asked), QUERY_BATCH):
                part = asked.iloc[at:at + QUERY_BATCH]
                points = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                found, _ = beam_search(rough, edges, graph["entry"], rescaled(exact, points), max(beam, k + 1))
                for query, point, row in zip(part["vec_id"].tolist(), points, found):
                    row = np.concatenate([members[h] for h in row[row >= 0]])
                    score = np.sqrt(((exact[row] - point) ** 2).sum(axis=1))
                    if len(row) > k + 1:
                        close = score <= np.partition(score, k)[k]
                        row, score = row[close], score[close]
                    near = sorted((s, i) for s, r in zip(score.tolist(), row.tolist()) for i in ids[r] if i != query)
                    out += [(query, i, s) for s, i in near[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import neighbours
from marketlens.llm.neighbours import build_graph, nearest_neighbours, robust_prune

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 400)
    r = np.random.default_rng(5)
    points = (r.normal(size=(12, 16))[r.integers(0, 12, 1500)] + 0.3 * r.normal(size=(1500, 16))).astype(np.float32)
    points[700:900] = points[700]  # one vector many times
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    rows = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 50):
        score = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        score[q] = np.inf
        want = np.lexsort((np.arange(1500), score))[:10].tolist()
        own = sorted((x for x in rows if x["query_id"] == q), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == list(range(1, 11))
        assert np.allclose([x["score"] for x in own], score[[x["vec_id"] for x in own]], rtol=1e-12)
        hits += len(set(want) & {x["vec_id"] for x in own})
    assert hits / 300 >= 0.95


def test_pruning_keeps_diverse_neighbours():
    line = np.array([[0.0], [1.0], [1.1], [1.2], [-1.5]])
    kept = robust_prune(line, np.array([0]), np.array([[1, 2, 3, 4, 0, -1]]), degree=3, relax=1.2)
    assert kept.tolist() == [[1, 4, -1]]


def test_graph_reaches_every_vector():
    points = np.random.default_rng(1).normal(size=(300, 4))
    edges, entry = build_graph(points)
    reached, waiting = {entry}, [entry]
    while waiting:
        fresh = {int(n) for n in edges[waiting.pop()] if n >= 0} - reached
        reached |= fresh
        waiting += fresh
    assert len(reached) >= 297


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0]),
            (None, [1.0, 1.0]), (8, [1.0, 0.1]), (8, [1.0, 0.1])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as shard", "2 as rank")
    got = nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(1, 2), (1, 8), (2, 8), (2, 1), (8, 2), (8, 1)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0


def test_recall_beside_a_crowd_of_nearly_equal_vectors(spark):
    r = np.random.default_rng(8)
    points = r.normal(size=(1600, 32))
    points[::2] = points[0] + 1e-3 * r.normal(size=(800, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, table.where("vec_id % 100 = 1")).collect()
    hits = 0
    for q in range(1, 1600, 100):
        score = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        hits += len({x["vec_id"] for x in rows if x["query_id"] == q} & set(np.argsort(score)[:10].tolist()))
    assert hits >= 0.95 * 160


@pytest.mark.parametrize("centre, spread", [(100.0, 0.01), (0.0, 1e25), (-1e6, 1.0), (0.0, 1e-30)])
def test_recall_of_shifted_and_scaled_vectors(spark, centre, spread):
    r = np.random.default_rng(6)
    points = centre + spread * r.normal(size=(1200, 12))
    points[7] = 1e30  # one far from all others
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 1200, 100):
        score = np.sqrt((((points - points[q]) / spread) ** 2).sum(axis=1))
        score[q] = np.inf
        hits += len({x["vec_id"] for x in rows if x["query_id"] == q} & set(np.argsort(score)[:10].tolist()))
    assert hits >= 0.95 * 120

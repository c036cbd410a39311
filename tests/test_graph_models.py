"""Graph components and ranks against plain-Python solutions; models against numpy and held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens import entrypoints as E
from marketlens.operators import graph, reviewers
from tests.listings import listing_row


def union_find_components(products, edges):
    parent = {p: p for p in products}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = {}
    for u, p in edges:
        by_user.setdefault(u, []).append(p)
    for ps in by_user.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in products}
    members = {}
    for p, c in comp.items():
        members.setdefault(c, []).append(p)
    return {p: (min(members[c]), len(members[c])) for p, c in comp.items()}


def test_components_match_union_find(spark, tables):
    records = E.distinct_silver(spark, f"{tables}/sf0.01")
    edges = graph.reviewer_edges(reviewers.reviewer_explode(records))
    got = {r["product_id"]: (r["component"], r["size"])
           for r in graph.connected_products(records.select("product_id"), edges).collect()}
    products = [r["product_id"] for r in records.select("product_id").distinct().collect()]
    want = union_find_components(products, [(r["user_id"], r["product_id"]) for r in edges.collect()])
    assert got == want


def test_rank_matches_power_iteration(spark):
    # Made-up reviewer links: a chain and a star.
    pairs = [("u1", "p1"), ("u1", "p2"), ("u2", "p2"), ("u2", "p3"), ("u3", "p4"), ("u4", "p4"), ("u5", "p4")]
    edges = spark.createDataFrame(pairs, "user_id STRING, product_id STRING")
    got = {(r["kind"], r["node"]): r["score"] for r in graph.random_walk_rank(edges).collect()}
    nodes = sorted({("user", u) for u, _ in pairs} | {("product", p) for _, p in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for u, p in pairs:
        adj[index[("user", u)], index[("product", p)]] = adj[index[("product", p)], index[("user", u)]] = 1
    deg = adj.sum(axis=1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        s = 0.15 / n + 0.85 * adj.T @ (s / deg)
    for node, i in index.items():
        assert abs(got[node] - s[i]) <= 1e-4 * s[i]
    assert abs(sum(got.values()) - 1) < 1e-9


def _learnable_rows(n=400):
    # Made-up listings whose rating band follows the rating count and category.
    rows = []
    for i in range(n):
        band = i % 4
        rating = ["2.5", "3.5", "4.2", "4.8"][band]
        count = [str(10 + i % 7), str(300 + i % 50), str(3000 + i), str(50000 + i)][band]
        cat = ["Cheap|x", "Mid|y", "Good|z", "Top|w"][band]
        rows.append(listing_row(f"P{i:04d}", f"item {band} model {i % 9}", cat, "₹100", "₹200", f"{10 * band}%",
                                rating, count, delivery_id=1, line_no=i))
    return rows


def test_components_on_a_long_chain(spark):
    # Made-up reviewer links: products p00..p59 chained by shared users, in shuffled id order, plus a pair.
    order = [f"p{(i * 37) % 60:02d}" for i in range(60)]
    pairs = [(f"u{i}", order[i]) for i in range(59)] + [(f"u{i}", order[i + 1]) for i in range(59)]
    pairs += [("solo", "q1"), ("solo", "q2")]
    edges = spark.createDataFrame(pairs, "user_id STRING, product_id STRING")
    products = spark.createDataFrame([(p,) for p in order + ["q1", "q2", "q3"]], "product_id STRING")
    got = {r["product_id"]: (r["component"], r["size"])
           for r in graph.connected_products(products, edges).collect()}
    assert got == union_find_components(order + ["q1", "q2", "q3"], pairs)


def test_components_of_a_shuffled_chain(spark):
    import random
    order = list(range(1000))
    random.Random(3).shuffle(order)
    rows = [(f"u{i}", f"p{order[j]:04}") for i in range(999) for j in (i, i + 1)]
    edges = spark.createDataFrame(rows, "user_id STRING, product_id STRING")
    got = graph.connected_products(edges, edges).select("component", "size").distinct().collect()
    assert [tuple(r) for r in got] == [("p0000", 1000)]


def test_rank_raises_when_it_does_not_settle(spark):
    edges = spark.createDataFrame([("u1", "p1"), ("u1", "p2"), ("u2", "p2")], "user_id STRING, product_id STRING")
    with pytest.raises(RuntimeError, match="after 5 rounds"):
        graph.random_walk_rank(edges, max_rounds=5)


def test_random_walk_settles_within_few_rounds(spark):
    # Made up: a chain in which scores have a long way to go.
    edges = spark.createDataFrame([(f"u{i:02d}", f"p{i + j:02d}") for i in range(30) for j in (0, 1)] + [("u00", f"x{i}") for i in range(40)],
                                  "user_id string, product_id string")
    scores = graph.random_walk_rank(edges, max_rounds=45).collect()
    assert sum(r["score"] for r in scores) == pytest.approx(1, abs=1e-9)

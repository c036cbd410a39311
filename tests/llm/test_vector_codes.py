"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import queries, vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(points, book):
    square = ((points[:, None].astype(object) - book[None]) ** 2).sum(axis=2)
    codes = np.array([min(range(len(book)), key=lambda e: (row[e], e)) for row in square])
    return codes, square[np.arange(len(points)), codes]


def plain(vectors, entries=256, rounds=4):
    """Codes, errors and codebooks; vectors in the order of their ids."""
    points = np.floor(np.asarray(vectors, np.float64) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    codes, errors, books = [], 0, []
    for part in range(4):
        own, book = points[:, part], points[:entries, part].copy()
        for _ in range(rounds):
            code, _square = nearest(own, book)
            for e in set(code.tolist()):
                book[e] = own[code == e].sum(axis=0) // (code == e).sum()
        code, square = nearest(own, book)
        codes.append(code)
        errors = errors + square
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("kind", ["clusters", "grid", "large"])
def test_nearest_entries_equal_all_distances(kind):
    r = np.random.default_rng(4)
    points = {"clusters": (r.normal(size=(20, 6))[r.integers(0, 20, 900)] * 500 + r.normal(size=(900, 6)) * 20).astype(int),
              "grid": r.integers(-2, 3, (900, 3)), "large": r.integers(-2**26, 2**26, (300, 4))}[kind]
    book = points[:60].copy()
    codes, moved = np.zeros(len(points), int), np.ones(60, bool)
    for _ in range(5):
        codes, square = vc.nearest_entries(points, codes, book, moved)
        want, distance = nearest(points, book)
        assert codes.tolist() == want.tolist() and square.tolist() == distance.tolist()
        changed = book.copy()
        for e in r.choice(60, 10, replace=False):
            changed[e] += r.integers(-3, 4, book.shape[1])
        moved, book = (changed != book).any(axis=1), changed


def test_codes_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vc, "BLOCK_VECTORS", 100)
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(700, 8)) / 4, 2).astype(np.float32)
    vectors[300:500] = vectors[300]  # one vector many times
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    coded, books = vc.vector_codes(table, entries=40)
    codes, errors, want = plain(vectors, entries=40)
    rows = sorted(coded.collect())
    assert books.tolist() == want.tolist()
    assert [x["codes"] for x in rows] == codes.tolist() and [x["error"] for x in rows] == errors.tolist()


def test_query_and_odd_vectors(spark, scratch):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=8).astype(np.float32).tolist(), i % 3 if i % 5 else None) for i in range(60)]
    odd = [(100, None, 1), (101, [1.0] * 7 + [None], 1), (102, [float("nan")] * 8, 1), (103, [float("inf")] * 8, 1), (104, [1.0], 1),
           (105, [], 1), (106, [3e38] * 8, 1)]
    spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as codes", "2 as error", "3 as vector").write.parquet(f"{scratch}/embeddings.parquet")
    got = sorted(queries.vector_compression(spark, scratch).collect())
    codes, errors, books = plain([v for _, v, _ in rows])
    assert [x["code"] for x in got] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [x["error"] for x in got] == errors.tolist()
    for x, row in zip(got, rows):
        assert x["label_error"] == sum(int(e) for e, other in zip(errors, rows) if other[2] == row[2])
    import hashlib
    assert {x["codebooks_sha256"] for x in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    empty = spark.createDataFrame([], SCHEMA)
    assert vc.vector_codes(empty)[0].count() == 0


def test_lengths_that_parts_do_not_divide(spark):
    table = spark.createDataFrame([(i, [float(i), 0.5, -0.25, 1.0, 2.0], 0) for i in range(9)], SCHEMA)
    coded, books = vc.vector_codes(table)
    assert books.shape == (4, 9, 2) and coded.where("error = 0").count() == 9

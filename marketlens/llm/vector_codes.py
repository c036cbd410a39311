"""Compressing vectors to a few bytes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are found by ball k-means.  The parts that an entry holds form a ball around it.  Half the
distance to another entry is how far that entry can be felt inside the ball: parts nearer to the centre
than half the distance to the nearest other entry are its stable core and keep their code unseen, and the
rings around the core are compared with the entries that reach them, and with no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

#: Vectors a task works on at a time.
BLOCK_VECTORS = 50_000

#: Rings of a ball end where this many other entries reach.
RINGS = (8, 32, 128)


def nearest_entries(points: np.ndarray, codes: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower one, and its squared distance.

    ``codes`` are the entries the points belonged to before the ``moved`` ones changed (all, at first).
    All values are whole numbers, and so small that every sum is exact.
    """
    peak = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    exact = np.float64 if 16 * peak * peak * points.shape[1] < 2**53 else np.int64
    points, entries = points.astype(exact), entries.astype(exact)
    length = (entries * entries).sum(axis=1)
    between = length[:, None] + length - 2 * entries @ entries.T
    codes, best = codes.copy(), ((points - entries[codes]) ** 2).sum(axis=1)
    members = np.argsort(codes, kind="stable")
    for ball in np.split(members, np.cumsum(np.bincount(codes, minlength=len(entries)))[:-1]):
        if not len(ball):
            continue
        centre = codes[ball[0]]
        others = np.argsort(between[centre], kind="stable")
        others = others[others != centre]
        # An entry reaches a point if it is no farther from the centre than twice the point.
        reached = np.searchsorted(between[centre][others], 4 * best[ball], side="right")
        if not moved[centre] and not moved[others[:reached.max()]].any():
            continue
        inner = 0
        for outer in (*RINGS, len(others)):
            ring = ball[(reached > inner) & (reached <= outer)]
            inner = outer
            if len(ring):
                near = np.sort(others[:outer])
                square = length[near] - 2 * points[ring] @ entries[near].T
                at = square.argmin(axis=1)
                square = square[np.arange(len(ring)), at] + (points[ring] ** 2).sum(axis=1)
                wins = (square < best[ring]) | ((square == best[ring]) & (near[at] < centre))
                codes[ring[wins]], best[ring[wins]] = near[at][wins], square[wins]
    return codes, best.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK_VECTORS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32).ravel())


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with the ``codes`` and the ``error`` that follow from codebooks (part, entry, position)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            points = _matrix(table, "vector").reshape(len(table), len(books), -1)
            codes, error = _matrix(table, "codes").copy(), np.zeros(len(table), np.int64)
            for part, book in enumerate(books):
                codes[:, part], square = nearest_entries(points[:, part], codes[:, part], book, moved[part])
                error += square
            table = table.set_column(table.schema.get_field_index("codes"), "codes", _lists(codes))
            yield from table.set_column(table.schema.get_field_index("error"), "error", pa.array(error)).to_batches()

    return state.mapInArrow(run, state.schema)


def _sums(state: DataFrame, parts: int) -> list:
    """Number and componentwise sum of the parts under every entry: ``part``, ``entry``, ``at``, ``n``, ``total``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            points = _matrix(table, "vector").reshape(len(table), parts, -1).astype(np.int64)
            codes = _matrix(table, "codes")
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                entries, first, n = np.unique(codes[order, part], return_index=True, return_counts=True)
                total = np.add.reduceat(points[order, part], first)
                width = total.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(total.size, part, np.int32)), "entry": pa.array(np.repeat(entries, width).astype(np.int32)),
                    "at": pa.array(np.tile(np.arange(width, dtype=np.int32), len(entries))), "n": pa.array(np.repeat(n, width)),
                    "total": pa.array(total.ravel())})

    sums = state.select("vector", "codes").mapInArrow(run, "part int, entry int, at int, n long, total long")
    return sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 carry: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers (part, entry, position).

    ``vectors`` has ``vec_id`` and ``embedding``.  The codes come as ``vec_id``, ``codes`` (an entry for each
    part), ``error`` (squared distance to these entries, in units of 1 / ``scale``) and the ``carry`` columns.
    Components are taken as floor(``scale`` * x), and a vector is cut into ``parts`` equal parts, filled up
    with zeros if need be.  Every part's codebook starts as that part of the vectors with the smallest ids and
    is refined in ``rounds`` rounds, each of which moves entries to the floor of the mean of their parts.
    Only codebooks, whose size doesn't depend on the data, pass through the driver.

    Vectors that are null or hold null or non-finite components take no part; those of another length than
    most neither, nor those with components so large that an error would exceed 64 bits (about 90,000 at 64
    components).  Repeated rows each count; an empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    usual = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else parts
    width = -(-length // parts)
    limit = int((2**59 / (parts * width)) ** 0.5) / scale
    usable = usable.where((F.size("embedding") == length) & F.forall("embedding", lambda x: F.abs(x) < limit))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), parts * width - length))
    state = usable.select(F.col("vec_id").cast("long").alias("vec_id"), filled.alias("vector"),
                          F.array_repeat(F.lit(0), parts).alias("codes"), F.lit(0).cast("long").alias("error"), *carry)
    first = state.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        return state.select("vec_id", "codes", "error", *carry), books
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        state = _assigned(state, books, moved).checkpoint()
        refined = books.copy()
        for r in _sums(state, parts):
            refined[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
        moved = (refined != books).any(axis=2)
        books = refined
    return _assigned(state, books, moved).select("vec_id", "codes", "error", *carry), books

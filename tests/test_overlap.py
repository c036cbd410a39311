"""Sets with most members in common, against counting all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from marketlens import entrypoints
from marketlens.operators import overlap
from marketlens.operators.overlap import REVIEWER_OVERLAP_PAIRS_SQL, top_overlaps
from tests.oracle import assert_same


def all_pairs(sets: dict, k: int) -> set:
    found = {o: [] for o in sets}
    for a, b in combinations(sets, 2):
        if n := len(sets[a] & sets[b]):
            found[a].append((-n, b))
            found[b].append((-n, a))
    return {(o, rank, other, -n) for o, near in found.items() for rank, (n, other) in enumerate(sorted(near)[:k], 1)}


def table(spark, sets: dict):
    rows = [(o, i) for o, items in sets.items() for i in items]
    return spark.createDataFrame(rows + rows[:20] + [("x", None), (None, "i1")], "owner string, item string")


@pytest.mark.parametrize(("few", "many"), [(200, 250), (5, 250), (5, 12), (0, 0)])
def test_equal_to_all_pairs(spark, monkeypatch, few, many):
    monkeypatch.setattr(overlap, "FEW_SETS", few)
    monkeypatch.setattr(overlap, "MANY_MEMBERS", many)
    r = random.Random(few + many)
    sets = {f"p{i:03d}": {f"i{int(r.paretovariate(0.7)) % 300}" for _ in range(r.randrange(0, 7))} for i in range(150)}
    for i, own in enumerate(sets.values()):
        own |= ({"everywhere"} if i % 3 == 0 else set()) | ({"often"} if i % 4 == 0 else set())
    sets["p050"] |= {f"i{i}" for i in range(100)}
    sets["p051"] |= {f"i{i}" for i in range(50, 200)}
    got = {tuple(x) for x in top_overlaps(table(spark, sets), 3).collect()}
    assert got == all_pairs(sets, 3)


def test_a_member_of_a_third_of_all_sets_is_not_paired_up(spark):
    sets = {f"p{i:05d}": {f"own{i // 2}"} | ({"busy"} if i % 3 == 0 else set()) for i in range(9000)}
    few = overlap._candidates(spark.createDataFrame([(o, sorted(s, reverse=True)) for o, s in sets.items()], "owner string, items array<string>"), 5)
    assert few.count() < 20 * len(sets)  # all pairs of "busy" alone would be 4.5 million
    got = top_overlaps(table(spark, sets)).where("owner = 'p08997'").orderBy("rank").collect()
    assert [(x["other"], x["shared"]) for x in got] == [(f"p{i:05d}", 1) for i in (0, 3, 6, 9, 12)]


def test_large_sets_are_not_paired_with_all_sets_of_common_members(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MANY_MEMBERS", 10)
    sets = {f"p{i:04d}": {"busy", "often"} | ({f"own{i}-{n}" for n in range(20)} if i < 100 else set()) for i in range(2000)}
    sets |= {f"q{i:04d}": {f"own{i}-{n}" for n in range(20)} for i in range(100)}
    kept, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda rows: kept.append(checkpoint(rows)) or kept[-1])
    got = {tuple(x) for x in top_overlaps(table(spark, sets), 3).collect()}
    assert max(rows.count() for rows in kept) < 5 * len(sets)  # the large sets alone meet 200,000 others
    assert got == all_pairs(sets, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviewers_match_duckdb_sql(spark, tables, folder):
    assert_same(entrypoints.reviewer_overlap_pairs(spark, f"{tables}/{folder}"), f"{tables}/{folder}", REVIEWER_OVERLAP_PAIRS_SQL)


def test_no_rows(spark):
    assert top_overlaps(spark.createDataFrame([], "owner string, item string")).count() == 0

"""Mixing against plain-Python targets and apportionment."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from marketlens.llm import mixing
from marketlens.llm.mixing import apportioned, mixed
from tests.llm.texts import ODD, SCHEMA, clashing, documents


def targets(sizes: dict, share=Fraction(3, 2), repeats=2) -> dict:
    """Share by weight; cut what exceeds the limit and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, fixed = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in fixed]
        out = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if out[s] > repeats * sizes[s]]
        if not above:
            return fixed | out
        fixed |= {s: Fraction(repeats * sizes[s]) for s in above}
        left -= sum(fixed[s] for s in above)


def highest_quotients(votes: dict, seats: int) -> dict:
    quota = dict.fromkeys(votes, 0)
    for _ in range(seats):
        quota[min(votes, key=lambda p: (-Fraction(votes[p], 2 * quota[p] + 1), p))] += 1
    return quota


def test_seats_go_to_the_highest_quotients(spark):
    r = random.Random(3)
    rows, want = [], {}
    for assembly in range(12):
        votes = {p: r.choice([0, 1, 5, 5, 5, 40, r.randrange(1, 10_000)]) for p in range(r.randrange(1, 30))}
        votes[0] = 7
        seats = r.choice([0, 1, 10, 333, 2000])
        rows += [(str(assembly), p, v, sum(votes.values()), len(votes), seats) for p, v in votes.items()]
        want |= {(str(assembly), p): q for p, q in highest_quotients(votes, seats).items()}
    parties = spark.createDataFrame(rows, "assembly string, party long, votes long, all_votes long, n_parties long, seats long")
    assert {(x["assembly"], x["party"]): x["quota"] for x in apportioned(parties).collect()} == want


@pytest.mark.parametrize("shard", [1_000, 7])
def test_sources_come_near_their_targets(spark, monkeypatch, shard):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", shard)
    r = random.Random(shard)
    rows = [(i, "w " * r.choice([1, 3, 50, 400]), "en", r.choice(["a", "a", "a", "b", "é", None, "z"]), 0) for i in range(400)]
    rows += [(1000, "one large document " * 3000, "en", "b", 0), (1001, "tiny", "en", "q", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed(docs).collect()
    sizes = {}
    for row in rows:
        sizes[row[3]] = sizes.get(row[3], 0) + len(row[1].split())
    want = targets(sizes)
    assert sorted(x["doc_id"] for x in got) == sorted(row[0] for row in rows)
    for source in sizes:
        own = [x for x in got if x["source"] == source]
        assert {x["source_size"] for x in own} == {sizes[source]}
        assert {round(x["target"], 6) for x in own} == {round(float(want[source]), 6)}
        assert abs(sum(x["taken"] for x in own) - want[source]) <= 4 * (1 + len(own) // shard)
    for x in got:
        assert x["taken"] == sum(p["end"] - p["start"] for p in x["ranges"]) <= 2 * x["size"]
        assert all(0 <= p["start"] < p["end"] <= x["size"] for p in x["ranges"])
    assert sorted(map(str, mixed(docs.repartition(5)).collect())) == sorted(map(str, got))


def test_odd_rows(spark):
    docs = clashing(documents(spark, ODD + [(9, "often the same")] * 300))
    got = mixed(docs).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in ODD} | {9: 3}
    assert len(got) == docs.count() and all(x["size"] == size[x["doc_id"]] for x in got)
    assert all(x["taken"] <= 2 * x["size"] for x in got)
    assert mixed(docs.limit(0)).count() == 0
    assert [x["taken"] for x in mixed(docs.where("doc_id = 2")).collect()] == [0]

"""Title search against scoring every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from marketlens.operators import title_search


def exhaustive(wanted: list, titles: dict, k: int) -> dict:
    words = {p: t.split() for p, t in titles.items()}
    mean = sum(map(len, words.values())) / len(words)
    holders = Counter(w for own in words.values() for w in set(own))
    out = {}
    for query in wanted:
        scores = []
        for p, own in words.items():
            common = set(query) & set(own)
            score = sum(math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * own.count(w)
                        / (own.count(w) + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w in common)
            if common:
                scores.append((-round(score, 6), p))
        out[tuple(query)] = [(p, -s) for s, p in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_scoring_every_pair(spark, seed):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    title = lambda n: " ".join(vocabulary[min(int(r.paretovariate(0.8)) - 1, 59)] for _ in range(n))
    titles = {f"p{i:03d}": title(r.randrange(0, 9)) for i in range(300)}
    wanted = [sorted(set(title(n).split())) for n in (1, 1, 2, 3, 4, 6, 8, 8)] + [["w0"], ["w0", "w1"], ["nowhere"]]
    wanted = [list(w) for w in {tuple(w) for w in wanted}]
    candidates = spark.createDataFrame(list(titles.items()), "product_id string, product_title string")
    rows = title_search.best_titles(spark.createDataFrame([(w,) for w in wanted], "words array<string>"), candidates, 4).collect()
    for query, best in exhaustive(wanted, titles, 4).items():
        own = sorted((x for x in rows if tuple(x["words"]) == query), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == list(range(1, len(best) + 1))
        assert [x["candidate_id"] for x in own] == [p for p, _ in best]
        assert [x["score"] for x in own] == pytest.approx([s for _, s in best], abs=2e-6)


def test_blocks_of_common_words_pass_on_the_best_only(spark, monkeypatch):
    monkeypatch.setattr(title_search, "TITLES_PER_BLOCK", 40)
    monkeypatch.setattr(title_search, "SETS_PER_BLOCK", 2)
    # Made up: every title has one word in common with all others, and many are equal.
    titles = {f"p{i:03d}": f"lamp {'red' if i % 3 else 'tin'} w{i % 11}" for i in range(150)}
    wanted = [["lamp"], ["lamp", "red"], ["lamp", "tin", "w4"], ["nowhere"], ["w7"]]
    candidates = spark.createDataFrame(list(titles.items()), "product_id string, product_title string")
    rows = title_search.best_titles(spark.createDataFrame([(w,) for w in wanted], "words array<string>"), candidates, 4).collect()
    got = {tuple(w): [x["candidate_id"] for x in sorted((x for x in rows if x["words"] == w), key=lambda x: x["rank"])] for w in wanted}
    assert got == {w: [p for p, _ in best] for w, best in exhaustive(wanted, titles, 4).items()}


def test_only_titles_with_a_common_word_are_found(spark):
    # A word of nearly all titles adds less than scores may differ by; no word of the second set is in four titles.
    titles = [(f"p{i:02d}", [("the", 1e-7)] * (i != 5) + [("tin", 2.0)] * (i in (5, 7)) + [("red", 2.0)] * (i in (7, 9))) for i in range(20)]
    titles = pa.Table.from_pylist([{"candidate_id": p, "title": [{"word": w, "gain": g} for w, g in own]} for p, own in titles])
    asked = pa.table({"asked": [1, 2, 3], "words": [["the"], ["red", "tin"], ["nowhere"]]})
    got = title_search._best_of_cell(asked, titles, 4).to_pydict()
    assert list(zip(got["asked"], got["candidate_id"])) == [(1, "p00"), (1, "p01"), (1, "p02"), (1, "p03"), (2, "p07"), (2, "p05"), (2, "p09")]


def test_removed_products_take_their_latest_title(spark):
    published = spark.createDataFrame([("X", "old lamp", 1), ("X", "Zinc Lamp", 2), ("X", "tin lamp", 2), ("A", "cup", 2), ("Y", None, 1)],
                                      "product_id string, product_title string, published_at int")
    latest = spark.createDataFrame([("A", "cup"), ("B", "a zinc lamp"), ("C", "tin"), ("D", "old")], "product_id string, product_title string")
    got = title_search.relink_removed_products(published, latest).collect()
    assert [(x["product_id"], x["rank"], x["candidate_id"]) for x in got] == [("X", 1, "B")]
    assert title_search.relink_removed_products(published, latest.limit(0)).count() == 0


def test_current_listings_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def listing(row):
        read.add(1)
        return row

    latest = spark.createDataFrame(spark.sparkContext.parallelize([("A", "cup"), ("B", "a zinc lamp")], 1).map(listing), "product_id string, product_title string")
    published = spark.createDataFrame([("X", "zinc lamp", 1), ("A", "lamp", 1)], "product_id string, product_title string, published_at int")
    assert [x["candidate_id"] for x in title_search.relink_removed_products(published, latest).collect()] == ["B"]
    assert read.value == 2

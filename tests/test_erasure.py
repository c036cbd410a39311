"""Erasing reviewers from stored listings (reviewers and requests are made up for the tests)."""

from __future__ import annotations

import pytest

from marketlens import specs
from marketlens.operators.cleaning import silver_listings
from marketlens.plans import erasure
from tests.listings import frame, listing_row

COLUMNS = ("user_id", *erasure.TOLD)


def reviewed(line, users, names, ids="r1,r2,r3", titles="good,bad,ugly", contents="a,b,c"):
    row = listing_row("A", "cup", "home", "₹100", "₹200", "50%", "4.0", "90", line_no=line)
    values = dict(zip(COLUMNS, (users, names, ids, titles, contents)))
    return tuple(values.get(c, v) for c, v in zip([*specs.LISTING_COLUMNS, *specs.LANDING_COLUMNS], row))


ROWS = [
    reviewed(1, "ann,bob,ann", "Ann,Bob,Ann"),
    reviewed(1, "ann,bob,ann", "Ann,Bob,Ann"),
    reviewed(2, "bob", "Bob", "r4", "fine", "long, with a comma"),
    reviewed(3, "cat,bob,", "Cat, the first,Bob,", contents=None),
    reviewed(4, None, "Bob"),
    reviewed(5, "Bob, bob,bobby", "1,2,3"),
]


def requests(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "user_id string")


def test_erased_lists_by_hand(spark):
    got = erasure.without_reviewers(frame(spark, ROWS), requests(spark, "bob", "bob", "nobody", None))
    assert got.columns == frame(spark, ROWS).columns
    first = ("ann,erased-1-1-2,ann", "Ann,,Ann", "r1,,r3", "good,,ugly", "a,,c")
    assert [tuple(r[c] for c in COLUMNS) for r in got.orderBy("line_no").collect()] == [
        first, first,
        ("erased-1-2-1", "", "", "", ""),
        ("cat,erased-1-3-2,", "", "r1,,r3", "good,,ugly", None),
        (None, "Bob", "r1,r2,r3", "good,bad,ugly", "a,b,c"),
        ("Bob, bob,bobby", "1,2,3", "r1,r2,r3", "good,bad,ugly", "a,b,c")]
    assert erasure.without_reviewers(frame(spark, []), requests(spark, "bob")).count() == 0
    assert erasure.without_reviewers(frame(spark, ROWS), requests(spark)).exceptAll(frame(spark, ROWS)).isEmpty()

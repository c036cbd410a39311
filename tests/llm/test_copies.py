"""Exact copies, near copies and repeated lines against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm.exact_copies import DOCUMENT_COPIES_SQL, exact_copies
from marketlens.llm.near_copies import near_copies
from marketlens.llm import near_copies as near
from marketlens.llm import repeated_lines
from marketlens.llm.repeated_lines import similar_lines, without_repeated_lines
from marketlens.llm.shingles import shingle_hashes, text_blocks
from marketlens.llm.queries import document_copies
from tests.oracle import assert_same
from tests.llm.texts import ODD, clashing, documents, prose


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def smallest_connected(ids, links):
    component = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


def edited(text, seed, changes):
    """The text with some words replaced, as a made-up near copy."""
    r, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[r.randrange(len(words))] = f"w{r.randrange(1000)}"
    return " ".join(words)


def test_shingle_sets_match_plain_python():
    texts = [prose(i, i % 9, 20) for i in range(60)] + ["A b C", "a B c", "", None, " x ", "é\x0bÉ z"]
    for size in (1, 3, 5):
        found = []
        for first, end, data, offsets in text_blocks(pa.array(texts), 50):
            hashes, at = shingle_hashes(data, offsets, size)
            found += [tuple(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        want = [shingles(t, size) for t in texts]
        assert [len(f) for f in found] == [len(w) for w in want]
        for i, j in combinations(range(len(texts)), 2):
            assert len(set(found[i]) & set(found[j])) == len(want[i] & want[j])


def test_exact_copies_keep_the_longest(spark):
    docs = documents(spark, [(9, "a b"), (4, "a  b"), (3, "a  b"), (8, "ab"), (10, "c"), *ODD])
    got = {(r["doc_id"], r["text_sha256"]): r for r in exact_copies(clashing(docs)).collect()}
    digest = hashlib.sha256(b"ab").hexdigest()
    assert {i: (got[i, digest]["keep_id"], got[i, digest]["group_size"], got[i, digest]["kept"]) for i in (3, 4, 8, 9)} == {
        3: (3, 4, True), 4: (3, 4, False), 8: (3, 4, False), 9: (3, 4, False)}
    empty = hashlib.sha256(b"").hexdigest()
    assert {i: got[i, empty]["keep_id"] for i in (1, 2, 3)} == {1: 3, 2: 3, 3: 3}
    assert exact_copies(docs).count() == docs.count()
    assert exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_match_duckdb_sql(spark, tables, folder):
    assert_same(document_copies(spark, f"{tables}/{folder}"), f"{tables}/{folder}", DOCUMENT_COPIES_SQL)


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 500_000), (5, 80, 500_000), (3, 85, 1_000), (5, 80, 300)])
def test_near_copies_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    base = [prose(i, 60 + 5 * i) for i in range(12)]
    texts = base + [edited(base[i % 12], i, i % 5) for i in range(60)] + [base[3].upper(), "two words", "Two  words"]
    docs = documents(spark, texts)
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = smallest_connected(range(len(texts)), links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}


def test_near_copies_take_odd_rows(spark):
    docs = documents(spark, ODD)
    got = near_copies(clashing(docs)).collect()
    assert len(got) == len(ODD)
    assert {r["doc_id"]: r["component_id"] for r in got if not r["n_shingles"]} == {1: 1, 2: 2, 3: 3}
    assert [r["component_id"] for r in got if r["doc_id"] == 5] == [5, 5]
    assert near_copies(docs.limit(0)).count() == 0


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row[0] = row.copy(), i
        for j, y in enumerate(b, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y))
    return row[-1]


def test_lines_are_posted_under_few_keys(spark):
    lines = spark.range(30, 230).selectExpr("0L parent", "repeat('x', int(id)) rest", "int(id) length")
    keys, entries = repeated_lines._keys(2)
    assert lines.select(F.explode(keys)).count() < 6 * lines.count()


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("edits", [1, 2, 3, 4])
def test_lines_within_few_edits_share_a_key(spark, edits, exact):
    r = random.Random(edits)
    pairs = []
    for _ in range(2_000):
        one = "".join(r.choice("abcdefgh") for _ in range(r.randrange(1, 70)))
        two = list(one)
        for _ in range(edits):
            at = r.randrange(len(two) + 1)
            two[at:at + r.randrange(2)] = r.choice(["", "y", "z"])
        pairs.append((one, "".join(two)))
    keys, entries = repeated_lines._keys(edits, exact)
    posted = [spark.createDataFrame([(i, p[side]) for i, p in enumerate(pairs)], "id long, rest string").selectExpr(
        "id", "0L parent", "rest", "length(rest) length").select("id", keys.alias(f"keys{side}")) for side in (0, 1)]
    both = posted[0].join(posted[1], "id")
    assert both.count() == len(pairs)
    assert both.where(~F.arrays_overlap("keys0", "keys1")).count() == 0


def test_similar_lines_match_all_pairs(spark):
    r = random.Random(5)
    # Many lines share a beginning, so they crowd under one key.
    lines = [prose(1, 4) + " " + prose(100 + i, 3) for i in range(40)]
    for i in range(60):
        line = list(lines[i % 40])
        for _ in range(r.randrange(1, 4)):
            at = r.randrange(len(line))
            line[at:at + r.randrange(2)] = r.choice(["", "z", "é"])
        lines.append("".join(line))
    lines = sorted(set(lines))
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    got = {(p["a"], p["b"]) for p in similar_lines(table, 2).collect()}
    want = {(i, j) for i, j in combinations(range(len(lines)), 2)
            if abs(len(lines[i]) - len(lines[j])) <= 2 and edit_distance(lines[i], lines[j]) <= 2}
    assert want and got == want


@pytest.mark.parametrize(("few", "crowd"), [(3, 4_000), (3, 30), (0, 4_000)])
def test_crowded_lines_are_connected_as_by_all_pairs(spark, monkeypatch, few, crowd):
    monkeypatch.setattr(repeated_lines, "FEW", few)
    monkeypatch.setattr(repeated_lines, "CROWD", crowd)
    r = random.Random(few + crowd)
    start = prose(1, 5)
    # Numbered lines form one large group; words with a few letters changed form small ones.
    lines = {f"{start} {r.randrange(1000):03d}" for _ in range(150)}
    lines |= {start + " " + "".join(r.choice("abcd") for _ in range(r.randrange(5, 9))) for _ in range(80)}
    lines = sorted(lines)
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    got = {(p["a"], p["b"]) for p in similar_lines(table, 2).collect()}
    close = {(i, j) for i, j in combinations(range(len(lines)), 2)
             if abs(len(lines[i]) - len(lines[j])) <= 2 and edit_distance(lines[i], lines[j]) <= 2}
    assert got <= close
    assert smallest_connected(range(len(lines)), got) == smallest_connected(range(len(lines)), close)


def test_many_lines_in_one_text(spark):
    one = [f"This is line number {i} of a text in which half of all lines repeat." for i in range(300)]
    docs = documents(spark, [(1, "\n".join(one[::40])), (2, "first\n" + "\n".join(f"{i * 7919:06x}" + one[i][::-1] if i % 40 else one[i] for i in range(300)) + "\n")])
    got = {r["doc_id"]: r["text"].split("\n") for r in without_repeated_lines(docs, edits=0).collect()}
    assert got[2] == ["first"] + [f"{i * 7919:06x}" + one[i][::-1] for i in range(300) if i % 40] + [""]


def test_repeated_lines_stay_once(spark):
    one, two = "This sentence is long enough to take part.", "Another sentence that is also long enough."
    docs = documents(spark, [(1, f"{one}\nshort\n{two}"), (2, f"short\n{one}!"), (3, f"{two}\n{two}"), (4, None), (5, "short"),
                             (6, f"{one.upper()}")])
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(clashing(docs)).collect()}
    assert got == {1: (f"{one}\nshort\n{two}", 0), 2: ("", 2), 3: ("", 2), 4: (None, 0), 5: ("", 1), 6: (one.upper(), 0)}


def test_short_lines_must_be_equal(spark):
    docs = documents(spark, [(1, "All rights reserved.\n\nred"), (2, "blue\n\nAll rights reserved."), (3, "All rights reserved!\n\nrod")])
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(docs).collect()}
    assert got == {1: ("All rights reserved.\n\nred", 0), 2: ("blue\n", 1), 3: ("All rights reserved!\n\nrod", 0)}


def test_repeated_lines_take_odd_rows(spark):
    docs = documents(spark, ODD)
    assert without_repeated_lines(docs).count() == len(ODD)
    assert without_repeated_lines(docs.limit(0)).columns == [*docs.columns, "n_removed"]
    assert without_repeated_lines(docs.limit(0)).count() == 0

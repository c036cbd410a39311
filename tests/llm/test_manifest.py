"""The manifest against a plain-Python tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketlens.llm import queries
from marketlens.llm.manifest import dataset_manifest, folded
from tests.llm.texts import ODD, SCHEMA, clashing, documents

COVERED = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COVERED))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes, and each node's siblings before and after it, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, at in enumerate(own):
            run = runs[at // 16]
            paths[i].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        own = [at // 16 for at in own]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), row["doc_id"]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    return [(r[3], r[2], trees[s][0], root, path + upper[k]) for k, s in enumerate(names)
            for r, path in zip(sorted(groups[s], key=lambda r: r[:3]), trees[s][1])]


def shown(rows) -> list[str]:
    return sorted(str((r[0], r[1], r[2], r[3], [tuple(x) for x in r[4]])) for r in rows)


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_equal_to_a_plain_tree(spark, sources):
    r = random.Random(sources)
    ids = r.sample(range(-3000, 3000), 600) + [2**63 - 1, -2**63]
    rows = [(i, f"text {i}", None if i % 7 == 0 else "en", None if i % 50 == 1 else f"s{min(r.randrange(2 * sources), sources)}", i % 9)
            for i in ids]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = dataset_manifest(docs, "doc_id", "source", COVERED).collect()
    assert shown(got) == shown(expected(docs.collect()))


def test_odd_rows(spark):
    docs = documents(spark, ODD + [(5, "another text of the same id"), (None, None)] + [(9, "often")] * 40)
    want = expected(docs.collect())
    got = dataset_manifest(clashing(docs), "doc_id", "source", COVERED)
    assert shown(got.collect()) == shown(want)
    assert got.where(folded(got["leaf"], got["path"]) != got["root"]).count() == 0
    assert dataset_manifest(docs.limit(0), "doc_id", "source", COVERED).count() == 0
    single = dataset_manifest(docs.limit(1), "doc_id", "source", COVERED).first()
    assert single["leaf"] == single["subroot"] == single["root"] and single["path"] == []


def test_changed_text_is_noticed(spark, scratch):
    # Texts with capitals (changed by lower-casing) and without (not changed).
    documents(spark, [f"Text {i}" if i % 2 else f"text {i}" for i in range(100)]).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.documents_manifest(spark, scratch).collect()
    tampered = {r["doc_id"] for r in rows if not r["verified"]}
    import zlib
    assert tampered == {i for i in range(1, 100, 2) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in rows)

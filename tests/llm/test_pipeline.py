"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import ODD, documents, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    passage = prose(900, 60)
    clean = [(i, prose(i, 80)) for i in range(100, 120)]
    docs = documents(spark, clean + [
        (200, "you worthless idiot, what pathetic trash"), (201, f"{prose(7, 50)}\n{passage}"), (202, f"{prose(8, 50)}\n{passage}"),
        (203, clean[0][1].replace(" ", "  ", 3)), (204, f"{prose(9, 50)} jo.doe@mail.example.com"), *ODD])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert {i for i, _ in clean} <= set(kept[name])
    assert 200 not in kept["toxicity"]
    assert sum(passage in (t or "") for t in kept["line_dedup"].values()) == 1
    assert 203 not in kept["near_dedup"]
    assert kept["personal_data"][204].endswith("[EMAIL]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept["personal_data"])


def test_copies_of_short_lines_leave_no_remnant(spark):
    text = f"{prose(1, 20)}\n\nAll rights reserved."
    docs = documents(spark, [(1, text), (2, text), (3, None), (4, "")])
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: text, 3: None, 4: ""}


def test_one_row_stays_of_near_copies_whatever_their_ids(spark):
    a, b, c, d, e = (prose(i, 60) for i in range(5))
    docs = documents(spark, [(1, a), (1, a), (2, b), (2, f"{b} end"), (None, c), (None, c), (None, f"{c} end"), (3, d), (3, e),
                             (4, None), (4, None)])
    got = [(r["doc_id"], (r["text"] or "").removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (3, e), (4, ""), (4, "")], key=str)


def test_report_by_source_adds_up(spark, tmp_path):
    text = prose(3, 60)
    rows = [(1, text, "a"), (2, f"{text} end", "b"), (3, "you worthless idiot, what pathetic trash", "b"), (4, prose(4, 60), None),
            (5, f"{prose(5, 60)} jo.doe@mail.example.com", "a"), (6, None, "c")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    report = corpus_pipeline.source_report(spark, str(tmp_path)).collect()
    assert len(report) == 4 * 4
    removed = {(r["source"], r["stage"]): (r["documents"], r["documents_removed"]) for r in report if r["documents_removed"]}
    assert removed == {("b", "toxicity"): (2, 1), ("b", "near_dedup"): (1, 1)}
    changed = {(r["source"], r["stage"]): r["characters_removed"] for r in report if r["characters_removed"] and not r["documents_removed"]}
    assert changed == {("a", "personal_data"): len("jo.doe@mail.example.com") - len("[EMAIL]")}

"""Quality and toxicity models on held-out labels and on odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.labelled import held_out
from marketlens.llm.quality import fit_quality, quality_scores
from marketlens.llm.toxicity import ToxicityModel, fit_toxicity, folded, toxicity_scores, without_toxic
from marketlens.tables import read_table
from tests.llm.texts import ODD, clashing, documents


@pytest.mark.parametrize(("query", "label", "wrong", "missed"), [
    (queries.document_quality, "quality", 0.05, 0.05), (queries.document_toxicity, "toxic", 0.02, 0.15)])
def test_held_out_labels_are_predicted(spark, tables, query, label, wrong, missed):
    folder = f"{tables}/sf0.1"
    rows = query(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    truth, got = np.array([r[label] for r in rows]), np.array([r["predicted"] for r in rows])
    assert len(rows) > 1000
    assert got[truth == 0].mean() <= wrong
    assert 1 - got[truth == 1].mean() <= missed


def test_a_third_is_held_out(spark):
    got = spark.range(300).where(held_out(F.col("id"))).collect()
    assert {r["id"] for r in got} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}


def test_disguised_words_are_found(spark):
    texts = ["you are an idiot", "you are an 1d10t", "you are an іdіоt", "you are a kind person", "a clown fish swims by",
             "what a clown", "ＩＤＩＯＴ"]
    scores = [r["score"] for r in toxicity_scores(documents(spark, texts), ToxicityModel()).orderBy("doc_id").collect()]
    assert all(scores[i] > 0.7 for i in (0, 1, 2, 5, 6)) and all(scores[i] < 0.1 for i in (3, 4))
    assert [r["doc_id"] for r in without_toxic(documents(spark, texts), ToxicityModel()).orderBy("doc_id").collect()] == [3, 4]


def test_folding_keeps_one_letter_per_character():
    text = "Ünïcode ß漢 9!"
    data = np.frombuffer(text.encode(), np.uint8)
    assert next(folded(data, np.array([0, len(data)]))) == " unicode s\x01    "


def test_models_take_odd_rows(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scores in (quality_scores(clashing(docs), fit_quality(docs, labels)),
                   toxicity_scores(clashing(docs), fit_toxicity(docs, labels)),
                   quality_scores(docs, fit_quality(docs, labels.limit(0)))):
        values = [r["score"] for r in scores.collect()]
        assert len(values) == len(ODD) and all(0 <= v <= 1 for v in values)
    assert quality_scores(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0

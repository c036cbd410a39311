"""Small made-up document tables for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """One document per text (or per (doc_id, text) pair), dealt over a few sources."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{k % 4}", len(t or "")) for k, (i, t) in enumerate(rows)], SCHEMA)


def clashing(docs: DataFrame) -> DataFrame:
    """The same documents with further columns named as operators name their own."""
    out = docs
    for name in ("row", "key", "id", "group", "length", "removed", "base", "kept", "signature", "document", "at"):
        out = out.selectExpr("*", f"'x' as {name}")
    return out


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented prose."""
    r = random.Random(seed)
    return " ".join("".join(chr(97 + (r.randrange(vocabulary) * 7 + k * k) % 26) for k in range(r.randrange(2, 8)))
                    for _ in range(words))


#: Rows that every operator must take: null, empty and blank texts, a null id, a repeated row, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a row without an id"), (5, "the same row twice"), (5, "the same row twice"),
       (6, "long " * 60_000), (7, "é漢😀 \x00 ￿")]

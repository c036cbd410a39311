"""The range-partitioned ordered window equals a per-key pandas shift, with a hot key."""

from __future__ import annotations

import pandas as pd

from marketlens.operators.ordered import with_preceding


def test_preceding_rows_with_hot_key(spark):
    rows = []
    for i in range(600):
        rows.append(("hot", i % 37, i, float(i)))
    for k in range(40):
        for j in range(k % 4 + 1):
            rows.append((f"k{k:02d}", j, 1000 * k + j, float(k * 10 + j)))
    df = spark.createDataFrame(rows, "key STRING, t INT, seq INT, v DOUBLE")
    out = with_preceding(df, "key", ["t", "seq"], ["v"], 2, partitions=9).toPandas()
    got = {(r.key, r.seq): [p["v"] for p in r.preceding] for r in out.itertuples()}

    pdf = pd.DataFrame(rows, columns=["key", "t", "seq", "v"]).sort_values(["key", "t", "seq"])
    want = {}
    for _, group in pdf.groupby("key"):
        values = list(group.itertuples())
        for i, r in enumerate(values):
            want[(r.key, r.seq)] = [values[j].v for j in range(i - 1, max(i - 3, -1), -1)]
    assert got == want


def test_hot_key_spreads_over_partitions(spark):
    rows = [("hot", i, float(i)) for i in range(2000)] + [("cold", i, 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "key STRING, t INT, v DOUBLE")
    ranged = df.repartitionByRange(8, "key", "t")
    sizes = [len(p) for p in ranged.rdd.glom().collect()]
    assert max(sizes) < 2010 / 2


def test_running_total_with_hot_group(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.ordered import with_running_total
    rows = [("hot", i, i % 5 + 1) for i in range(700)] + [(f"g{k}", j, 2) for k in range(30) for j in range(k % 3 + 1)]
    df = spark.createDataFrame(rows, "g STRING, x INT, w INT")
    got = {(r["g"], r["x"]): (r["_upto"], r["_total"])
           for r in with_running_total(df, "g", [F.col("x").desc()], "w", partitions=9).collect()}
    want = {}
    pdf = pd.DataFrame(rows, columns=["g", "x", "w"]).sort_values(["g", "x"], ascending=[True, False])
    for _, group in pdf.groupby("g"):
        total = int(group.w.sum())
        running = 0
        for r in group.itertuples():
            running += r.w
            want[(r.g, r.x)] = (running, total)
    assert got == want

"""The alert rule in whole numbers, also where squares have more digits than a decimal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators.alerts import _exceeds


def test_alert_rule_is_exact_for_any_size(spark):
    r = random.Random(1)
    rows = [(0, 5, 0, 0), (5, 5, 0, 10), (5, 5, 10, 10), (10**9, 10**9, 1, 6 * 10**10), (10**9, 10**9, 6 * 10**10 - 1, 6 * 10**10)]
    for _ in range(3000):
        n, before = r.randrange(1, 10 ** r.randrange(1, 12)), r.randrange(1, 10 ** r.randrange(1, 12))
        nulls = r.randrange(before + 1)
        near = int(n * nulls / before + 3 * (n * nulls * (before - nulls)) ** 0.5 / before)
        rows.append((min(n, max(0, near + r.randrange(-1, 2))), n, nulls, before))
    names = ("x", "n", "nulls", "before")
    table = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names))
    got = table.select("*", _exceeds(*[F.col(c).cast("decimal(12,0)") for c in names]).alias("alert")).collect()
    for x, n, nulls, before, alert in got:
        excess = x * before - nulls * n
        assert alert == (before > 0 and excess > 0 and excess**2 > 9 * n * nulls * (before - nulls)), (x, n, nulls, before)

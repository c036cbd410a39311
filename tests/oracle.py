"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("listing_rows", "raw_csv_records", "deliveries", "published_products", "published_top_products",
          "documents")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, naive_is_local=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        # Spark returns naive datetimes in the process's local time; DuckDB's naive ones are UTC.
        if v.tzinfo is not None or naive_is_local:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalise(rows, naive_is_local=False) -> Counter:
    return Counter(tuple(_norm(v, naive_is_local) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB SQL give the same multiset of rows and column names."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got, want = normalise(spark_rows, naive_is_local=True), normalise(expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"rows differ: {len(spark_rows)} vs {len(expected)}; "
                             f"missing {missing}; unexpected {extra}")

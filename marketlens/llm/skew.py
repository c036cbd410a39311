"""Joins with one row per group where a single group may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is large; there are fewer large ones than its inverse.
LARGE_SHARE = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has each ``key`` once and its number of rows in ``members``.

    Large groups are broadcast, so their rows stay where they are.  All others are shuffled; each is
    small.  Both tables are read twice and should be checkpointed.  Null keys find no partner.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    is_large = F.col(members) * LARGE_SHARE > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(~is_large), key)
    return rows.join(large, key).unionByName(others)

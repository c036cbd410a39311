"""Erasing reviewers from stored listings on request, without changing any report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import LANDED_KEY
from marketlens.operators.reviewers import REVIEW_LISTS
from marketlens.sources import versions

log = logging.getLogger(__name__)

#: What a listing says of its reviewers besides ``user_id``, as lists in the same order.
TOLD = (*[c for c in REVIEW_LISTS if c != "user_id"], "review_content")


def _requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested ``user_id`` items of each record, one per row; repeated rows and items repeat them."""
    items = rows.select(*LANDED_KEY, F.explode(F.split("user_id", ",", -1)).alias("user_id"))
    return items.join(requests.select("user_id"), "user_id", "left_semi")


def without_reviewers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` (landed or silver) with every ``user_id`` of ``requests`` replaced and what the listing says of them emptied.

    An erased item becomes ``erased-<delivery_id>-<line_no>-<position>``, which links no listings.  A list
    whose length differs from that of ``user_id`` (names hold commas) can't be paired with it safely and is
    emptied as a whole.  NULL stays NULL, rows without a requested reviewer stay as they are, and so do
    repeated rows.  Items are compared as delivered, untrimmed.
    """
    found = _requested(rows, requests).groupBy(*LANDED_KEY).agg(F.collect_set("user_id").alias("_erased"))
    users = F.split("user_id", ",", -1)
    # One flag per position, found before the select below gives user_id its new value.
    marked = rows.join(found, list(LANDED_KEY), "left").withColumn("_erased", F.transform(users, lambda u: F.array_contains("_erased", u)))

    def replaced(column: str, value) -> F.Column:
        items = F.split(column, ",", -1)
        return F.array_join(F.transform(items, lambda x, i: F.when(F.get("_erased", i), value(i)).otherwise(x)), ",")

    def emptied(column: str) -> F.Column:
        paired = F.size(F.split(column, ",", -1)) == F.size("_erased")
        return F.when(paired, replaced(column, lambda i: F.lit(""))).when(F.col(column).isNotNull(), F.lit(""))

    changed = {"user_id": replaced("user_id", lambda i: F.concat_ws("-", F.lit("erased"), *LANDED_KEY, i + 1)),
               **{c: emptied(c) for c in TOLD}}
    return marked.select(*[F.when(F.exists("_erased", lambda e: e), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
                           for c in rows.columns])


def erase_reviewers(spark: SparkSession, tables: list[str], requests: DataFrame) -> None:
    """Erase the reviewers in ``requests`` (``user_id``) from versioned tables, such as landed rows and their silver.

    All tables are written anew and searched for requested reviewers; if one is left, it raises and every table
    stays as it was.  A second run changes nothing.  Earlier versions still hold the erased reviewers, so their
    folders are logged: clear them as soon as no reader needs them.
    """
    earlier = [path for table in tables for path in versions.all_paths(spark, table)]
    # Requests may come from a search of the tables, so they are made once, before joins are planned by their size.
    # They are cached, as checkpoint files would keep erased reviewers.
    requests = requests.select("user_id").distinct().persist()
    try:
        requests.count()
        written = [versions.write(without_reviewers(versions.read(spark, table), requests), table) for table in tables]
        for table, version in written:
            if not _requested(spark.read.parquet(f"{table}/{version}"), requests).isEmpty():
                raise ValueError(f"{table}: requested reviewers are left, nothing was replaced")
    finally:
        requests.unpersist()
    versions.switch(spark, written)
    log.warning("erased reviewers remain in earlier versions, to be cleared: %s", ", ".join(earlier))

"""Bloom filters of fixed size as small DataFrames, built and probed with built-in functions only.

A filter is a table of 64-bit words: ``word`` (its number) and ``bits``.  It never holds more than
``BITS / 64`` rows, whatever the input, so it is safe to broadcast.  With more keys it only lets
more rows through; what passes is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: at most 262,144 words, about 16 MB once broadcast.
BITS = 2**24


def _slots(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BITS)) for seed in (1, 2)]


def _as_words(slots: DataFrame) -> DataFrame:
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))


def repeated_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Filter of the keys that may occur more than once: bits that at least two rows set."""
    slots = rows.select(F.explode(F.array(*_slots(key))).alias("slot"))
    return _as_words(slots.groupBy("slot").count().where("count > 1"))


def keys_of(rows: DataFrame, key: Column) -> DataFrame:
    """Filter of the keys that occur at all."""
    return _as_words(rows.select(F.explode(F.array(*_slots(key))).alias("slot")))


def with_might_contain(rows: DataFrame, words: DataFrame, key: Column, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only if the filter surely lacks the key."""
    out = rows
    hits = []
    for k, slot in enumerate(_slots(key)):
        table = F.broadcast(words.select(F.col("word").alias(f"_word{k}"), F.col("bits").alias(f"_bits{k}")))
        out = out.withColumn(f"_slot{k}", slot)
        out = out.join(table, F.expr(f"_slot{k} div 64") == F.col(f"_word{k}"), "left")
        hits.append(F.expr(f"coalesce(shiftright(_bits{k}, cast(_slot{k} % 64 as int)) & 1, 0) = 1"))
    extra = [f"_{part}{k}" for k in (0, 1) for part in ("word", "bits", "slot")]
    return out.withColumn(name, hits[0] & hits[1]).drop(*extra)


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join with a table that matches few rows: only rows that may match are shuffled.

    ``few`` has each key once.  ``rows`` is read twice, which costs less than shuffling it when it
    carries long texts.
    """
    probed = with_might_contain(rows, keys_of(few, F.col(key)), F.col(key), "_likely")
    joined = probed.where("_likely").drop("_likely").join(few, key, "left")
    return joined.unionByName(probed.where("not _likely").drop("_likely"), allowMissingColumns=True)


def by_content(docs: DataFrame) -> DataFrame:
    """Documents as ``row``, ``doc_id``, ``text`` and ``document``, which holds all their columns.

    ``row`` tells rows apart by what they contain, so a task that runs again finds the same keys;
    rows repeated in full share it.
    """
    docs = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return docs.select(F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row"), "doc_id", "text", "document")


def with_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """The original columns of :func:`by_content` rows, with ``columns`` in place of or after them."""
    names = rows.schema["document"].dataType.names
    kept = [columns.get(n, F.col("document")[n]).alias(n) for n in names]
    return rows.select(*kept, *[c.alias(n) for n, c in columns.items() if n not in names])

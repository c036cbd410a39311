"""Removing personal data and the terms that give it away, judged by how they occur together in the corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import bloom
from marketlens.llm.spans import SPAN, Kind, in_order, kind_spans, pattern_spans, replaced
from marketlens.session import checkpoint_root

_DIGITS = r"[^0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, _DIGITS, "")


#: Protected entities.  A match may begin where a run of its characters begins or where the last match ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         accept=lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), core=r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         accept=lambda value: F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value: F.length(_digits(value)).between(9, 15)),
)


def _words(docs: DataFrame) -> DataFrame:
    """Every distinct word of every document."""
    words = F.array_remove(F.array_distinct(F.split("text", r"\s+")), "")
    return docs.select("row", F.explode(words).alias("term"))


def revealing_terms(found: DataFrame, docs: DataFrame, disclosure: float, support: int, bits: float) -> DataFrame:
    """Terms whose presence gives an entity away: ``term`` and ``share``.

    ``found`` has the ``entities`` of every ``row`` that holds any.  The share is the number of
    documents that hold both the term and the entity, wherever they stand, over all documents that
    hold the term.  It must reach ``disclosure``, and ``support`` different documents must hold both.

    A term says nothing about an entity that most documents hold anyway, such as the address in a
    site's footer.  So what the term tells, log2(share / share of the entity in all documents), must also

    * be ``bits`` at least,
    * be half of what the pair itself would tell at least (normalised pointwise mutual information), so
      that words of a whole site don't count as its address, and
    * over the documents that show it, outweigh the number of terms looked at, or chance would do.

    Entities and terms that cannot reach these bounds are left out before pairs are counted.
    """
    n_docs = docs.count()
    entities = found.select("row", F.explode("entities").alias("entity")).groupBy("row", F.sha2("entity", 256).alias("entity")).agg(
        F.count("*").alias("copies"))
    common = entities.groupBy("entity").agg(F.count("*").alias("rows"), F.sum("copies").alias("holders")).where(F.col("rows") >= support)
    telling = F.log2(F.lit(n_docs) / F.col("holders")) >= bits
    entities = entities.join(common.where(telling).drop("rows"), "entity").checkpoint()
    rows = entities.groupBy("row").agg(F.max("holders").alias("most"))
    beside = bloom.with_might_contain(docs, bloom.keys_of(rows, F.col("row")), F.col("row"), "likely").where("likely")
    beside = _words(beside).distinct().join(rows, "row").checkpoint()
    terms = beside.groupBy("term").agg(F.count("*").alias("rows"), F.max("most").alias("most")).where(F.col("rows") >= support).checkpoint()
    words = bloom.with_might_contain(_words(docs), bloom.keys_of(terms, F.col("term")), F.col("term"), "likely")
    totals = words.where("likely").groupBy("term").agg(F.count("*").alias("total"))
    terms = terms.join(totals, "term").where(F.col("most") / F.col("total") >= disclosure).select("term", "total").checkpoint()
    n_terms = terms.count()
    pairs = beside.select("row", "term").join(terms, "term").join(entities, "row").where(F.col("holders") / F.col("total") >= disclosure)
    together = pairs.groupBy("term", "entity", "total", "holders").agg(F.count("*").alias("rows"), F.sum("copies").alias("together"))
    together = together.where(F.col("rows") >= support).withColumn("share", F.col("together") / F.col("total"))
    gain = F.log2(F.col("share") * n_docs / F.col("holders"))
    telling = (gain >= bits) & (2 * gain >= F.log2(F.lit(n_docs) / F.col("together"))) & (F.col("rows") * gain >= math.log2(max(n_terms, 1)))
    return together.where((F.col("share") >= disclosure) & telling).groupBy("term").agg(F.max("share").alias("share"))


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, support: int = 3, bits: float = 1.75) -> DataFrame:
    """Every document with all its columns and two more, ``base`` and ``added`` spans of personal data.

    ``base`` spans are e-mail and network addresses, payment cards and telephone numbers.  ``added``
    spans are terms that reveal one of these entities (see :func:`revealing_terms`), wherever they
    stand outside base spans.  A null text counts as empty; rows repeated in full each keep their
    row; an empty table gives no rows; columns named ``base`` or ``added`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    docs = bloom.by_content(docs).withColumn("text", F.coalesce("text", F.lit("")))
    found = docs.select("row", "doc_id", "text", F.concat(*[kind_spans(text, kind) for kind in KINDS]).alias("base"))
    found = found.where(F.size("base") > 0).select(
        "row", "base", F.array_distinct(F.transform("base", lambda s: s["value"])).alias("entities")).checkpoint()
    terms = revealing_terms(found, docs, disclosure, support, bits).select("term").checkpoint()
    hits = bloom.with_might_contain(_words(docs), bloom.keys_of(terms, F.col("term")), F.col("term"), "likely")
    hits = hits.where("likely").join(terms, "term", "left_semi").groupBy("row").agg(F.collect_set("term").alias("terms"))
    marked = found.select("row", "base").dropDuplicates(["row"]).join(hits, "row", "full").checkpoint()
    quoted = F.transform("terms", lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<!\S)(?:"), F.array_join(quoted, "|"), F.lit(r")(?!\S)"))
    none = F.array().cast(f"array<{SPAN}>")
    base = F.coalesce("base", none)
    touches = lambda span: F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    added = F.when(F.col("terms").isNull(), none).otherwise(
        F.filter(pattern_spans(text, "term", pattern), lambda s: ~touches(s)))
    return bloom.with_columns(bloom.join_few(docs, marked, "row"), added=added,
                              base=in_order(base, [k.name for k in KINDS], by_start=False))


def sanitised(text: Column, base: Column, added: Column) -> Column:
    """The text with entities generalised to their kind and revealing terms removed."""
    return replaced(text, F.concat(base, added), lambda s: F.when(s["kind"] == "term", F.lit("")).otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))

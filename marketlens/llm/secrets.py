"""Secrets in texts, told from copied examples by how many owners hold the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import SPAN, Kind, in_order, kind_spans
from marketlens.session import checkpoint_root

_ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""")

#: Credentials recognisable by their form alone.
KINDS = (
    Kind("assign", _ASSIGNMENT, accept=lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT, 1)) >= 12),
    Kind("access", r"AKIA[A-Z0-9]++", "AKIA", lambda value: F.length(value) >= 18),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+"),
)

#: Long words of mixed characters: secrets only if few owners hold them.
TOKEN = Kind("token", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
             accept=lambda value: value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9].*[0-9].*[0-9]"))


def _secret(span: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], _ASSIGNMENT, 1)).otherwise(span["value"])


def find_secrets(docs: DataFrame, max_owners: int = 2, owner: str = "source") -> DataFrame:
    """Secrets of every document: ``doc_id``, ``base`` and ``added`` spans, and ``live`` (how many look live).

    ``base`` spans follow from the form alone and always stay.  Over the whole corpus the distinct
    owners of each candidate value are counted: a value that more than ``max_owners`` hold is an
    example copied around, any other belongs to its owner and looks live.  Long mixed tokens without
    a known form are added only if they look live and touch no base span.

    Values are compared by digest, and owners of a value are made distinct before they are counted,
    so one value in a third of all documents costs a row per task.  A null text has no secrets;
    documents without an owner share one; rows repeated in full each keep their row; an empty table
    gives no rows; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text").cast("string")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[kind_spans(text, kind) for kind in KINDS]).alias("base"),
        kind_spans(text, TOKEN).alias("tokens")).checkpoint()
    candidates = found.where("size(base) + size(tokens) > 0").select(
        "row", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
    candidates = candidates.withColumn("digest", F.sha2(_secret(F.col("span")), 256))
    owners = candidates.groupBy("digest", "owner").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count("*").alias("owners"))
    copied = owners.where(F.col("owners") > max_owners).select("digest", F.lit(True).alias("copied"))
    judged = candidates.join(copied, "digest", "left").where("copied is null")
    live = judged.groupBy("row").agg(F.collect_list("span").alias("live"))
    is_token = lambda span: span["kind"] == TOKEN.name
    touches = lambda span: F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    spans = F.coalesce("live", F.array().cast(f"array<{SPAN}>"))
    return found.join(live, "row", "left").select(
        "doc_id", in_order(F.col("base"), [k.name for k in KINDS], by_start=True).alias("base"),
        F.filter(spans, lambda s: is_token(s) & ~touches(s)).alias("added"),
        F.size(F.filter(spans, lambda s: ~is_token(s) | ~touches(s))).cast("long").alias("live"))

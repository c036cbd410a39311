"""How much of every document a training mix takes, so that sources come in given proportions.

The mix is dealt out in blocks of equally many words.  Sources get blocks by the Sainte-Laguë method:
each next block goes to the source with the highest quotient of its target and 1, 3, 5, ...  Shards
of a source share its blocks in the same way, by their words.  Every shard then takes its quota from
its documents in a seeded order, without looking at other shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.llm.skew import join_groups
from marketlens.operators.ordered import with_running_total
from marketlens.session import checkpoint_root

#: Words in a block.  Blocks are counted, not stored, so small ones cost nothing and bring small sources near their targets.
BLOCK_WORDS = 4

#: About this many documents of a source share a shard.
SHARD_DOCUMENTS = 1_000

WORD = r"[^\x20\x09-\x0D]+"


def apportioned(parties: DataFrame) -> DataFrame:
    """Whole seats in proportion to votes: ``parties`` with their ``quota`` by the Sainte-Laguë method.

    ``parties`` has ``assembly`` and ``party`` (unique together), ``votes``, and of the assembly ``all_votes``,
    ``n_parties`` and ``seats``.  Quotas of an assembly add up to its seats; ties go to the smaller ``party``.

    Rounding moves the common divisor by at most half a seat for each party.  That bounds every quota from
    below and above, so only about two quotients a party have to be ranked, however many seats there are.
    """
    share = F.coalesce(F.try_divide("votes", "all_votes"), F.lit(0.0))
    slack = F.col("n_parties") / 2
    sure = F.greatest(F.lit(0), F.ceil(share * (F.col("seats") - slack) - 0.5) - 1).cast("long")
    most = (F.floor(share * (F.col("seats") + slack) + 0.5) + 1).cast("long")
    parties = parties.withColumns({"sure": sure, "most": most})
    # Seats that are left once every party has those it is sure of.
    summed = with_running_total(parties, "assembly", [F.col("party")], "sure").drop("_upto").withColumnRenamed("_total", "given").checkpoint()
    bids = summed.select("assembly", "party", "votes", (F.col("seats") - F.col("given")).alias("left"), F.lit(1).alias("one"),
                         F.explode(F.sequence(F.col("sure") + 1, F.greatest("most", F.col("sure") + 1))).alias("seat"))
    bids = bids.withColumn("quotient", F.col("votes") / (2 * F.col("seat") - 1))
    ranked = with_running_total(bids, "assembly", [F.desc("quotient"), F.col("party"), F.col("seat")], "one")
    won = ranked.where("_upto <= left").groupBy("assembly", "party").agg(F.count("*").alias("won"))
    quota = F.col("sure") + F.coalesce("won", F.lit(0))
    return summed.join(won, ["assembly", "party"], "left").withColumn("quota", quota).drop("sure", "most", "given", "won")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``sources`` (``name``, ``source_size``) with the ``target`` of each.

    Sources take the ``weights`` in turn, in the order of their names, and share ``share`` times all words
    by them.  Where a target exceeds ``repeats`` times what the source has, the excess is shared among the others.
    """
    numbered = with_running_total(sources.withColumns({"all": F.lit(""), "one": F.lit(1)}), "all", [F.col("name")], "one")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_upto") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = numbered.select(*sources.columns, weight.alias("weight"), (F.col("source_size") * repeats).alias("most")).checkpoint()
    words = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("most") <= level * F.col("weight")
        rest = weighted.agg(F.sum(F.when(full, F.col("most")).otherwise(0)).alias("taken"), F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        raised = (words - rest["taken"]) / rest["weight"] if rest["weight"] else level
        if raised <= level:
            break
        level = raised
    return weighted.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight"))).drop("weight", "most")


def _ranges(start: Column, size: Column, shard_size: Column, first: Column, words: Column, repeats: int) -> Column:
    """Word ranges of a document that lie in the ``words`` from ``first`` on, reading the shard again and again."""
    rounds = []
    for k in range(repeats + 1):
        begin = start + shard_size * k
        low, high = F.greatest(begin, first), F.least(begin + size, first + words)
        rounds.append(F.when(high > low, F.struct((low - begin).alias("start"), (high - begin).alias("end"))))
    return F.filter(F.array(*rounds), lambda r: r.isNotNull())


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 1) -> DataFrame:
    """What a mix of ``share`` times all words takes of every document, one row each.

    ``doc_id``, ``source``, ``size`` (words), ``source_size`` and ``target`` of its source (see
    :func:`source_targets`), ``taken`` (words the mix takes, repeats counted) and ``ranges``, the word
    positions to take in this order (``start`` from 0, ``end`` exclusive).  No word is taken more than
    ``repeats`` times.  The same rows and seed give the same mix, however the table is split.

    A null text has no words; the null source comes last and is a source like others; rows with the same
    ``doc_id``, source and size are interchangeable and each get a share; an empty table gives no rows;
    other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    name = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    items = docs.select(name.alias("name"), F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"))
    items = items.groupBy("name", "doc_id", "size").agg(F.count("*").alias("copies"))
    items = items.withColumn("draw", F.xxhash64(F.lit(seed), "name", "doc_id", "size")).checkpoint()
    words = F.sum(F.col("size") * F.col("copies"))
    sources = items.groupBy("name").agg(words.alias("source_size"), F.count("*").alias("members"))
    sources = source_targets(sources, weights, share, repeats).checkpoint()
    whole = sources.agg(F.sum("target").alias("votes"), F.count("*").alias("n")).first()
    quotas = apportioned(sources.select(
        "*", F.lit("").alias("assembly"), F.col("name").alias("party"), F.col("target").alias("votes"), F.lit(whole["votes"] or 0.0).alias("all_votes"),
        F.lit(whole["n"]).alias("n_parties"), F.lit(round((whole["votes"] or 0) / BLOCK_WORDS)).cast("long").alias("seats")))
    n_shards = F.expr(f"(members + {SHARD_DOCUMENTS - 1}) div {SHARD_DOCUMENTS}")
    quotas = quotas.select("name", "source_size", "target", "members", n_shards.alias("n_shards"), F.col("quota").alias("seats")).checkpoint()

    dealt = join_groups(items, quotas, "name", "members").withColumn("shard", F.pmod("draw", "n_shards")).checkpoint()
    shards = dealt.groupBy("name", "shard").agg(words.alias("votes"), *[F.max(c).alias(c) for c in ("source_size", "n_shards", "seats")])
    shards = apportioned(shards.select(F.col("name").alias("assembly"), F.col("shard").alias("party"), "votes", F.col("source_size").alias("all_votes"),
                                       F.col("n_shards").alias("n_parties"), "seats"))
    blocks = F.expr(f"greatest(1, (votes + {BLOCK_WORDS - 1}) div {BLOCK_WORDS})")
    first = F.pmod(F.xxhash64(F.lit(seed), "assembly", "party"), blocks) * BLOCK_WORDS
    shards = shards.select(F.col("assembly").alias("name"), F.col("party").alias("shard"), F.col("votes").alias("shard_size"), first.alias("first"),
                           F.least(F.col("quota") * BLOCK_WORDS, F.col("votes") * repeats).alias("words"))

    upto = F.sum(F.col("size") * F.col("copies")).over(Window.partitionBy("name", "shard").orderBy("draw", "doc_id", "size"))
    placed = dealt.join(shards, ["name", "shard"]).withColumn("start", upto - F.col("size") * F.col("copies"))
    placed = placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    start = F.col("start") + F.col("copy") * F.col("size")
    ranges = _ranges(start, F.col("size"), F.col("shard_size"), F.col("first"), F.col("words"), repeats)
    source = F.when(F.col("name") != "1", F.expr("substring(name, 2)"))
    out = placed.select("doc_id", source.alias("source"), "size", "source_size", "target", ranges.alias("ranges"))
    taken = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return out.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "ranges")

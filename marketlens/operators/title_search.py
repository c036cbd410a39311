"""Finding current listings by the words of a title, best matches first (BM25 scores)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.item_matching import title_words
from marketlens.session import checkpoint_root

#: How fast repeats of a word stop counting, and how much long titles are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: Scores this close together may still swap places when rounded.
SLACK = 1e-5

#: A task scores so many titles for so many sets of words at most, about.
TITLES_PER_BLOCK, SETS_PER_BLOCK = 50_000, 20_000


def _postings(candidates: DataFrame) -> DataFrame:
    """What every word adds to the score of every title that has it: ``word``, ``candidate_id``, ``gain``."""
    titles = candidates.select("product_id", title_words(F.col("product_title")).alias("words")).checkpoint()
    whole = titles.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("length")).first()
    words = titles.select("product_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    words = words.groupBy("product_id", "length", "word").agg(F.count("*").alias("f"))
    holders = words.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.lit(whole["n"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(whole["length"] or 1.0)
    gain = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    return words.join(holders, "word").select("word", F.col("product_id").alias("candidate_id"), gain.alias("gain"))


def _best_of_cell(asked: pa.Table, titles: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of some titles for each set of words asked for: ``asked``, ``candidate_id``, ``score`` (not rounded)."""
    titles = titles.sort_by("candidate_id")
    held, wanted = titles["title"].combine_chunks(), asked["words"].combine_chunks()
    words = held.flatten().field("word").dictionary_encode()
    code = words.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(code, kind="stable")
    owner = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))[order]
    gain = held.flatten().field("gain").to_numpy(zero_copy_only=False)[order]
    start = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(words.dictionary)))])
    known = pc.fill_null(pc.index_in(wanted.flatten(), words.dictionary), -1).to_numpy(zero_copy_only=False)
    ends = np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))
    kth_best = lambda scores: np.partition(scores, -k)[-k] - SLACK

    rows, places, scores = [], [], []
    for row, own in enumerate(np.split(known, ends[:-1])):
        spans = [slice(start[c], start[c + 1]) for c in own if c >= 0]
        if not spans:
            continue
        score = np.bincount(np.concatenate([owner[s] for s in spans]), np.concatenate([gain[s] for s in spans]), len(held))
        # The k best titles with one of its rarer words already tell how good a title must be, so few are compared.
        rare = min((s for s in spans if s.stop - s.start >= k), key=lambda s: s.stop - s.start, default=None)
        near = np.flatnonzero((score > 0) & (score >= (kth_best(score[owner[rare]]) if rare else 0)))
        if len(near) > k:
            near = near[score[near] >= kth_best(score[near])]
        # Ties are those of rounded scores, and titles stand in order of their ids.
        values, at = np.unique(score[near], return_inverse=True)
        rounded = np.array([float(Decimal(repr(float(v))).quantize(Decimal("1e-6"), ROUND_HALF_UP)) for v in values])
        near = near[np.argsort(-rounded[at], kind="stable")[:k]]
        rows.append(np.full(len(near), row))
        places.append(near)
        scores.append(score[near])
    joined = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return pa.table({"asked": asked["asked"].take(pa.array(joined(rows, np.int64))),
                     "candidate_id": titles["candidate_id"].take(pa.array(joined(places, np.int64))), "score": joined(scores, np.float64)})


def best_titles(wanted: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates for each set of words: ``words``, ``rank``, ``candidate_id``, ``score``.

    ``wanted`` has distinct sets ``words``; ``candidates`` has ``product_id`` and ``product_title``.

    Most titles share some common word with most others, so pairs of them are never written.  Sets and titles
    are dealt into blocks; a task scores one block of sets against one of titles through an index
    of their words and passes on the ``k`` best of each set.
    """
    checkpoint_root(candidates.sparkSession)
    titles = _postings(candidates).groupBy("candidate_id").agg(F.collect_list(F.struct("word", "gain")).alias("title")).checkpoint()
    asked = wanted.select("words").withColumn("asked", F.monotonically_increasing_id()).checkpoint()
    across, down = -(-titles.count() // TITLES_PER_BLOCK) or 1, -(-asked.count() // SETS_PER_BLOCK) or 1
    block, part = F.pmod(F.xxhash64("candidate_id"), F.lit(across)), F.pmod(F.xxhash64("asked"), F.lit(down))
    # More partitions than cells, so that few cells meet in one task.
    dealt = lambda rows, cells: rows.withColumn("cell", F.explode(cells)).repartition(4 * across * down, "cell").groupBy("cell")
    one = dealt(asked.select("asked", F.array_sort("words").alias("words")), F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda b: b * down + part))
    two = dealt(titles, F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda p: block * down + p))

    def search(sets: pa.Table, held: pa.Table) -> pa.Table:
        return _best_of_cell(sets, held, k)

    kind = titles.schema["candidate_id"].dataType.simpleString()
    found = one.cogroup(two).applyInArrow(search, f"asked long, candidate_id {kind}, score double").withColumn("score", F.round("score", 6))
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "candidate_id"))
    found = found.withColumn("rank", best).where(F.col("rank") <= k)
    return found.join(asked, "asked").select("words", "rank", "candidate_id", "score")


def relink_removed_products(published: DataFrame, latest: DataFrame, k: int = 5) -> DataFrame:
    """For every published product that has no current listing, the ``k`` current ones with the best matching titles.

    A removed product is known by its title at its latest publish time (the smallest, if there are several).
    Titles with the same words are looked up once.
    """
    checkpoint_root(latest.sparkSession)
    # Needed twice: to tell which products are gone and to search their titles.
    latest = latest.select("product_id", "product_title").checkpoint()
    removed = published.join(latest.select("product_id"), "product_id", "left_anti")
    titles = removed.groupBy("product_id", "published_at").agg(F.min("product_title").alias("title"))
    titles = titles.groupBy("product_id").agg(F.max(F.struct("published_at", "title"))["title"].alias("title"))
    wanted = titles.select("product_id", F.array_sort(F.array_distinct(title_words(F.col("title")))).alias("words")).where("size(words) > 0").checkpoint()
    found = best_titles(wanted.select("words").distinct(), latest, k)
    return wanted.join(found, "words").select("product_id", "rank", "candidate_id", "score")

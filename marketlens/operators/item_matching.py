"""One item sold under several product ids with different wording, found by the words of its titles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.audits import normal_title
from marketlens.operators.components import connected_components
from marketlens.operators.reviewers import TERM_SEPARATOR
from marketlens.session import checkpoint_root


def title_words(titles: Column) -> Column:
    """The words of a title in order, repeats kept: NFKC form, lower case, split at all but letters and digits."""
    return F.filter(F.split(normal_title(titles), TERM_SEPARATOR, -1), lambda w: w != "")


def word_sets(latest: DataFrame) -> DataFrame:
    """``product_id`` and the sorted distinct ``words`` of its title; products without words are left out."""
    words = latest.select("product_id", title_words(F.col("product_title")).alias("words"))
    return words.select("product_id", F.array_sort(F.array_distinct("words")).alias("words")).where("size(words) > 0")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets that share at least ``threshold`` of their words: ``one``, ``two`` (the sets) and ``shared``.

    ``sets`` has ``words`` in each row, no set twice.  Sets that are similar enough have one of their
    rarest words in common, so only these are compared, and only sets of fitting sizes.  Most of them are
    told apart by 64 bits that stand for their words; the words themselves are read for the other pairs only.
    """
    checkpoint_root(sets.sparkSession)
    part = Fraction(str(threshold))
    sets = sets.select(F.monotonically_increasing_id().alias("id"), "words").checkpoint()
    words = sets.select("id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(word), 64) AS int))")
    ordered = words.join(counts, "word").groupBy("id").agg(
        F.count("*").alias("size"), F.bit_xor(bit).alias("bits"), F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("ordered"))
    posts = ordered.select("id", "size", "bits", F.posexplode("ordered").alias("place", "word"))
    # The rarest word that two similar sets share is followed by all others they share, so it stands early in both.
    left = F.col("size") - F.col("place")
    posts = posts.where(left * part.denominator >= F.col("size") * part.numerator).checkpoint()
    one = posts.select("word", F.col("id").alias("a"), F.col("size").alias("longer"), F.col("bits").alias("bits_a"))
    two = posts.where(left * (part.denominator + part.numerator) >= F.col("size") * (2 * part.numerator)).select(
        "word", F.col("id").alias("b"), F.col("size").alias("shorter"), F.col("bits").alias("bits_b"))
    order = (F.col("longer") > F.col("shorter")) | ((F.col("longer") == F.col("shorter")) & (F.col("a") > F.col("b")))
    fits = F.col("shorter") * part.denominator >= F.col("longer") * part.numerator
    # Every bit that differs comes from a word that only one of the two sets has.
    both, apart = F.col("longer") + F.col("shorter"), F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    close = (both - apart) * part.denominator >= (both + apart) * part.numerator
    pairs = one.join(two, "word").where(order & fits & close).select("a", "b").distinct()
    pairs = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    shared = F.size(F.array_intersect("one", "two"))
    enough = shared * part.denominator >= (F.size("one") + F.size("two") - shared) * part.numerator
    return pairs.where(enough).select("one", "two", shared.cast("long").alias("shared"))


def same_item_candidates(latest: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of products whose titles share at least ``threshold`` of their words.

    Titles are compared once per set of words, however many products have it.
    """
    checkpoint_root(latest.sparkSession)
    products = word_sets(latest).checkpoint()
    pairs = similar_sets(products.select("words").distinct(), threshold)
    one, two = products.toDF("a", "one"), products.toDF("b", "two")
    different = pairs.join(one, "one").join(two, "two")
    size = F.size("one").cast("long")
    equal = one.join(two, (F.col("one") == F.col("two")) & (F.col("a") < F.col("b"))).withColumn("shared", size)
    both = different.select("a", "b", "one", "two", "shared").unionByName(equal.select("a", "b", "one", "two", "shared"))
    union = F.size("one") + F.size("two") - F.col("shared")
    return both.select(F.least("a", "b").alias("first_id"), F.greatest("a", "b").alias("second_id"),
                       F.col("shared").alias("shared_words"), (F.col("shared") / union).alias("similarity"))


def product_items(latest: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The item of every product: ``product_id`` and ``item_id``, the smallest id among products of the item.

    Products are linked if their titles are similar and the words that hold a digit are the same (a pack of
    two is no pack of three).  Products with the same words are one node, so no pairs of them are made.
    """
    checkpoint_root(latest.sparkSession)
    products = word_sets(latest).checkpoint()
    numbers = lambda c: F.filter(c, lambda w: w.rlike(r"\p{Nd}"))
    links = similar_sets(products.select("words").distinct(), threshold).where(numbers("one") == numbers("two"))
    groups = connected_components(links.select("one", "two")).select(F.col("node").alias("words"), "component")
    known = products.join(groups, "words", "left").select("product_id", F.coalesce("component", "words").alias("component"))
    items = known.groupBy("component").agg(F.min("product_id").alias("item_id"))
    known = known.join(items, "component").select("product_id", "item_id")
    return latest.select("product_id").join(known, "product_id", "left").select("product_id", F.coalesce("item_id", "product_id").alias("item_id"))


def item_master(latest: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item with its offers and ratings; ``items`` maps every product to its item."""
    offers = latest.join(items, "product_id")
    weighted = F.sum(F.col("rating").cast("decimal(28,6)") * F.col("rating_count")).cast("double")
    best = F.min(F.struct("discounted_price", "product_id"))
    rolled = offers.groupBy("item_id").agg(
        F.count("*").alias("products"), best.alias("best"), F.max("discounted_price").alias("highest_price"),
        F.sum("rating_count").alias("rating_count"), weighted.alias("weighted"))
    return rolled.select("item_id", "products", F.col("best.discounted_price").alias("lowest_price"), "highest_price",
                         F.col("best.product_id").alias("best_product_id"), "rating_count",
                         F.when(F.col("rating_count") > 0, F.col("weighted") / F.col("rating_count")).alias("avg_rating"))

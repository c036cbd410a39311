"""Which sets have the most members in common: an exact top-k that never pairs up all sets of a common member.

Sets that share a rare member are paired directly.  A member of very many sets is different: pairing
its sets would take the square of their number.  Sets that hold the same common members form a
profile; what they share with another set through common members is the same for all, so of each
profile the few sets with the smallest ids stand for the rest, and profiles are compared instead of sets.

Profiles that share one common member are found under that member; of those that share no more, none but
the ones with the smallest ids can be among the first ``k``.  Profiles that share several are found under
combinations of members, to which the same applies.  A profile with very many members (a product that
everybody reviews) would have too many combinations; it is counted against the others directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import with_distinct_silver
from marketlens.session import checkpoint_root

#: Up to this many sets with the same member (or combination of members) are paired with each other.
#: A member of more sets is a common one.
FEW_SETS = 200

#: Sets with more common members than this are counted against the others directly.
MANY_MEMBERS = 250


def _first_owners(posts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` smallest owners under every key; each task passes on no more than these."""
    place = F.row_number().over(Window.partitionBy(key).orderBy("owner"))
    return posts.select(key, "owner", place.alias("_place")).where(F.col("_place") <= k).select(key, F.col("owner").alias("other"))


def _candidates(short: DataFrame, k: int) -> DataFrame:
    """Pairs (``owner``, ``other``) of sets with few members, among them all that can be in a top ``k``."""
    state = short.select("owner", "items", F.posexplode("items").alias("at", "item")).select(
        "owner", "items", "at", F.array("item").alias("key"))
    found = []
    while True:
        state = state.join(state.groupBy("key").agg(F.count("*").alias("n")), "key").where("n > 1").checkpoint()
        few = state.where(F.col("n") <= FEW_SETS).select("key", "owner")
        found.append(few.join(few.withColumnRenamed("owner", "other"), "key").select("owner", "other"))
        many = state.where(F.col("n") > FEW_SETS)
        if many.isEmpty():
            break
        found.append(many.select("key", "owner").join(_first_owners(many, "key", k + 1), "key").select("owner", "other"))
        # Members stand in order of their frequency, so the most common one is never combined further.
        later = F.posexplode(F.expr("slice(items, at + 2, size(items))")).alias("step", "item")
        state = many.select("owner", "items", "at", "key", later).select(
            "owner", "items", (F.col("at") + F.col("step") + 1).alias("at"), F.concat("key", F.array("item")).alias("key"))
    return reduce(DataFrame.unionByName, found)


def _first(rows: DataFrame, k: int, by: str, *order) -> DataFrame:
    """The first ``k`` rows of every ``by``, with their ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def _unordered(a: str, b: str) -> list[Column]:
    """Both names in order, or NULL twice if one is missing."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    return [F.when(both, F.least(a, b)).alias("p"), F.when(both, F.greatest(a, b)).alias("q")]


def _profiles(common: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sets by what they hold of the common members, each profile named by its smallest owner.

    Returns the ``profile`` of every ``owner``, the ``items`` of every profile of few members, and every
    ``profile`` and ``item`` with the profile's ``size``.  A set with many common members has its own profile.
    """
    sizes = common.groupBy("owner").agg(F.count("*").alias("size")).checkpoint()
    large = common.join(sizes.where(F.col("size") > MANY_MEMBERS), "owner").select(F.col("owner").alias("profile"), "item", "size")
    short = common.join(sizes.where(F.col("size") <= MANY_MEMBERS), "owner").groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("n", "item")))["item"].alias("items")).checkpoint()
    profiles = short.groupBy("items").agg(F.min("owner").alias("profile")).checkpoint()
    owners = short.join(profiles, "items").select("owner", "profile").unionByName(
        sizes.where(F.col("size") > MANY_MEMBERS).select("owner", F.col("owner").alias("profile")))
    held = profiles.select("profile", F.explode("items").alias("item"), F.size("items").cast("long").alias("size")).unionByName(large)
    return owners.checkpoint(), profiles, held.checkpoint()


def _shared(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """How many common members two profiles ``p`` and ``q`` share, looked up from the one that has fewer."""
    sizes = held.select("profile", "size").distinct()
    pairs = pairs.join(sizes.toDF("p", "size_p"), "p").join(sizes.toDF("q", "size_q"), "q")
    less = F.col("size_p") <= F.col("size_q")
    looked_up = pairs.select("p", "q", F.when(less, F.col("p")).otherwise(F.col("q")).alias("profile"),
                             F.when(less, F.col("q")).otherwise(F.col("p")).alias("other"))
    items = looked_up.join(held.select("profile", "item"), "profile").select("p", "q", F.col("other").alias("profile"), "item")
    return items.join(held, ["profile", "item"], "left_semi").groupBy("p", "q").agg(F.count("*").alias("common"))


def top_overlaps(members: DataFrame, k: int = 5) -> DataFrame:
    """For every set the ``k`` others that share most members: ``owner``, ``rank``, ``other``, ``shared``.

    ``members`` has an ``owner`` and an ``item`` of it in each row; repeats count once and NULLs don't count.
    Ties go to the smaller ``other``, so ranks run 1, 2, 3.  Sets without a common member don't appear.
    """
    checkpoint_root(members.sparkSession)
    posts = members.where("owner is not null and item is not null").select("owner", "item").distinct()
    posts = posts.join(posts.groupBy("item").agg(F.count("*").alias("n")), "item").where("n > 1").checkpoint()
    owners, profiles, held = _profiles(posts.where(F.col("n") > FEW_SETS))

    # Sets that share a rare member, and how many of these.
    rare = posts.where(F.col("n") <= FEW_SETS).join(owners, "owner", "left").select("item", "owner", "profile")
    pairs = rare.join(rare.toDF("item", "other", "other_profile"), "item").where("owner < other")
    pairs = pairs.groupBy("owner", "other", *_unordered("profile", "other_profile")).agg(F.count("*").alias("shared")).checkpoint()

    # Profiles that can be in each other's top k, and those of the pairs above.
    wanted = _candidates(profiles.select(F.col("profile").alias("owner"), "items"), k)
    large = held.where(F.col("size") > MANY_MEMBERS).select("item", F.col("profile").alias("owner"))
    wanted = wanted.unionByName(large.join(held.select("item", F.col("profile").alias("other")), "item").select("owner", "other"))
    wanted = wanted.unionByName(owners.select(F.col("profile").alias("owner"), F.col("profile").alias("other")))
    wanted = wanted.select(*_unordered("owner", "other")).unionByName(pairs.where("p is not null").select("p", "q")).distinct()
    shared = _shared(wanted, held).checkpoint()

    counted = pairs.where("p is not null").join(shared, ["p", "q"], "left").select(
        "owner", "other", (F.col("shared") + F.coalesce("common", F.lit(0))).alias("shared"))
    counted = counted.unionByName(pairs.where("p is null").select("owner", "other", "shared"))
    counted = counted.unionByName(counted.select(F.col("other").alias("owner"), F.col("owner").alias("other"), "shared"))
    counted = _first(counted, k, "owner", F.desc("shared"), "other").drop("rank")

    # One more than k, since a set meets itself among those of its profile.
    near = shared.toDF("profile", "near", "shared").unionByName(shared.where("p <> q").toDF("near", "profile", "shared"))
    near = _first(near, k + 1, "profile", F.desc("shared"), "near").drop("rank")
    near = near.join(_first_owners(owners.withColumnRenamed("profile", "near"), "near", k + 1), "near")
    near = _first(near, k + 1, "profile", F.desc("shared"), "other").select("profile", "other", "shared")
    alike = owners.join(near, "profile").where("owner <> other").select("owner", "other", "shared")

    # Sets that share rare members as well come twice; the larger number is the full one.
    best = counted.unionByName(alike).groupBy("owner", "other").agg(F.max("shared").alias("shared"))
    return _first(best, k, "owner", F.desc("shared"), "other").select("owner", "rank", "other", "shared")


def reviewer_overlap_pairs(silver: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` products that share most reviewers with it."""
    reviewers = silver.select(F.col("product_id").alias("owner"), F.explode(F.split("user_id", ",", -1)).alias("item"))
    return top_overlaps(reviewers, k).toDF("product_id", "rank", "other_id", "shared_reviewers")


# DuckDB SQL for reviewer_overlap_pairs over view listing_rows.
REVIEWER_OVERLAP_PAIRS_SQL = with_distinct_silver("""
, posts AS (SELECT DISTINCT product_id, unnest(string_split(user_id, ',')) AS user_id FROM silver),
pairs AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_reviewers
          FROM posts a JOIN posts b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT * FROM (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_reviewers DESC, other_id) AS INTEGER) AS rank,
         other_id, shared_reviewers FROM pairs)
WHERE rank <= 5
""")

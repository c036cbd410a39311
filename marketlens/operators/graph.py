"""Reviewer-product graph: connected components and random-walk rank.

Both are iterative joins and aggregations over the edge list (user, product),
never a collect of the graph.  Labels and scores are checkpointed to the
session's checkpoint folder every few rounds so lineage stays short and a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.components import connected_components
from marketlens.session import checkpoint_root


def reviewer_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs with a non-NULL user."""
    return reviews.where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct()


def connected_products(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Each product's component (its smallest product_id) and component size.

    The products of a reviewer are linked to the smallest of them, which keeps
    one link per reviewed product; the links' connected components are the
    sets of products that chains of shared reviewers connect.
    """
    checkpoint_root(products.sparkSession)
    edges = edges.select("user_id", "product_id").checkpoint()
    first = edges.groupBy("user_id").agg(F.min("product_id").alias("first_product"))
    component = connected_components(edges.join(first, "user_id").select("product_id", "first_product"))
    labels = (products.select("product_id").distinct().join(component.withColumnRenamed("node", "product_id"), "product_id", "left")
              .select("product_id", F.coalesce("component", "product_id").alias("component")).checkpoint())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("product_id", "component", "size")


def random_walk_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
                     max_rounds: int = 1000, check_every: int = 5) -> DataFrame:
    """Stationary random-walk score of every user and product node of the undirected graph.

    s(v) = (1 - damping) / N + damping * sum over neighbours m of s(m) / degree(m),
    iterated from equal product scores until none changes by more than ``tolerance`` of
    itself between two checks, ``check_every`` rounds apart.  Users only have
    products as neighbours and the other way round, so a round takes new user
    scores from the products and then new product scores from these.  Nodes are
    numbered first, which keeps the rows that every round shuffles small.
    Raises if that takes more than ``max_rounds``.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("user_id", "product_id").checkpoint()
    numbered = lambda c, number: edges.select(c).distinct().withColumn(number, F.monotonically_increasing_id()).checkpoint()
    users, products = numbered("user_id", "user"), numbered("product_id", "product")
    links = edges.join(users, "user_id").join(products, "product_id").select("user", "product").checkpoint()
    n_users, n_products = users.count(), products.count()
    base = (1.0 - damping) / max(n_users + n_products, 1)
    # With the share that products have in the end, scores sum to 1 after every round.
    first = base * (1 + damping * n_users / max(n_products, 1)) / (1 - damping ** 2)

    def passed_on(scores: DataFrame, source: str, target: str) -> DataFrame:
        shares = scores.select(source, (F.col("score") / F.col("degree")).alias("share"))
        return links.join(shares, source).groupBy(target).agg(
            (F.lit(base) + F.lit(damping) * F.sum("share")).alias("score"), F.count(F.lit(1)).alias("degree"))

    scores = links.groupBy("product").agg(F.lit(first).alias("score"), F.count(F.lit(1)).alias("degree")).checkpoint()
    previous = scores
    for round_no in range(1, max_rounds + 1):
        scores = passed_on(passed_on(scores, "product", "user"), "user", "product")
        if round_no % check_every == 0:
            scores = scores.checkpoint()
            # No user's score changes by a larger part of itself than those of its products.
            change = (scores.join(previous.select("product", F.col("score").alias("old")), "product")
                      .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0])
            if change is None or change < tolerance:
                of_users = passed_on(scores, "product", "user").join(users, "user")
                return of_users.select(F.col("user_id").alias("node"), F.lit("user").alias("kind"), "score").unionByName(
                    scores.join(products, "product").select(F.col("product_id").alias("node"), F.lit("product").alias("kind"), "score"))
            previous = scores
    raise RuntimeError(f"scores still change after {max_rounds} rounds")

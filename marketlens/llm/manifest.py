"""A Merkle manifest of a dataset: one root digest for all rows, and for every row the proof that it belongs.

Every group of rows (say, a source) has a tree of its own, and the roots of these trees are the leaves
of one more tree.  Where a row stands in its group is read from bitmaps of the ids that occur: the rows
before the bitmap, from a directory of counts, and the bits set before the row's own.  Rows are then put
into keyed arrays of consecutive slots, each of which becomes one node of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordered import with_running_total
from marketlens.session import checkpoint_root

#: Nodes that become one node of the next level.
FANOUT = 16

#: Ids are mapped in words of 64 bits, and this many words (a power of two) share an entry of the directory.
WORDS = 16

PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``id``, ``digest``, ``row`` and others) with ``at``, their place in the tree from 0, and the tree's ``size``."""
    # A null id comes before all others: it has a word of its own, below that of the smallest number.
    word, bit = F.coalesce(F.shiftright("id", 6), F.lit(-2**58)), F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")
    ids = rows.groupBy("tree", "id").agg(F.count("*").alias("n")).select("tree", "n", word.alias("word"), bit.alias("bit"))
    words = ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeated"))
    maps = words.groupBy("tree", F.expr(f"word div {WORDS}").alias("map")).agg(
        F.collect_list(F.struct("word", "bits", "n", "repeated")).alias("words"), F.sum("n").alias("n"))
    directory = with_running_total(maps, "tree", [F.col("map")], "n").select(
        "tree", "map", "words", (F.col("_upto") - F.col("n")).alias("first"), F.col("_total").alias("size"))
    rows = rows.withColumns({"word": word, "bit": bit}).withColumn("map", F.expr(f"word div {WORDS}"))

    def extra(entry: Column, wanted) -> Column:
        return F.aggregate(F.filter(entry["repeated"], wanted), F.lit(0).cast("long"), lambda n, r: n + r["more"])

    def before(n: Column, entry: Column) -> Column:
        own = F.bit_count(entry["bits"].bitwiseAND(F.expr("~shiftleft(-1L, bit)"))) + extra(entry, lambda r: r["bit"] < F.col("bit"))
        return n + F.when(entry["word"] < F.col("word"), entry["n"]).when(entry["word"] == F.col("word"), own).otherwise(0)

    shared = F.exists("words", lambda e: (e["word"] == F.col("word")) & F.exists(e["repeated"], lambda r: r["bit"] == F.col("bit")))
    found = rows.join(directory, ["tree", "map"]).select(
        *[c for c in rows.columns if c not in ("word", "bit", "map")], "size",
        F.aggregate("words", F.col("first"), before).alias("at"), shared.alias("shared")).checkpoint()
    # Rows that share an id follow each other by their digests.
    several = found.where("shared").withColumns({"id_key": F.concat_ws(":", "at", "tree"), "one": F.lit(1)})
    several = with_running_total(several, "id_key", [F.col("digest"), F.col("row")], "one")
    several = several.withColumn("at", F.col("at") + F.col("_upto") - 1)
    return found.where("not shared").drop("shared").unionByName(several.select(*[c for c in found.columns if c != "shared"]))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Every ``FANOUT`` consecutive nodes of a tree as one row, with the digest of their parent.

    A tree that is down to one node keeps its digest.
    """
    runs = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("run")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "digest", *carried))).alias("slots"))
    whole = F.array_join("slots.digest", "")
    return runs.withColumn("digest", F.when(F.col("size") == 1, whole).otherwise(F.sha2(whole, 256))).checkpoint()


def _levels(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """The runs of every level, lowest first, until each tree is one node."""
    levels = [_runs(nodes, *carried)]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > FANOUT:
        largest = -(-largest // FANOUT)
        size = F.expr(f"(size + {FANOUT - 1}) div {FANOUT}")
        levels.append(_runs(levels[-1].select("tree", F.col("run").alias("at"), size.alias("size"), "digest")))
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes, each with the ``path`` of siblings up to the root and what ``tops`` (``tree``, ``path``, ...) has on its tree."""
    above = tops.withColumn("run", F.lit(0).cast("long"))
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    for runs in reversed(levels):
        both = runs.drop("digest").join(above, ["tree", "run"]).withColumn("whole", F.array_join("slots.digest", ""))
        nodes = both.select("tree", "size", "whole", "path", *carried, F.posexplode("slots").alias("place", "slot"))
        siblings = F.struct(F.expr("substring(whole, 1, 64 * place)").alias("before"),
                            F.expr("substring(whole, 64 * place + 65)").alias("after"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(siblings), "path"))
        nodes = nodes.select("tree", path.alias("path"), *carried, "slot")
        above = nodes.select("tree", F.col("slot.at").alias("run"), "path", *carried)
    return nodes.select("path", *carried, "slot.*")


def dataset_manifest(rows: DataFrame, key: str, group: str, covered: list[str], **carried: Column) -> DataFrame:
    """Every row as a leaf: ``key``, ``leaf``, the ``subroot`` of its group, the ``root`` of all, its ``path``, and ``carried``.

    A leaf is the :func:`row_digest` of the ``covered`` columns.  Leaves of a group ascend by ``key``, a
    whole number.  While a tree has several nodes, every 16 consecutive ones become the SHA-256 of their
    joined digests; the groups' roots, in the order of their names, form the last tree.  ``path`` has the
    siblings before and after the row's own node on every level, lowest first, as :func:`folded` takes them.

    Null keys come first, and so does the null group.  Every row is a leaf, also when repeated; rows
    that share a key follow each other by their digests.  An empty table gives no rows.  Other columns,
    whatever their names, are ignored.
    """
    checkpoint_root(rows.sparkSession)
    leaves = rows.select(F.col(key).cast("long").alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),
                         row_digest(*[F.col(c) for c in covered]).alias("digest"), F.monotonically_increasing_id().alias("row"),
                         F.struct(F.lit(0), *[c.alias(n) for n, c in carried.items()]).alias("carried")).checkpoint()
    trees = _levels(_placed(leaves), "id", "carried")
    subroots = trees[-1].select("tree", "digest", F.lit("").alias("all"), F.lit(1).alias("one"))
    ordered = with_running_total(subroots, "all", [F.col("tree")], "one")
    top = _levels(ordered.select(F.lit("").alias("tree"), (F.col("_upto") - 1).alias("at"), F.col("_total").alias("size"), "digest",
                                 F.col("tree").alias("name")), "name")
    root = top[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    groups = _with_paths(top, root).select(F.col("name").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    return _with_paths(trees, groups).select(F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
                                             *[F.col("carried")[n].alias(n) for n in carried])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)

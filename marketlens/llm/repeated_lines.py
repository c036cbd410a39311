"""Lines that repeat across documents, word for word or within a few edits, found with built-in functions only.

Two strings within k edits, cut into k + 1 segments, share at least one segment unchanged.  Lines of
similar length are cut at the same places and posted under their segments; lines that meet are
compared by their edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import bloom
from marketlens.llm.spans import bound
from marketlens.operators.components import connected_components
from marketlens.session import checkpoint_root

#: Up to this many lines that meet under one key are compared pairwise, by their letter counts first.
#: More are posted again by what is left of them without the shared segment.
CROWD = 4_000

#: Where more lines meet under one key, they are linked to a few of them first, and only pairs that
#: this leaves apart are compared.
FEW = 128

#: Lines of a key that others are linked to first.
CENTRES = 16

#: Characters whose number in a line is compared modulo 2.
LETTERS = "abcdefghijklmnopqrstuvwxyz ,.-1é"


def _pieces(shortest: Column, length: Column, edits: int) -> list[tuple[Column, Column, Column]]:
    """Segment number, start and size of what a line posts among lines of ``shortest`` characters or a few more.

    Of two lines within ``edits`` edits, some segment i is unchanged with at most i edits before it
    and ``edits`` - i after it.  Counted from the nearer end it has moved by no more than that, so
    both lines post a piece of it from that many places further on, too: two of these are the same.
    """
    base = F.floor(shortest / (edits + 1)).cast("int")
    out = []
    for i in range(edits + 1):
        moves = min(i, edits - i)
        size = F.greatest((shortest - base * edits if i == edits // 2 else base) - moves, F.lit(0))
        start = base * i if i <= edits // 2 else length - base * (edits + 1 - i)
        out += [(F.lit(i), start + move, size) for move in range(moves + 1)]
    return out


def _keys(edits: int, exact: bool = False) -> tuple[Column, Column]:
    """All keys of a line (``parent``, ``rest``, ``length``), and what each stands for, in the same order.

    Lines are cut alike by classes of lengths, and posted in the next lower class, too, if a line
    there could be within ``edits`` edits.  Wide classes need few keys; ``exact`` ones, of one length
    each, keep more lines apart.
    """
    width = 1 if exact else max(1, 3 * edits)
    lengths = [F.col("length") - less for less in sorted({*range(0, edits, width), edits})]
    classes = [length - length % width for length in lengths]
    pieces = [[(shortest, *piece) for piece in _pieces(shortest, F.col("length"), edits)] for shortest in classes]
    entries = [F.struct(start.alias("start"), size.alias("size")) for some in pieces for _, _, start, size in some]
    keys = [F.xxhash64("parent", number, shortest, F.substring("rest", start + 1, size)) for some in pieces for shortest, number, start, size in some]
    if exact or not edits:
        return F.array(*keys), F.array(*entries)
    return F.when(classes[0] == classes[1], F.array(*keys[:len(pieces[0])])).otherwise(F.array(*keys)), F.array(*entries)


def _odd_letters(text: Column) -> Column:
    """One bit per letter, set if the text has an odd number of it.  An edit flips two bits at most."""
    bits = [F.shiftleft((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))).cast("long").bitwiseAND(F.lit(1).cast("long")), i)
            for i, c in enumerate(LETTERS)]
    return reduce(lambda x, y: x.bitwiseOR(y), bits)


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _pairs_within(members: DataFrame, edits: int) -> DataFrame:
    """Pairs of lines under one key whose lengths and letters can be edited into each other."""
    members = members.select("key", "id", F.length("rest").alias("length"), _odd_letters(F.col("rest")).alias("odd"))
    one = members.select("key", F.col("id").alias("a"), F.col("length").alias("length_a"), F.col("odd").alias("odd_a"))
    two = members.select(F.col("key").alias("key_b"), F.col("id").alias("b"), F.col("length").alias("length_b"), F.col("odd").alias("odd_b"))
    close = (F.abs(F.col("length_a") - F.col("length_b")) <= edits) & (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * edits)
    return one.join(two, (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b")) & close).select("a", "b")


def _links_within(members: DataFrame, edits: int) -> DataFrame:
    """Pairs that connect what :func:`_pairs_within` would, for keys under which many lines meet.

    Lines are compared with the centres of their key.  Centres that have a line in common belong
    together, and so do all their lines, which need no further comparing among themselves.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(CENTRES)).alias("bucket")
    centres = members.groupBy("key", bucket).agg(F.min(F.struct("id", "rest")).alias("centre"))
    centres = centres.groupBy("key").agg(F.collect_list("centre").alias("centres"))
    near = F.transform("centres", lambda c, i: F.when(F.levenshtein(F.col("rest"), c["rest"], edits) >= 0, i))
    near = members.join(centres, "key").withColumn("near", F.array_compact(near))
    mask = F.expr("aggregate(near, 0L, (m, i) -> m | shiftleft(1L, i))")
    near = near.select("key", "id", "rest", _odd_letters(F.col("rest")).alias("odd"), mask.alias("mask"),
                       F.transform("near", lambda i: F.element_at("centres", i + 1)["id"]).alias("linked")).checkpoint()
    links = near.select("id", F.explode("linked").alias("centre")).where("id <> centre").select(*_pair(F.col("id"), F.col("centre")))

    holds = lambda i: F.col("mask").bitwiseAND(F.lit(1 << i)) != 0
    merged = near.groupBy("key").agg(F.array(*[F.coalesce(F.bit_or(F.when(holds(i), F.col("mask"))), F.lit(0).cast("long")) for i in range(CENTRES)]).alias("merged"))
    wider = "aggregate(sequence(0, {n}), {m}, (m, i) -> m | if(({m} & shiftleft(1L, i)) <> 0, merged[i], 0L))"
    near = near.join(merged, "key").withColumn("mask", F.expr(wider.format(n=CENTRES - 1, m="mask")))
    near = near.withColumn("mask", F.expr(wider.format(n=CENTRES - 1, m="mask"))).drop("merged", "linked").checkpoint()
    one = near.select("key", F.col("id").alias("a"), F.col("odd").alias("odd_a"), F.col("mask").alias("mask_a"), F.col("rest").alias("rest_a"))
    two = near.select(F.col("key").alias("key_b"), F.col("id").alias("b"), F.col("odd").alias("odd_b"), F.col("mask").alias("mask_b"), F.col("rest").alias("rest_b"))
    apart = (F.col("mask_a").bitwiseAND(F.col("mask_b")) == 0) & (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * edits)
    others = one.join(two, (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b")) & apart & (F.levenshtein("rest_a", "rest_b", edits) >= 0))
    return links.unionByName(others.select("a", "b"))


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of lines within ``edits`` edits: ``a`` and ``b``, the ids of ``lines`` (``id``, ``line``, each once).

    Where many lines are close to each other, only as many of their pairs are given as connect them.

    Keys under which exactly two lines meet give their pair at once.  The members of other keys are
    fetched in a second pass that a Bloom filter thins out, and compared by their letters before a
    pair is made.  A crowded key (say, very many lines with a common beginning) is divided by posting
    the rest of its lines in the same way, until the lines under a key are few enough or the rests
    too short to cut.
    """
    current = lines.select("id", F.lit(0).cast("long").alias("parent"), F.col("line").alias("rest"))
    found = []
    while True:
        posted, entries = _keys(edits, exact=bool(found))
        measured = current.withColumn("length", F.length("rest"))
        keys = measured.select("id", F.explode(posted).alias("key")).groupBy("key").agg(
            F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
        keys = keys.where("a < b").checkpoint()
        found.append(keys.where("n = 2").select("a", "b"))
        several = keys.where("n > 2").select("key", "n")
        posts = measured.select("*", F.posexplode(posted).alias("entry", "key"))
        members = bloom.with_might_contain(posts, bloom.keys_of(several, F.col("key")), F.col("key"), "likely").where("likely")
        members = members.withColumn("entry", F.element_at(entries, F.col("entry") + 1))
        rest = F.concat(F.substring("rest", F.lit(1), F.col("entry.start")),
                        F.substring("rest", F.col("entry.start") + F.col("entry.size") + 1, F.length("rest")))
        members = members.select("key", "id", rest.alias("rest")).join(several, "key").checkpoint()
        crowded = (F.col("n") > CROWD) & (F.length("rest") >= (edits + 1) * (edits // 2 + 2))
        # Lines of one key differ in length by few characters, so they are told apart by key, not one by one.
        large = members.groupBy("key").agg(F.min(crowded).alias("crowded")).where("crowded").select("key").checkpoint()
        undivided = members.join(large, "key", "left_anti")
        found.append(_pairs_within(undivided.where(F.col("n") <= FEW), edits))
        found.append(_links_within(undivided.where(F.col("n") > FEW), edits))
        if large.isEmpty():
            break
        current = members.join(large, "key", "left_semi").select("id", F.col("key").alias("parent"), "rest")
    pairs = reduce(DataFrame.unionByName, found).distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = bloom.with_might_contain(lines, bloom.keys_of(ids, F.col("id")), F.col("id"), "likely").where("likely")
    texts = texts.join(ids, "id", "left_semi").select("id", "line").checkpoint()
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("one")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("two")), "b")
    return both.where(F.levenshtein("one", "two", edits) >= 0).select("a", "b")


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_characters: int = 30) -> DataFrame:
    """Documents without lines that stand elsewhere already, with all their columns and ``n_removed``.

    Lines are the parts of a text between line feeds.  Equal lines, and lines of ``min_characters``
    or more that a chain of at most ``edits`` edits each connects, form a group, of which only the
    first stays: that of the smallest ``doc_id``, then the earliest in its text.  Shorter lines must
    be equal, since a few edits make another word of them.  Blank lines part paragraphs and always stay.

    A null text stays null; rows repeated in full are treated alike, so their lines
    stay or go together; an empty table gives no rows; a column named ``n_removed`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = bloom.by_content(docs)
    lines = docs.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "at")
    distinct = lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()
    repeated = distinct.where("n > 1").select("id")
    long = lines.where(F.length("line") >= min_characters).select("id", "line")
    once = bloom.with_might_contain(long, bloom.keys_of(repeated, F.col("id")), F.col("id"), "likely")
    again = once.where("likely").groupBy("id").agg(F.first("line").alias("line")).checkpoint()
    once = once.where("not likely").select("id", "line").unionByName(again)
    groups = connected_components(similar_lines(once, edits)).withColumnRenamed("node", "id").checkpoint()
    joined = distinct.join(groups, "id", "left").where("n > 1 or component is not null")
    joined = joined.select("id", "first", F.coalesce("component", "id").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("stays"))
    repeats = joined.select("id", "component").join(firsts, "component").select("id", "stays").checkpoint()
    likely = bloom.with_might_contain(lines.drop("line"), bloom.keys_of(repeats, F.col("id")), F.col("id"), "likely")
    removed = likely.where("likely").join(repeats, "id").where(
        (F.col("row") != F.col("stays.row")) | (F.col("at") != F.col("stays.at")))
    removed = removed.groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("removed")).checkpoint()
    # What stays are the runs of lines before, between and after the removed ones.
    ends = F.concat(F.array(F.lit(-1)), "removed")
    kept = bound(F.struct(F.split("text", "\n").alias("lines"), ends.alias("ends")), lambda t: F.flatten(F.transform(
        t["ends"], lambda end, k: F.slice(t["lines"], end + 2, F.coalesce(F.get(t["ends"], k + 1), F.size(t["lines"])) - end - 1))))
    return bloom.with_columns(
        bloom.join_few(docs, removed, "row"),
        text=F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        n_removed=F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long"))

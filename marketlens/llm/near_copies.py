"""Near copies of documents: MinHash signatures meet in posting lists, exact shingle sets decide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import bloom
from marketlens.llm.shingles import mix, shingle_hashes
from marketlens.llm.text_blocks import binary_array, map_texts
from marketlens.operators.components import connected_components
from marketlens.session import checkpoint_root

#: Coordinates of a signature; each combines ``MINIMA`` MinHash values, so it matches for a pair of
#: Jaccard similarity J with probability J ** MINIMA.
COORDINATES, MINIMA = 20, 3

#: Coordinates that must match before two sets are compared.  At similarity 0.85 a pair misses this
#: about twice in a million times, at 0.8 about once in eight thousand.
MATCHES = 3

#: Any pair with ``MATCHES`` matches has one within this prefix, so only these are posted.
PREFIX = COORDINATES - MATCHES + 1

#: Shingles compared in one task; longer posting lists are split into blocks.
BLOCK_SHINGLES = 500_000

#: Members of a split posting list that all its blocks are compared with.
REPRESENTATIVES = 16

_FACTORS = mix(np.arange(1, COORDINATES * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 32-bit coordinates per set; an empty set has zeros."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for c in range(COORDINATES):
            value = np.zeros(len(full), np.uint64)
            for factor in _FACTORS[c * MINIMA:(c + 1) * MINIMA]:
                spread = hashes * factor
                spread ^= spread >> np.uint64(32)
                value = mix(value * np.uint64(31) + np.minimum.reduceat(spread, first[full]))
            out[full, c] = value >> np.uint64(32)
    return out


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """16 bytes that identify each set of hashes."""
    sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64)) for h in (hashes, mix(hashes ^ np.uint64(0x5BD1E995)))]
    ids = np.stack([mix(s[first[1:]] - s[first[:-1]]) for s in sums], axis=1)
    return binary_array(ids.reshape(-1), 2 * np.arange(len(first)))


def linked_sets(shingles: list[np.ndarray], signature: np.ndarray, percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that connect all sets linked with each other, directly or through others, and no more pairs than that.

    Two sets are linked if 100 x intersection >= ``percent`` x union.  Sets of one ``group`` are known to be connected.
    """
    size = np.array([len(s) for s in shingles])
    order = np.argsort(size, kind="stable")
    size, signature = size[order], signature[order]
    flat = np.unique(np.concatenate([shingles[i] for i in order]), return_inverse=True)[1]
    start = np.cumsum(size) - size
    present = np.zeros(flat.max(initial=0) + 1, bool)
    group = np.arange(len(order)) if group is None else group[order]
    links = []
    for i in range(len(order) - 1):
        end = np.searchsorted(size * percent, 100 * size[i], side="right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        others = others[(signature[others] == signature[i]).sum(axis=1) >= MATCHES]
        if not len(others):
            continue
        own = flat[start[i]:start[i] + size[i]]
        present[own] = True
        length = size[others]
        begin = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(start[others] - begin, length)
        shared = np.add.reduceat(present[flat[at]], begin, dtype=np.int64)
        present[own] = False
        for j in others[100 * shared >= percent * (size[i] + length - shared)]:
            if group[j] != group[i]:
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _first_cells(members: DataFrame) -> DataFrame:
    """The ``cells`` in which members of posting lists are compared first: their own block, or all for representatives."""
    draw = F.pmod(F.xxhash64("post", "set_id"), F.lit(1_000_003)) / 1_000_003
    # Together they take an eighth of a block at most, however long their texts are.
    chosen = (F.col("blocks") > 1) & (draw < F.least(REPRESENTATIVES / F.col("members"), 1 / (8 * F.col("blocks"))))
    own = F.pmod(F.xxhash64("set_id", "post"), F.col("blocks")).cast("int")
    blocks = F.when(chosen, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return members.select("set_id", "first_id", F.col("set_id").alias("group"), F.transform(blocks, lambda b: F.xxhash64("post", b)).alias("cells"))


def _other_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``cells`` in which members outside the largest group of their posting list meet all others of the list."""
    members = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
    sizes = members.groupBy("post", "group").agg(F.sum("n_shingles").alias("shingles"))
    largest = sizes.groupBy("post").agg(F.max(F.struct("shingles", "group")).alias("largest"), F.sum("shingles").alias("all"))
    in_blocks = lambda shingles: F.ceil(shingles / BLOCK_SHINGLES).cast("int")
    largest = largest.where(F.col("all") > F.col("largest.shingles")).select(
        "post", F.col("largest.group").alias("main"), in_blocks(F.col("largest.shingles")).alias("main_blocks"),
        in_blocks(F.col("all") - F.col("largest.shingles")).alias("blocks"))
    members = members.drop("blocks").join(largest, "post")
    # Blocks of the others come first, those of the largest group after them; the latter don't meet each other.
    inside, draw = F.col("group") == F.col("main"), F.xxhash64("set_id", "post")
    own = F.when(inside, F.col("blocks") + F.pmod(draw, F.col("main_blocks"))).otherwise(F.pmod(draw, F.col("blocks"))).cast("int")
    last = F.when(inside, F.col("blocks") - 1).otherwise(F.col("blocks") + F.col("main_blocks") - 1)
    cells = F.transform(F.sequence(F.lit(0), last), lambda other: F.xxhash64("post", F.least(other, own), F.greatest(other, own)))
    return members.select("set_id", "first_id", "group", cells.alias("cells"))


def near_copies(docs: DataFrame, words: int = 3, percent: int = 85, by_row: bool = False) -> DataFrame:
    """Groups of near copies, one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    A document is its set of distinct ``words``-word shingles, without regard to the case of A-Z;
    one of fewer words has a single shingle.  Documents are linked if 100 x intersection >=
    ``percent`` x union; ``component_id`` is the smallest ``doc_id`` that links lead to, and only
    that document is ``kept``.

    Equal sets are one class from the start, so exact copies cost nothing further.  Every class is
    posted under its coordinates; lists with the same members are read once.  Within a list the
    coordinates that match are counted and exact sets compared, and a task returns only links that
    connect something new.

    A list too long for one task is split into blocks, each compared with a few representatives of
    the whole list, which connects a large group of near copies while reading it once.  Only members
    outside the list's largest group are then compared with every other block.

    Texts without words and null texts are linked with nothing; rows repeated in full are near
    copies of each other; a null ``doc_id`` is its own component only if nothing else is linked with
    it; an empty table gives no rows; other columns are ignored.

    With ``by_row``, ``docs`` has a string ``row`` that tells its rows apart where ``doc_id`` does
    not.  It is returned too, with ``component``, which tells groups apart in the same way and is
    null for a text without words.
    """
    checkpoint_root(docs.sparkSession)
    names = ("doc_id", "row") if by_row else ("doc_id",)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *names[1:])

    def sign(ids, data, offsets):
        hashes, first = shingle_hashes(data, offsets, words)
        values = signatures(hashes, first).astype("<u4")
        return {**(ids if by_row else {"doc_id": ids}), "n_shingles": pa.array(np.diff(first), pa.int64()), "set_id": _set_ids(hashes, first),
                "signature": binary_array(values.reshape(-1), COORDINATES * np.arange(len(first)))}

    schema = f"doc_id long, {'row string, ' if by_row else ''}n_shingles long, set_id binary, signature binary"
    signed = map_texts(docs, sign, schema, names).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    coordinate = F.transform(F.sequence(F.lit(0), F.lit(PREFIX - 1)),
                             lambda k: F.xxhash64(k, F.substring("signature", 4 * k + 1, F.lit(4))))
    posts = classes.select("set_id", "first_id", "n_shingles", F.explode(coordinate).alias("post")).checkpoint()
    lists = posts.groupBy("post").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
                                      F.bit_xor(F.xxhash64("set_id")).alias("who")).where("members > 1")
    lists = lists.groupBy("members", "who", "shingles").agg(F.min("post").alias("post")).select(
        "post", "members", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).checkpoint()

    def sets(ids, data, offsets):
        hashes, first = shingle_hashes(data, offsets, words)
        values = signatures(hashes, first).astype("<u4")
        return {"set_id": _set_ids(hashes, first), "shingles": binary_array(hashes.astype("<u8"), first),
                "signature": binary_array(values.reshape(-1), COORDINATES * np.arange(len(first)))}

    def link(table: pa.Table) -> pa.Table:
        ids, row = np.unique(np.array(table["set_id"].to_pylist(), object), return_index=True)
        shingles = [np.frombuffer(table["shingles"][int(i)].as_py(), "<u8") for i in row]
        signature = np.stack([np.frombuffer(table["signature"][int(i)].as_py(), "<u4") for i in row])
        group = np.unique(np.array(table["group"].to_pylist(), object)[row], return_inverse=True)[1]
        found = linked_sets(shingles, signature, percent, group)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.binary()),
                         "b": pa.array([ids[j] for _, j in found], pa.binary())})

    def links_within(cells: DataFrame) -> DataFrame:
        """Links between sets that share one of their ``cells`` and are not of one ``group``."""
        members = cells.select("set_id", "first_id", "group", F.explode("cells").alias("cell")).groupBy("set_id").agg(
            F.first("first_id").alias("first_id"), F.first("group").alias("group"), F.collect_set("cell").alias("cells")).checkpoint()
        wanted = bloom.keys_of(members, F.coalesce(F.col("first_id"), F.lit(-1)))
        involved = bloom.with_might_contain(docs, wanted, F.coalesce(F.col("doc_id"), F.lit(-1)), "likely").where("likely")
        compared = map_texts(involved.select("doc_id", "text"), sets, "set_id binary, shingles binary, signature binary")
        compared = compared.join(members.select("set_id", "group", "cells"), "set_id")
        return compared.select(F.explode("cells").alias("cell"), "set_id", "group", "shingles", "signature").groupBy("cell").applyInArrow(
            link, "a binary, b binary")

    links = links_within(_first_cells(posts.join(lists, "post")))
    split = lists.where("blocks > 1")
    if not split.isEmpty():
        links = links.checkpoint()
        groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
        links = links.unionByName(links_within(_other_cells(posts.join(split, "post"), groups)))
    component = connected_components(links).withColumnRenamed("node", "set_id")
    firsts = classes.select("set_id", "first_id").join(component, "set_id", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "set_id"))
    lowest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    firsts = firsts.join(lowest, "component").select("set_id", "component_id", "component").checkpoint()
    out = signed.where("n_shingles > 0").select(*names, "n_shingles", "set_id").join(firsts, "set_id").drop("set_id").unionByName(
        signed.where("n_shingles = 0").select(*names, "n_shingles", F.col("doc_id").alias("component_id")), allowMissingColumns=True)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                      *(("row", "component") if by_row else ()))

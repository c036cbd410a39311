"""Packing documents into token sequences of fixed capacity by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import byte_pairs, vocabulary_path
from marketlens.llm.text_blocks import file_content, map_texts
from marketlens.session import checkpoint_root

#: Pieces packed together in one group; groups are independent, so packing spreads over the cluster.
GROUP_PIECES = 20_000


def best_fit(demands: np.ndarray, capacities: Sequence[float], rule: str = "norm",
             weights: Sequence[float] | None = None) -> np.ndarray:
    """The bin of each item when every capacity (column) of every bin is kept.

    Items go in order of falling weighted size.  Of the open bins that have room in every dimension,
    ``norm`` takes the one whose capacity left afterwards has the smallest weighted norm, ``dot`` the
    one whose capacity left is most alike the item's demand.  Ties take the oldest bin.  An item
    larger than a capacity raises an error.
    """
    demands = np.asarray(demands, float) / np.asarray(capacities, float)
    if (demands > 1).any():
        raise ValueError("an item is larger than a bin")
    weights = np.ones(demands.shape[1]) if weights is None else np.asarray(weights, float)
    order = np.argsort(-(demands @ weights), kind="stable")
    bins = np.zeros(len(demands), np.int64)
    left = np.ones((demands.shape[1], len(demands)))
    names = np.zeros(len(demands), np.int64)
    smallest = np.minimum.accumulate(demands[order][::-1], axis=0)[::-1]
    n_open = n_bins = 0
    for step, item in enumerate(order):
        need = demands[item]
        fits = np.flatnonzero((left[:, :n_open] >= need[:, None] - 1e-12).all(axis=0))
        if len(fits):
            room = left[:, fits]
            if rule == "dot":
                value = -((weights * need) @ room)
            else:
                value = weights @ (room - need[:, None]) ** 2
            at = fits[int(np.argmin(value))]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], names[at] = 1, n_bins
            n_bins += 1
        left[:, at] -= need
        bins[item] = names[at]
        if step % 64 == 63 and step + 1 < len(order):
            # Bins too full for any item still to come are closed for good.
            live = np.flatnonzero((left[:, :n_open] >= smallest[step + 1][:, None] - 1e-12).all(axis=0))
            left[:, :len(live)], names[:len(live)] = left[:, live], names[live]
            n_open = len(live)
    return bins


def document_pieces(docs: DataFrame, length: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Documents as token pieces of at most ``length``: one row per piece with the checksum of its ids.

    A document is its byte-level BPE ids and then id 0; only a longer one is cut, all its pieces but
    the first being full.
    """
    content = file_content(docs, vocabulary or vocabulary_path())

    def cut(ids, data, offsets):
        tokens, starts = byte_pairs(content.value).encode(data, offsets)
        tokens = np.insert(tokens, starts[1:], 0).astype("<u4")
        starts = starts + np.arange(len(starts))
        total = np.diff(starts)
        count = -(-total // length)
        doc = np.repeat(np.arange(len(total)), count)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        end = total[doc] - (count[doc] - 1 - piece) * length
        begin = np.maximum(end - length, 0)
        flat = tokens.tobytes()
        crc = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip((starts[doc] + begin).tolist(), (starts[doc] + end).tolist())]
        return {"doc_id": ids.take(pa.array(doc)), "piece": pa.array(piece, pa.int32()), "start": begin,
                "length": end - begin, "ids_crc32": pa.array(crc, pa.int64())}

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), cut,
                     "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(docs: DataFrame, length: int = 2048, max_documents: int | None = None,
                     max_attention: float | None = None, rule: str = "norm",
                     vocabulary: str | None = None) -> DataFrame:
    """Which sequence every piece of every document goes to, and where in it.

    A sequence holds at most ``length`` tokens, ``max_documents`` pieces and an attention cost (sum
    of squared piece lengths) of ``max_attention``; the last two default to values that never bind,
    which gives the fewest sequences.  A piece of full length is a sequence of its own.  The others, one
    per document at most, are dealt at random into groups of about ``GROUP_PIECES`` and packed there
    by :func:`best_fit`, so no task sees more than a group; a group wastes at most a few sequences.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  A null or empty text is one piece of one token (id
    0); rows repeated in full are packed each; an empty table gives no rows; other columns are
    ignored.
    """
    capacities = [length, max_documents or length, max_attention or float(length) ** 2]
    checkpoint_root(docs.sparkSession)
    pieces = document_pieces(docs, length, vocabulary).checkpoint()
    # Where the attention cost forbids full pieces, best_fit says so.
    full = (F.col("length") == length) & F.lit(capacities[2] >= float(length) ** 2)
    alone = pieces.where(full).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(~full)
    groups = max(1, -(-rest.count() // GROUP_PIECES))

    def pack(rows: pa.Table) -> pa.Table:
        size = rows["length"].to_numpy()
        bins = best_fit(np.stack([size, np.ones(len(size)), size.astype(float) ** 2], axis=1), capacities, rule,
                        weights=[1.0, 1e-6, 1e-6])
        rows = rows.append_column("sequence_id", pa.array(bins + rows["group"][0].as_py() * 2**32)).drop_columns("group")
        rows = rows.sort_by([(name, "ascending") for name in ("sequence_id", "doc_id", "piece", "ids_crc32")])
        size, sequence = rows["length"].to_numpy(), rows["sequence_id"].to_numpy()
        before = np.cumsum(size) - size
        first = np.searchsorted(sequence, sequence)
        return rows.append_column("offset", pa.array(before - before[first]))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    packed = rest.withColumn("group", group).groupBy("group").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return packed.unionByName(alone)

"""Running a numpy function over the texts of a documents table, block by block, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import text_blocks

#: Bytes of text a task works on at a time; a longer text is worked on alone.
BLOCK_BYTES = 1_000_000


def map_texts(docs: DataFrame, compute: Callable[[pa.Array, np.ndarray, np.ndarray], dict], schema: str,
              carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Apply ``compute`` to blocks of whole texts and return its columns as a DataFrame of ``schema``.

    ``compute(ids, data, offsets)`` gets the block's ``carry`` columns (one array, or a dict of them
    if there are several), all its texts as UTF-8 bytes and where each begins; a null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
                part = batch.slice(first, end - first)
                kept = {c: part.column(part.schema.get_field_index(c)) for c in carry}
                yield pa.RecordBatch.from_pydict(compute(kept if len(carry) > 1 else kept[carry[0]], data, offsets))

    return docs.select(*carry, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose texts ``keep(data, offsets)`` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
                yield batch.slice(first, end - first).filter(pa.array(np.asarray(keep(data, offsets), bool)))

    return docs.mapInArrow(run, docs.schema)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ``values`` (``offsets`` in items) as one Arrow array of byte strings, without copying."""
    width = values.dtype.itemsize
    buffers = [None, pa.py_buffer((offsets * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def file_content(docs: DataFrame, path: str):
    """A small local file of the submitting machine, readable in every task as ``.value``."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())

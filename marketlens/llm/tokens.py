"""Token ids of documents as DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.pieces import model_path, piece_model
from marketlens.llm.text_blocks import binary_array, file_content, map_texts


def piece_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every text and the text they decode to.

    Returns ``doc_id``, ``ids`` (begin and end ids included, each a little-endian unsigned 32-bit
    integer, in one byte string) and ``decoded``.  ``model`` is the path of a BPE model with byte
    fallback, by default the one in TOKENIZER_DIR.  A null or empty text has only the begin and end
    ids; rows repeated in full are encoded each; an empty table gives no rows; other columns are
    ignored.
    """
    content = file_content(docs, model or model_path())

    def encode(ids, data, offsets):
        encoder = piece_model(content.value)
        tokens, starts = encoder.encode(data, offsets)
        return {"doc_id": ids, "ids": binary_array(tokens.astype("<u4"), starts),
                "decoded": pa.array(encoder.decode(tokens, starts), pa.binary()).cast(pa.string())}

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), encode,
                     "doc_id long, ids binary, decoded string")

"""Ready-to-run corpus queries: each takes a SparkSession and the folder of input tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import disclosure, secrets
from marketlens.llm.exact_copies import exact_copies
from marketlens.llm.labelled import held_out
from marketlens.llm.manifest import dataset_manifest, folded, path_digest, row_digest
from marketlens.llm.mixing import mixed
from marketlens.llm.near_copies import near_copies
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.packing import packed_documents
from marketlens.llm.quality import fit_quality, quality_scores
from marketlens.llm.repeated_lines import without_repeated_lines
from marketlens.llm.skew import join_groups
from marketlens.llm.spans import count_of, joined
from marketlens.llm.tokens import piece_tokens
from marketlens.llm.toxicity import fit_toxicity, toxicity_scores
from marketlens.llm.vector_codes import vector_codes
from marketlens.tables import read_table


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document whose text others repeat."""
    return exact_copies(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    tokens = piece_tokens(read_table(spark, folder, "documents"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    return _predictions(quality_scores(docs, fit_quality(docs, read_table(spark, folder, "labels"))), 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with a lexicon extended from the labelled ones outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    return _predictions(toxicity_scores(docs, fit_toxicity(docs, read_table(spark, folder, "labels"))), 0.7)


def _span_columns(found: DataFrame, kinds: tuple, *more: str) -> DataFrame:
    base = joined(F.col("base"))
    return found.select("doc_id", *[count_of(F.col("base"), k.name).alias(f"n_{k.name}") for k in kinds],
                        F.sha2(base, 256).alias("base_sha256"), joined(F.concat("base", "added")).alias("spans"), *more)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    return _span_columns(disclosure.find_personal_data(read_table(spark, folder, "documents")), disclosure.KINDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how many of them look ``live``: few sources hold the same value."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    return _span_columns(found, secrets.KINDS, "live")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has already."""
    cleaned = without_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_removed")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


#: What a manifest covers of every document, in this order.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document, and whether a fifth of them is noticed once its texts are lower-cased."""
    docs = read_table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = row_digest(*[F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in MANIFEST_COLUMNS])
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lowered)
    manifest = dataset_manifest(docs, "doc_id", "source", MANIFEST_COLUMNS, changed=changed)
    result = manifest.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                             folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with weighted sources."""
    return mixed(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors, with the error of each, that of all vectors of its label, and the codebooks' digest."""
    coded, books = vector_codes(read_table(spark, folder, "embeddings"), carry=("label",))
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = coded.select("vec_id", "codes", "error", label.alias("label")).checkpoint()
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members")).checkpoint()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, labels, "label", "members").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

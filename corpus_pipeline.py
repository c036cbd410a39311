"""From raw documents to packed training sequences.

Toxic documents go, lines that other documents have already are cut, one document of each group of
near copies stays, personal data is masked, and the rest is packed into token sequences.  Each stage
reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bloom, disclosure
from marketlens.llm.near_copies import near_copies
from marketlens.llm.packing import packed_documents
from marketlens.llm.repeated_lines import without_repeated_lines
from marketlens.llm.toxicity import fit_toxicity, without_toxic
from marketlens.session import scratch_path
from marketlens.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Documents with another text and, where there is such a column, its length."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; the lexicon is fitted to the folder's labels."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines; one that consisted of nothing else goes."""
    cleaned = without_repeated_lines(docs)
    something = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return _with_text(cleaned.where(something).select(*docs.columns), F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group that shares at least 80% of its five-word shingles, also where ids repeat or are missing."""
    rows = bloom.by_content(docs)
    groups = near_copies(rows, words=5, percent=80, by_row=True).where("component is not null").checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    firsts = groups.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    several = groups.join(firsts, "component").select("row", (F.col("row") == F.col("first.row")).alias("stays")).distinct()
    marked = bloom.join_few(rows, several.checkpoint(), "row")
    # Rows of one id and text share their key, so of those that stay one is picked.
    one = marked.where("stays").groupBy("row").agg(F.min_by("document", F.xxhash64("document")).alias("document"))
    return bloom.with_columns(marked.where("stays is null")).unionByName(bloom.with_columns(one))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data generalised to its kind and terms that reveal it removed."""
    found = disclosure.find_personal_data(docs)
    return _with_text(found, disclosure.sanitised(F.col("text"), F.col("base"), F.col("added"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


#: Why documents or parts of them go, by stage.
REASONS = {
    "toxicity": "toxic text",
    "line_dedup": "lines that other documents have already",
    "near_dedup": "near copy of another document",
    "personal_data": "personal data",
}


def written_stages(spark: SparkSession, folder: str, stages: list) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and result over the folder's documents, written to the shared scratch folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """What the last stage makes of the folder's documents."""
    for _, docs in written_stages(spark, folder, STAGES):
        pass
    return docs


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every filtering stage took from every source, and why: ``source``, ``stage``, ``reason``, and before the
    stage and taken by it ``documents`` and ``characters``.

    Masks of personal data can be longer than what they hide, which makes ``characters_removed`` negative.
    Documents without a source are reported as one source, NULL.  A source that is used up stays in the report.
    """
    counted = lambda docs, step: docs.groupBy("source").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).withColumn("step", F.lit(step))
    results = list(written_stages(spark, folder, STAGES[:-1]))
    counts = counted(read_table(spark, folder, "documents"), 0)
    for step, (_, docs) in enumerate(results, 1):
        counts = counts.unionByName(counted(docs, step))
    per_source = counts.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("step", F.struct("documents", "characters")))).alias("at"))
    left = lambda step, what: F.coalesce(F.col("at")[step][what], F.lit(0).cast("long"))
    rows = F.array(*[F.struct(
        F.lit(name).alias("stage"), F.lit(REASONS[name]).alias("reason"),
        left(i, "documents").alias("documents"), (left(i, "documents") - left(i + 1, "documents")).alias("documents_removed"),
        left(i, "characters").alias("characters"), (left(i, "characters") - left(i + 1, "characters")).alias("characters_removed"),
    ) for i, (name, _) in enumerate(results)])
    return per_source.select("source", F.inline(rows))

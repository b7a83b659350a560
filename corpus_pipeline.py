"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, folder)``: the documents that the stage before kept, and the folder
of stored tables with the labels to learn from. Each result is written as Parquet to the shared
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.llm import bpe, exact_dedup, near_dedup, packing, personal_data, quality
from fleetlake.session import scratch_dir
from fleetlake.sources.tables import read_table

SEQUENCE_TOKENS = 2_048


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.withColumn("_score", quality.scorer(model)("text")).where("_score >= 0.5").drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, by runs of five words."""
    return near_dedup.deduplicate(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the kind of each span of personal data in its place."""
    clean = personal_data.redactor(personal_data.train(docs))
    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in training sequences."""
    return packing.pack(docs, bpe.vocabulary_path(), limit=SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` of a folder."""
    docs, written = read_table(spark, folder, "documents"), scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs

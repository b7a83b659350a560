"""Corpus jobs over a folder of stored tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.llm import (bpe, centroids, exact_dedup, fingerprints, language_model, main_text, merkle, near_dedup,
                           nearest, packing, personal_data, quality, toxicity)
from fleetlake.llm.labelled import held_out
from fleetlake.llm.text import ascii_lower, crc32_of
from fleetlake.sources.tables import read_table


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    recode = bpe.round_trip(bpe.vocabulary_path())
    docs = read_table(spark, folder, "documents").select("doc_id", recode("text").alias("text"))
    return docs.select("doc_id", bpe.token_count(F.col("text.ids")).alias("n_tokens"),
                       F.sha2("text.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text.decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), bpe.vocabulary_path(), limit=2048, end_id=0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; a fifth of the ids is kept out of training."""
    docs = read_table(spark, folder, "documents")
    grammar = toxicity.train(docs, read_table(spark, folder, "labels"), folds=5, fold=0)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         toxicity.scorer(grammar)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good; a third of the ids is kept out of training."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"), folds=3, fold=1)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                         quality.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each fixed format, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.finder(personal_data.train(docs))("text").alias("spans"))
    kinds = F.col("spans.fixed.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans.fixed")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans.found")).alias("spans"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one of its exact copies that stays."""
    return exact_dedup.duplicates(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to an edited text's and to the next document's."""
    found = fingerprints.fingerprints(read_table(spark, folder, "documents"))
    own, changed = F.col("fingerprint"), F.col("edited_fingerprint")
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        fingerprints.as_text(own).alias("fingerprint"),
                        fingerprints.as_text(changed).alias("edited_fingerprint"),
                        fingerprints.likeness(own, changed).alias("near_edited"),
                        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to, by runs of two words."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    extract = main_text.extractor(main_text.train(pages))
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under the language model and under word frequencies."""
    docs = read_table(spark, folder, "documents")
    return language_model.scores(docs, held_out(F.col("doc_id"), 10, 0))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after five rounds with 40 centroids, and how tight the clusters are."""
    found = centroids.clusters(read_table(spark, folder, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components.cast("binary"), 256).alias("centroid_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the greatest inner product with it."""
    return nearest.top_products(read_table(spark, folder, "embeddings"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of every document, checked against texts a third of which have lost their capitals."""
    text = F.col("text")
    found = F.when(crc32_of(F.col("doc_id")) % 3 == 0, ascii_lower(text)).otherwise(text)
    return merkle.manifest(read_table(spark, folder, "documents"), found)

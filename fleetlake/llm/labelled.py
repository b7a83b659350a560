"""Labelled rows to fit a classifier on: a bounded sample, the same on every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.text import crc32_of, whole


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.pmod(crc32_of(doc_id), F.lit(folds)) == fold


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                  per_label: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_label`` documents of label 0 and as many of label 1.

    Documents of the held-out fold, and ids without a label or with both, are left out. The choice is
    by a hash of the id. The sample is small by construction, so it is broadcast to the texts.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .where(~held_out(F.col("doc_id"), folds, fold))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .where("label = _most").select("doc_id", "label"))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == value)
                                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)])
    return docs.select("doc_id", whole(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")

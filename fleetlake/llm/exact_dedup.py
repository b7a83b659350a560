"""Exact duplicates by sorting content.

Texts are range-partitioned by splitters that Spark samples, and sorted within each range, so equal
texts lie next to each other and neighbours are compared in full. The range key starts with the
text's first bytes, then a hash of the whole text, so that no sampled key is long. A large group of
copies spreads over several ranges by a salt; each of its runs leaves one small row, and the runs of
a text meet by its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.llm.text import ascii_lower, whole

KEY_CHARACTERS = 32  # of a text, that order the ranges
SALTS = 64  # runs that the copies of one text are dealt to


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text: null is empty, A to Z are lower-cased."""
    return F.sha2(ascii_lower(whole(text)).cast("binary"), 256)


def groups(docs: DataFrame) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256, keep_id`` (its largest doc_id), ``group_size``."""
    rows = docs.select("doc_id", ascii_lower(whole(F.col("text"))).alias("_text"))
    rows = rows.select("*", F.left("_text", F.lit(KEY_CHARACTERS)).alias("_start"), F.xxhash64("_text").alias("_hash"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("_salt"))
    place = ["_start", "_hash", "_salt"]
    # The window needs the rows of a run together, which the ranges already grant: no second shuffle.
    run = Window.partitionBy(*place, "_text").orderBy(F.col("doc_id").asc_nulls_first())
    runs = (rows.repartitionByRange(*place)
            .select("doc_id", "_text", F.row_number().over(run).alias("_size"),
                    F.lead(F.lit(True)).over(run).alias("_followed"))
            .where("_followed IS NULL"))
    return (runs.groupBy(F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
            .agg(F.max("doc_id").alias("keep_id"), F.sum("_size").alias("group_size")))


def duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; a null id is the smallest. A row that
    repeats the kept id counts as kept too. A null text is empty. Other columns are ignored.
    """
    own = docs.select("doc_id", digest(F.col("text")).alias("text_sha256"))
    return own.join(groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct normalised text, with all their columns."""
    as_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = F.concat_ws(":", digest(F.col("text")), as_text).alias("_key")
    stay = groups(docs).select(F.concat_ws(":", "text_sha256", F.coalesce(F.col("keep_id").cast("string"), F.lit("")))
                               .alias("_key"))
    return docs.select("*", key).join(stay, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")

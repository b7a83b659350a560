"""Near duplicates by min-max hashing, with every link confirmed on the full sets.

A text is its set of word shingles. Under each permutation both the least and the greatest hash are
kept, which gives two values for one pass of hashing. Bands of such values are the keys under which
alike texts meet. Equal sets are one node of the graph from the start.

Texts under a key are not compared pair by pair. Each is compared with one text of the key, and
where that leaves a key with several components, the smaller ones are compared with the whole largest
one and with one another, in blocks. So a large group of copies costs as many comparisons as it has members, and
no link between texts that share a key is lost. A pair at the least similarity shares one of the 36
keys in all but about 2 of 100,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.components import components
from fleetlake.llm.text import whole
from fleetlake.llm.workers import ship_package
from fleetlake.session import checkpoint_root

BANDS = 36
BAND_PERMUTATIONS = 3  # each gives two values to the band's key
FIRST_PARTNERS = 4  # different texts that the members of one group are first compared with
BLOCK_SETS = 2_048  # members of a group compared in one block
TASK_SETS = 2_000  # sets that one call of the comparison holds, about
CACHED_WORDS = 1 << 16  # per worker process; a larger table is no faster, as it outgrows the processor's cache
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, BANDS * BAND_PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, ascending. A shorter text is one shingle; no words give none.

    A to Z are lower-cased; words are parted by ASCII white space.
    """
    found = (text or "").encode().lower().split()  # on bytes, both look at ASCII only
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    run = hashes[:len(hashes) - size + 1]
    for k in range(1, size):
        run = _mixed(run) + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(_mixed(run))


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band, made of the least and the greatest hash under each of its permutations."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for k, multipliers in enumerate(_multipliers().reshape(BAND_PERMUTATIONS, BANDS)):
        values = found * multipliers[:, None]
        values ^= values >> np.uint64(32)
        keys = _mixed(_mixed(keys ^ values.min(axis=1)) ^ values.max(axis=1))
    return keys


def signature(words: int) -> Column:
    """A column function from text to its shingle count, an id of its shingle set, and its band keys."""
    ship_package()

    @F.pandas_udf("struct<n_shingles:bigint,set_id:bigint,keys:array<bigint>>")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingles(text, words)
                own = np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))
                rows.append((len(found), own, band_keys(found).view(np.int64) if len(found) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])

    return signed


def set_bytes(words: int) -> Column:
    """A column function from text to its whole shingle set, as 32-bit hashes.

    Half the size of the hashes that signatures use. Of a thousand shingles two share a hash in one text
    of ten thousand, which changes a similarity by a thousandth.
    """
    ship_package()

    @F.pandas_udf("binary")
    def listed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: np.unique(shingles(text, words) >> np.uint64(32)).astype(np.uint32).tobytes())

    return listed


def alike(asked: np.ndarray, member: np.ndarray, percent: int) -> bool:
    """Whether two sets have at least ``percent`` of their union in common."""
    if percent * max(len(asked), len(member)) > 100 * min(len(asked), len(member)):
        return False
    common = len(asked) + len(member) - len(np.union1d(asked, member))
    return 100 * common >= percent * (len(asked) + len(member) - common)


def confirmed(asked: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the links between sets asked about and members of the same group, on their full sets.

    Both tables have ``group, set_id``. A large group's members are dealt to blocks; the few sets asked
    about go to each block.
    """
    sizes = members.groupBy("group").agg((1 + F.floor(F.count("*") / BLOCK_SETS)).alias("blocks"))
    tasks = 1 + members.count() // TASK_SETS
    members = members.join(sizes, "group").select(
        "group", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"), "set_id", F.lit(False).alias("asked"))
    asked = asked.join(sizes, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "set_id",
        F.lit(True).alias("asked"))
    rows = members.union(asked).join(sets, "set_id").withColumn(
        "task", F.pmod(F.xxhash64("group", "block"), F.lit(tasks)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, links = [np.frombuffer(b, dtype=np.uint32) for b in rows["shingles"]], []
        ids, question = rows["set_id"].to_numpy(), rows["asked"].to_numpy()
        for at in rows.groupby(["group", "block"]).indices.values():
            for q in at[question[at]]:
                links += [(ids[q], ids[m]) for m in at[~question[at]] if ids[m] != ids[q]
                          and alike(own[q], own[m], percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Texts are linked when ``percent`` of their shingles or more are common. ``component_id`` is the
    smallest id that links lead to, and the row with that id stays. Texts without words are linked with
    nothing. Other columns are ignored; an empty table gives no rows.
    """
    return _grouped(docs, words, percent).drop("row")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates`, and ``row``, a hash of each row's id and text."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", whole(F.col("text")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    signed = texts.select("doc_id", "row", signature(words)("text").alias("s")).select("doc_id", "row", "s.*").checkpoint()
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.min("row").alias("row"), F.first("keys").alias("keys"))
    keyed = nodes.select("set_id", "row", F.posexplode("keys").alias("band", "key"))
    first = F.xxhash64("set_id", F.col("band") % FIRST_PARTNERS)
    meeting = keyed.groupBy("key").agg(F.min(F.struct(first.alias("order"), "set_id"))["set_id"].alias("partner"),
                                       F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(meeting, "key").select("key", "set_id", "row", "partner").checkpoint()
    wanted = shared.select("set_id", "row").distinct()
    sets = texts.join(wanted, "row").dropDuplicates(["set_id"]).select(
        "set_id", set_bytes(words)("text").alias("shingles")).checkpoint()

    pairs = shared.where("set_id <> partner").select(F.col("partner").alias("group"), "set_id").distinct()
    partners = pairs.select("group").distinct().select("group", F.col("group").alias("set_id"))
    links = confirmed(partners, pairs, sets, percent).checkpoint()
    found = components(links)

    # Keys that still hold several components: all but the largest are compared with it and with one another.
    member = wanted.select("set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component")).checkpoint()
    sized = member.groupBy("component").agg(F.count("*").alias("size"))
    present = shared.select("key", "set_id").join(member, "set_id").select("key", "component").distinct().join(
        sized, "component").select("key", F.struct("size", "component").alias("c")).checkpoint()
    largest = present.groupBy("key").agg(F.max("c").alias("most"), F.count("*").alias("n")).where("n > 1")
    apart = present.join(largest, "key").where("c <> most").select("c.component", F.col("most.component").alias("group")).distinct()
    asked = apart.join(member, "component").select("group", "set_id").distinct().checkpoint()
    larger = asked.select("group").distinct().join(member.withColumnRenamed("component", "group"), "group")
    links = links.union(confirmed(asked, larger.select("group", "set_id").union(asked), sets, percent))

    found = components(links)
    least = found.join(nodes.select(F.col("set_id").alias("node"), "least_id"), "node")
    least = least.select("component", "least_id").groupBy("component").agg(F.min("least_id").alias("linked_id"))
    linked = found.join(least, "component").select(F.col("node").alias("set_id"), "linked_id")
    own = nodes.select("set_id", "least_id").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("linked_id", "least_id").alias("component_id"))
    result = signed.join(own, "set_id", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row")


def deduplicate(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of near copies, with all their columns.

    Of rows that repeat an id and its text, one stays.
    """
    row = F.xxhash64("doc_id", whole(F.col("text"))).alias("_row")
    stay = _grouped(docs, words, percent).where("kept").select(F.col("row").alias("_row"))
    return docs.select("*", row).join(stay, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")

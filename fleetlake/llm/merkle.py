"""A tree of digests over documents: one root for the whole table, and a proof for every row.

Each document is a leaf. Per language, leaves in order of ``doc_id`` are joined by runs of eight into
one digest, these again by runs of eight, up to a single one; the digests of the languages are joined
alike into the root. A document's proof is what its runs hold beside it, from the leaf up to the root.

No group is larger than a superblock of 4,096 neighbouring digests. Superblocks are reduced each by
itself, their own digests form a tree of the same kind, and what a superblock needs from outside comes
back to it: leaves and outer digests are grouped together by superblock, where the proofs are put
together and folded.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.workers import ship_package
from fleetlake.operators.ranking import global_row_number
from fleetlake.session import checkpoint_root

RUN = 8  # digests joined into one
SALTS = 64  # parts that a tree's rows are dealt to when they look up its size
LEVELS = 4  # that a superblock reduces: it holds 4,096 digests
FIELDS = "doc_id", "source", "lang", "n_chars", "text"
STEPS = "array<struct<before:string,after:string>>"


def joined(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(**changed: Column) -> Column:
    """The digest of a document's fields, each written as ``-`` if null, else as its length in bytes, ``:`` and the value."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def reductions(size: int, most: int) -> int:
    """How often a tree of ``size`` leaves is reduced until one digest is left, but no more than ``most`` times."""
    count = 0
    while size > 1 and count < most:
        size, count = -(-size // RUN), count + 1
    return count


def reduced(digests: list[str], times: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest that neighbours reduce to, and for each reduction what lies before and after every digest in its run."""
    beside = []
    for _ in range(times):
        runs = [digests[at:at + RUN] for at in range(0, len(digests), RUN)]
        beside.append([("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))])
        digests = [joined("".join(run)) for run in runs]
    return digests[0], beside


def steps_of(beside: list[list[tuple[str, str]]], position: int) -> list[tuple[str, str]]:
    """The way up from one digest: what lies before and after it, reduction by reduction."""
    return [level[position // RUN ** k] for k, level in enumerate(beside)]


def folded(digest: str, steps: list[tuple[str, str]]) -> str:
    """The digest at the end of a way up."""
    for before, after in steps:
        digest = joined(before + digest + after)
    return digest


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / RUN ** levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, size, position, digest``: the tree whose leaves are the superblocks of ``nodes``."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size = int(rows["size"].iloc[0])
        digest, _ = reduced(rows["digest"].tolist(), reductions(size, levels))
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "size": -(-size // RUN ** levels), "position": rows["block"].iloc[:1],
                             "digest": digest})

    return _in_blocks(nodes, levels).select("tree", "size", "position", "digest", "block").groupBy("tree", "block").applyInPandas(
        top, "tree string, size bigint, position bigint, digest string")


def _ways_up(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, position, steps, top`` of every node: its way up to the top of its tree.

    While a tree has more than one superblock, the superblocks' own ways up come first.
    """
    nodes = nodes.checkpoint()
    if (nodes.agg(F.max("size")).first()[0] or 0) > RUN ** levels:
        above = _ways_up(_tops(nodes, levels), levels).withColumnRenamed("position", "block")
    else:
        above = nodes.where("position = 0").select("tree", F.lit(0).cast("long").alias("block"),
                                                   F.array().cast(STEPS).alias("steps"), F.lit("").alias("top"))

    above = above.toDF(*above.columns)  # columns of its own, to tell it from ``nodes``

    def climb(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        digest, beside = reduced(rows["digest"].tolist(), reductions(int(rows["size"].iloc[0]), levels))
        rest = _pairs(above["steps"].iloc[0])
        return pd.DataFrame({
            "tree": rows["tree"].to_numpy(), "position": rows["position"].to_numpy(),
            "steps": [[{"before": b, "after": a} for b, a in steps_of(beside, k) + rest] for k in range(len(rows))],
            "top": above["top"].iloc[0] or digest})

    keys = "tree", "block"
    return _in_blocks(nodes, levels).groupBy(*keys).cogroup(above.groupBy(*keys)).applyInPandas(
        climb, f"tree string, position bigint, steps {STEPS}, top string")


def _pairs(steps: list) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in steps]


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with the ``size`` of their ``tree`` and their ``position`` in it, from 0."""
    rows = global_row_number(rows, [F.col("tree"), *order], "position")
    trees = rows.groupBy("tree").agg(F.count("*").alias("size"), F.min("position").alias("first"))
    # Salted, as most rows may belong to one tree.
    trees = trees.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    rows = rows.withColumn("salt", F.pmod("position", F.lit(SALTS))).join(trees, ["tree", "salt"])
    return rows.withColumn("position", F.col("position") - F.col("first")).drop("first", "salt")


def manifest(docs: DataFrame, found: Column, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``found`` is the text as it is now: each row's proof is folded from a leaf with that text, and
    ``verified`` tells whether this still gives the root. A null field and an empty one differ.
    Documents without a language form the first tree. Rows that repeat an id follow one another in the
    order of their digests. Other columns are ignored. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    ship_package()
    tree = F.coalesce(F.concat(F.lit("1"), F.col("lang")), F.lit("0"))  # a missing language comes first
    changed = F.when(~found.eqNullSafe(F.col("text")), leaf(text=found))
    leaves = _numbered(docs.select(tree.alias("tree"), "doc_id", leaf().alias("digest"), changed.alias("changed")),
                       F.col("doc_id").asc_nulls_first(), F.col("digest"))

    inner = _ways_up(_tops(leaves, levels), levels).checkpoint()
    subroots = inner.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("language"),
                                                  F.col("top").alias("digest"))
    subroots = _numbered(subroots, F.col("language")).checkpoint()
    upper = _ways_up(subroots.drop("language"), levels).select("position", F.col("steps").alias("rest"), F.col("top").alias("root"))
    upper = subroots.select("position", F.col("language").alias("tree")).join(upper, "position").drop("position")
    outer = inner.join(upper, "tree").select("tree", F.col("position").alias("block"), F.concat("steps", "rest").alias("steps"),
                                             F.col("top").alias("subroot"), "root")

    def prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        _, beside = reduced(rows["digest"].tolist(), reductions(int(rows["size"].iloc[0]), levels))
        rest, root = _pairs(outer["steps"].iloc[0]), outer["root"].iloc[0]
        ways = [steps_of(beside, k) + rest for k in range(len(rows))]
        ends = [folded(changed or digest, way) for changed, digest, way in zip(rows["changed"], rows["digest"], ways)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy(), "leaf": rows["digest"].to_numpy(), "subroot": outer["subroot"].iloc[0],
            "root": root, "proof_sha256": [joined("".join(b + a for b, a in way)) for way in ways],
            "folded_root": ends, "verified": [end == root for end in ends]})

    keys = "tree", "block"
    return _in_blocks(leaves, levels).groupBy(*keys).cogroup(outer.groupBy(*keys)).applyInPandas(
        prove, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")

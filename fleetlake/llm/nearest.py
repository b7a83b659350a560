"""Exact search for the greatest inner products, by branch and bound in ball trees.

Rows are dealt to shards of bounded size, queries to blocks of bounded size, and every block meets every
shard in a task of its own. A shard is a tree of balls. No vector in a ball of centre c and radius r has
a greater inner product with a query q than q.c + |q|r, so a ball below a query's current k-th score is
skipped, and the more promising half of a ball comes first. A query first searches the one shard it is
dealt to; the k-th score found there is where its search of all other shards starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.llm.vectors import LARGEST, usable, whole_numbers
from fleetlake.llm.workers import ship_package
from fleetlake.session import checkpoint_root

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 8_192, 8_192, 256  # about: rows and queries of a task, rows of a leaf
NOTHING = np.iinfo(np.int64).min  # the score of a place not yet taken


@dataclass
class Ball:
    """Rows of a shard within ``radius`` of ``center``; a leaf has no halves."""
    rows: np.ndarray
    center: np.ndarray
    radius: float
    halves: tuple[Ball, ...] = ()


def ball_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Ball:
    """Splits ``rows`` at the median of their widest component until few are left, or all are equal."""
    own = vectors[rows]
    center = own.mean(axis=0)
    ball = Ball(rows, center, float(np.sqrt(((own - center) ** 2).sum(axis=1).max())))
    if len(rows) > leaf_rows and own.shape[1]:
        widest = np.ptp(own, axis=0).argmax()
        order = np.argsort(own[:, widest], kind="stable")
        if own[order[0], widest] < own[order[-1], widest]:
            middle = len(rows) // 2
            ball.halves = tuple(ball_tree(vectors, rows[part], leaf_rows) for part in (order[:middle], order[middle:]))
    return ball


class Search:
    """The best ``k`` of one shard for each of a block of queries; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        self.least = least.copy()  # a query's current k-th score: lower ones are of no use
        self.scores = np.full((len(queries), k), NOTHING)
        self.ids = np.zeros((len(queries), k), dtype=np.int64)

    def run(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        # Floating point multiplies faster, and as exactly while all sums stay below 2^53.
        top = max(np.abs(vectors).max(initial=0), np.abs(self.queries).max(initial=0))
        kind = np.float64 if float(top) ** 2 * max(vectors.shape[1], 1) < 2 ** 53 else np.int64
        self.vectors, self.vector_ids, self.asked = vectors.astype(kind), ids, self.queries.astype(kind)
        tree = ball_tree(vectors.astype(np.float64), np.arange(len(ids)), leaf_rows)
        self._visit(tree, np.arange(len(self.queries)))

    def _bounds(self, ball: Ball, asking: np.ndarray) -> np.ndarray:
        reach = self.lengths[asking] * ball.radius
        slack = 1 + 1e-9 * self.lengths[asking] * (np.linalg.norm(ball.center) + ball.radius)
        return self.queries[asking] @ ball.center + reach + slack

    def _visit(self, ball: Ball, asking: np.ndarray) -> None:
        asking = asking[self._bounds(ball, asking) >= self.least[asking]]
        if not len(asking):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda half: -self._bounds(half, asking).sum()):
                self._visit(half, asking)
            return
        scores = (self.asked[asking] @ self.vectors[ball.rows].T).astype(np.int64)
        hit = (scores >= self.least[asking][:, None]) & (self.query_ids[asking][:, None] != self.vector_ids[ball.rows])
        row, column = np.nonzero(hit)
        self._take(asking[row], scores[row, column], self.vector_ids[ball.rows[column]])

    def _take(self, query: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Merges new rows into the best of their queries."""
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, self.k), query])
        score = np.concatenate([self.scores[changed].ravel(), score])
        found = np.concatenate([self.ids[changed].ravel(), found])
        order = np.lexsort((found, ~score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.scores[query[best], place[best]] = score[best]
        self.ids[query[best], place[best]] = found[best]
        self.least[changed] = np.maximum(self.least[changed], self.scores[changed, -1])


def _matrix(column: pd.Series) -> np.ndarray:
    return whole_numbers(pa.array(column, type=pa.list_(pa.float64())))


def _searched(queries: DataFrame, rows: DataFrame, k: int, leaf_rows: int) -> DataFrame:
    """``query_id, vec_id, score``: the best of each shard for the queries sent to it.

    Both tables have ``shard, block, vec_id, embedding``; ``queries`` also has ``least``, the lowest
    score of use.
    """
    def search(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(members):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asked = asked.sort_values("vec_id")
        found = Search(_matrix(asked["embedding"]), asked["vec_id"].to_numpy(), asked["least"].to_numpy(), k)
        vectors, ids = _matrix(members["embedding"]), members["vec_id"].to_numpy()
        once = np.unique(np.column_stack([ids, vectors]), axis=0)  # a repeated row counts once
        found.run(once[:, 1:], once[:, 0], leaf_rows)
        row, place = np.nonzero(found.scores > NOTHING)
        return pd.DataFrame({"query_id": found.query_ids[row], "vec_id": found.ids[row, place],
                             "score": found.scores[row, place]})

    keys = "shard", "block"
    queries = queries.toDF(*queries.columns)  # both come from one table: columns of their own tell them apart
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, shard_rows: int = SHARD_ROWS,
                 block_queries: int = BLOCK_QUERIES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows with the greatest inner products with each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows whose id is divisible by
    ``every``; all rows but the query's own are searched, and equal scores go to the smaller id. A query
    with fewer than ``k`` others gets them all.

    Rows without an id or a vector, or with a component that is null or not finite, take no part. A
    query is compared with vectors of its own length. A row that repeats another's id and vector counts
    once, and of several vectors under a query's id the least one asks. An empty table gives no rows;
    other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    ship_package()
    kept = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    sized = kept.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).select(
        "size", F.ceil(F.col("n") / shard_rows).alias("shards"),
        F.ceil(F.col("n") / every / block_queries).alias("blocks"))
    kept = kept.withColumn("size", F.size("embedding")).join(sized, "size")  # one row for each vector length
    shard = lambda number: F.struct("size", number.alias("number")).alias("shard")
    rows = kept.select(shard(F.pmod(F.xxhash64("vec_id"), "shards")), "blocks", "vec_id", "embedding")
    asked = kept.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(
        F.min(F.struct("size", "embedding", "shards", "blocks")).alias("q")).select(
        "vec_id", "q.*", F.pmod(F.xxhash64("vec_id", F.lit(1)), "q.shards").alias("home"),
        F.pmod(F.xxhash64("vec_id", F.lit(2)), "q.blocks").alias("block"))
    anything = F.lit(NOTHING + 1).alias("least")

    first = _searched(asked.select(shard(F.col("home")), F.lit(0).alias("block"), "vec_id", "embedding", anything),
                      rows.withColumn("block", F.lit(0)), k, leaf_rows)
    first = _best(first, k).drop("rank").checkpoint()
    known = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(
        F.col("n") == k).select(F.col("query_id").alias("vec_id"), "least")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda number: number != F.col("home"))
    rest = asked.join(known, "vec_id", "left").withColumn("number", F.explode(others)).select(
        shard(F.col("number")), "block", "vec_id", "embedding", F.coalesce("least", anything).alias("least"))
    dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return _best(first.union(_searched(rest, dealt, k, leaf_rows)), k).select("query_id", "rank", "vec_id", "score")

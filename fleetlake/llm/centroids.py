"""K-means over whole-number vectors, each vector's nearest centroid found by a tournament of bisectors.

Of two centroids the nearer one is told by the side of their bisector on which a vector lies. That is
the sign of one inner product with a normal, less a threshold, both worked out beforehand for every
pair. A vector meets one centroid after another and keeps the winner: k - 1 tests for k centroids.
On a bisector the smaller number wins. All of it is exact, so results depend neither on how rows are
dealt to tasks nor on tasks that run twice.

A round reads the vectors once and returns one sum for each centroid and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.vectors import usable, whole_numbers
from fleetlake.llm.workers import ship_package
from fleetlake.session import checkpoint_root


class Tournament:
    """The bisectors of all pairs of ``centroids``, a matrix of whole numbers with a row for each."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])  # [i, j] points from i to j
        self.thresholds = squares[None, :] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each vector."""
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to the centroids with the given ``numbers``."""
        return ((vectors - self.centroids[numbers]) ** 2).sum(axis=1)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors (all, if fewer) with the least SHA-256 of ``<seed>:<vec_id>``, in that order."""
    own = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    # Written before it is read, so that the tasks' candidates meet on an executor and only k rows come here.
    chosen = vectors.select(own.alias("order"), "embedding").orderBy("order", "embedding").limit(k).checkpoint()
    rows = chosen.orderBy("order", "embedding").collect()
    return whole_numbers(pa.array([r["embedding"] for r in rows], type=pa.list_(pa.float64())))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or itself without vectors."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            own = whole_numbers(batch.column("embedding"))
            if len(own):
                winners = tournament.winners(own)
                np.add.at(total, winners, own)
                count += np.bincount(winners, minlength=len(centroids))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]),
                                          pa.array(list(total[some]), type=pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    partial = vectors.select("embedding").mapInArrow(sums, "cluster bigint, n bigint, sums array<bigint>")
    sizes = partial.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total"))
    after = centroids.copy()
    for row in sizes.collect():  # one row for each centroid and component
        after[row["cluster"], row["place"]] = row["total"] // row["n"]
    return after


def nearest(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector: its nearest centroid and the squared distance to it."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            own = whole_numbers(batch.column("embedding"))
            if len(own):
                winners = tournament.winners(own)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(winners.astype(np.int32)),
                                                  pa.array(tournament.distances(own, winners))], ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "embedding").mapInArrow(assigned, "vec_id bigint, cluster int, distance bigint")


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``embedding``) with its cluster after ``rounds`` rounds.

    Columns: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid``, the components of the cluster's centroid.

    A vector is left out if it is null, has another number of components than ``dimensions`` or holds a
    null or a value that is not finite. Repeated rows each count. A missing id counts as an empty one.
    Without usable vectors there are no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package()
    kept = vectors.where((F.size("embedding") == dimensions) & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    centroids = first_centroids(kept, k, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(kept, centroids)
    found = nearest(kept, centroids).checkpoint()
    own = spark.createDataFrame([(number, row.tolist()) for number, row in enumerate(centroids)],
                                "cluster int, centroid array<bigint>")
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    about = own.join(sizes, "cluster").crossJoin(total)  # k rows and one row
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

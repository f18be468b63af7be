"""Clusters of vectors around centroids, assigned by Orchard's search.

Every centroid has the others in a list, nearest first. A vector starts at one centroid and walks down its list.
At a closer one it jumps to that one's list, and centroids already compared are marked and passed over.
Nothing closer can follow once the list is beyond twice the current distance, so most vectors meet few
centroids. All arithmetic is on integers: results do not depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm.tables import checkpointed

STEPS = 256             # a component's steps per unit
LARGEST = 1 << 26       # steps at which squared distances would leave 64 bits
BLOCK = 2048            # vectors that walk together


class Centroids:
    """Centroids in whole steps, and each one's list of the others."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.apart = np.stack([((points - p) ** 2).sum(axis=1) for p in points])
        self.lists = np.argsort(self.apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(self.apart, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, ties to the smaller number."""
        count = len(self.points)
        at, place = np.zeros(len(vectors), int), np.zeros(len(vectors), int)
        distance = ((vectors - self.points[0]) ** 2).sum(axis=1)
        met = np.zeros((len(vectors), count), bool)
        met[:, 0] = True
        walking = np.arange(len(vectors))
        while len(walking):
            here, step = at[walking], place[walking]
            # Squared, twice the distance is four times as much. At exactly twice an equally near one may follow.
            on = (step < count) & (self.apart[here, np.minimum(step, count - 1)] <= 4 * distance[walking])
            walking, here, step = walking[on], here[on], step[on]
            other = self.lists[here, step]
            place[walking] += 1
            new = ~met[walking, other]
            asks, other = walking[new], other[new]
            met[asks, other] = True
            found = ((vectors[asks] - self.points[other]) ** 2).sum(axis=1)
            closer = (found < distance[asks]) | ((found == distance[asks]) & (other < at[asks]))
            jumps = asks[closer]
            at[jumps], distance[jumps], place[jumps] = other[closer], found[closer], 0
        return at, distance


def cluster(vectors: DataFrame, clusters: int, rounds: int, size: int, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector of ``size`` components, none null or non-finite; other rows are left out.

    Components become whole steps of 1/256, rounded down. The first centroids are the vectors with the
    smallest SHA-256 of "seed:id" (equal ids: the smaller vector first, null ids last), as many as there are
    if fewer than ``clusters``. Each of ``rounds`` rounds moves every centroid that has vectors to their mean,
    rounded down. Repeated rows count each time.

    Returns ``id_col``, cluster, distance (squared, in steps), cluster_inertia and inertia (its sum over the
    cluster and over all) and centroid_sha256, of the final centroid's components joined by commas.
    Components of 2^26 steps or more fail, as their distances would not fit a long.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("v", lambda x: F.when(F.abs(x) * STEPS < LARGEST, F.floor(x * STEPS)).otherwise(
        F.raise_error(F.lit("a vector's component is too large for exact distances")).cast("long")).cast("int"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    kept = checkpointed(rows.where((F.size("v") == size) & finite).select("id", steps.alias("v")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        points = np.zeros((1, size), np.int64)
    else:
        points = np.array([r["v"] for r in first], np.int64)
        for _ in range(rounds):
            points = moved(kept, points)
    assigned = checkpointed(with_nearest(kept, points))
    digests = [(i, hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for i, p in enumerate(points.tolist())]
    # One row per centroid on this side.
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for rows in batches:
        for at in range(0, len(rows), BLOCK):
            block = rows[at:at + BLOCK]
            yield block, np.stack(block["v"].to_numpy()).astype(np.int64)


def moved(kept: DataFrame, points: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    size = points.shape[1]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids, sums, counts = Centroids(points), np.zeros_like(points), np.zeros(len(points), np.int64)
        for _, vectors in blocks(batches):
            nearest, _ = centroids.nearest(vectors)
            np.add.at(sums, nearest, vectors)
            counts += np.bincount(nearest, minlength=len(points))
        met = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": met, "count": counts[met], "sums": list(sums[met])})

    # A task sends one row per centroid, and the driver gets one row per centroid in all.
    parts = kept.select("v").mapInPandas(add_up, "cluster int, count long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    points = points.copy()
    for row in totals.collect():
        points[row["cluster"]] = [total // row["count"] for total in row["sums"]]
    return points


def with_nearest(kept: DataFrame, points: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids = Centroids(points)
        for rows, vectors in blocks(batches):
            cluster, distance = centroids.nearest(vectors)
            yield pd.DataFrame({"id": rows["id"].astype("Int64"), "cluster": cluster, "distance": distance})

    return kept.mapInPandas(assign, "id long, cluster int, distance long")

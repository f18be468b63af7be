"""Approximate nearest neighbours by inner product in a hash-prefix forest.

Each tree gives every vector a string of hash bits, one per random plane, and keeps the strings
sorted. A query descends to the longest prefix that it shares with any entry. From there all trees
ascend together, one bit at a time, and the entries that share the shorter prefix join the
candidates, until there are enough. Long prefixes near dense groups, short ones elsewhere: the
number of bits adapts to the data.

The vectors are dealt into shards of bounded size, each with a forest of its own. All queries visit
every shard in blocks, every shard returns its best, and these are merged. Inner products become
angles by giving each vector one more component that brings all of a shard to the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 4096
TREES = 32
BITS = 32               # length of a hash string
CANDIDATES = 4096       # vectors of a shard at which a query stops ascending


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: not null or zero, without null or non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 0, trees: int = TREES):
        self.longest = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
        rest = np.sqrt(np.clip(1 - ((vectors / self.longest) ** 2).sum(axis=1), 0, None))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        strings = self._strings(np.column_stack([vectors / self.longest, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(points @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """Positions of each query's candidates, at least ``enough`` if there are as many vectors."""
        points = np.column_stack([queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True)), np.zeros(len(queries))])
        strings = self._strings(points)
        ranges = np.zeros((BITS + 1, 2, *strings.shape), np.int32)
        for cut in range(BITS + 1):
            low = strings >> cut << cut
            for tree, known in enumerate(self.strings):
                ranges[cut, 0, tree] = np.searchsorted(known, low[tree])
                ranges[cut, 1, tree] = np.searchsorted(known, low[tree] + (1 << cut))
        sizes = (ranges[:, 1] - ranges[:, 0]).sum(axis=1)
        for query in range(len(queries)):
            # No level with fewer entries than needed can do; repeats among the trees are then seen.
            for cut in range(min(BITS, int(np.searchsorted(sizes[:, query], enough))), BITS + 1):
                found = np.zeros(self.order.shape[1], bool)
                for tree, (low, high) in enumerate(ranges[cut, :, :, query].T.tolist()):
                    found[self.order[tree, low:high]] = True
                if cut == BITS or np.count_nonzero(found) >= enough:
                    break
            yield np.flatnonzero(found)


def best(forest: Forest, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """(query id, id, score) of the k best candidates of each query, by exact inner products."""
    for query_id, query, found in zip(query_ids, queries, forest.candidates(queries, max(k + 1, CANDIDATES))):
        found = found[ids[found] != query_id]
        quick = vectors[found] @ query
        if len(found) > k:
            # Rounding differs by place in a matrix product, so near ties are all computed again.
            found = found[quick >= np.partition(quick, -k)[-k] - 1e-9 * np.abs(quick).max()]
        scores = (vectors[found] * query).sum(axis=1)
        top = np.lexsort((ids[found], -scores))[:k]
        yield query_id, ids[found][top], scores[top]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of ``vectors`` found for each row of ``queries``, by largest inner product.

    Returns query_id, rank (from 1), ``id_col`` and score (double), ties to the smaller id. A row is no
    neighbour of the query with its own id. Null and zero vectors and those with null or non-finite
    components take no part, nor do rows with a null id; vectors only meet others of their length.
    """
    columns = lambda df: df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("size"))
    known, asked = columns(vectors), columns(queries)
    shards = max(1, math.ceil(known.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    placed = known.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "query": F.lit(False)})
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "query": F.lit(True)}).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["query"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        matrix, ids = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy()
        by = np.argsort(ids[~asks])  # the same forest whatever order the rows arrive in
        found = best(Forest(matrix[~asks][by]), matrix[~asks][by], ids[~asks][by], matrix[asks], ids[asks], k)
        query_ids, near, scores = zip(*found)
        return pd.DataFrame({"query_id": np.repeat(query_ids, [len(x) for x in near]), "id": np.concatenate(near), "score": np.concatenate(scores)})

    both = placed.unionByName(visits).groupBy("size", "shard", "block")
    found = both.applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

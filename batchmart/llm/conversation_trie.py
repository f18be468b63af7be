"""Prefix trie of conversations: which openings they share, and what sharing them saves.

1. Every turn gets two 64-bit hashes of its place, role and text. XOR over a conversation's first d
   turns gives the digest of that prefix, so equal prefixes meet in one group, the trie's node. Long
   conversations are numbered and digested in blocks of turns, so no task has to read one from its start.
2. Rows below a node bound the size of its subtree. The topmost nodes with at most ``SUBTREE`` rows below
   them are dealt into shards with everything under them.
3. Each shard numbers its nodes by a minimal perfect hash of their digests, scatters the counts into flat
   arrays and adds them up through the array of parent slots, deepest nodes first.
4. The few nodes above the shards add up their children by joins that double their reach each time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.tables import checkpointed

BLOCK = 1024        # turns of a conversation that are numbered together
SUBTREE = 8192      # rows below a node that may share a task
JOINED_IDS = 256    # conversation ids in one piece of a node's list
DIGEST = ["a", "b"]
PARENT = ["up_a", "up_b"]
NO_IDS = hashlib.sha256(b"").hexdigest()


def numbered(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text of every turn, nulls as empty text.

    Turns are ordered by ``turn``, nulls first, and within the same number by role and text; repeated
    rows are turns of their own. Rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2 ** 62)).alias("block"), F.lit(1).cast("long").alias("position"))
    ordered = running(rows, [F.asc_nulls_first("turn"), "role", "text"], ["position"], F.sum, Column.__add__)
    return ordered.select("conv_id", "position", "role", "text")


def running(rows: DataFrame, order: list, names: list[str], total: Callable, add: Callable) -> DataFrame:
    """Replace the columns ``names`` by running totals over each conversation, one block's total after the other."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy("conv_id", "block").agg(*[total(n).alias(f"before_{n}") for n in names])
    before = blocks.select("conv_id", "block", *[F.coalesce(total(f"before_{n}").over(earlier), F.lit(0)).alias(f"before_{n}") for n in names])
    return rows.join(before, ["conv_id", "block"]).withColumns({n: add(total(n).over(within), F.col(f"before_{n}")) for n in names})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), the empty one at depth 0 included.

    ``turns`` has conv_id, turn, role and text, ordered as in ``numbered``. ``conversations`` may name
    further conv_ids, which have no turns. Returns conv_id (the smallest whose conversation begins so), depth,
    parent_conv_id (conv_id of the sequence without its last turn; null at depth 0), n_convs, n_children,
    n_leaves (childless sequences that begin so), saved_tokens (bytes of text that conversations beginning
    so share with earlier ones from here on) and ends_sha256 (of the ids of the conversations that end
    here, ascending, joined by commas). Without conversations there are no rows.
    """
    placed = prefixes(numbered(turns))
    ids = placed.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
    ids = checkpointed(ids)
    nodes = checkpointed(placed.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("below"),
        *[same(c).alias(c) for c in ["depth", *PARENT]]))
    large = nodes.where(F.col("below") > SUBTREE)
    first = placed.join(large, DIGEST, "left_anti").groupBy("conv_id").agg(F.min_by("a", "depth").alias("first"))
    shards = max(1, math.ceil(nodes.count() / SUBTREE))
    small = nodes.where(F.col("below") <= SUBTREE).join(first, "conv_id").withColumn("shard", F.pmod("first", F.lit(shards)))
    counted = checkpointed(small.groupBy("shard").applyInPandas(accumulate, (
        "a long, b long, up_a long, up_b long, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")))
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", *[zero.alias(c) for c in ("depth", "bytes", *DIGEST)], *[F.lit(None).cast("long").alias(c) for c in PARENT])
    tops = checkpointed(large.select(root.columns).unionByName(root))
    every = counted.unionByName(above(tops, counted.where("parent_conv_id IS NULL")))
    parents = tops.select(F.col("conv_id").alias("top_conv_id"), F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    turnless = ids.join(placed.select("conv_id").distinct(), "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    ends = id_digests(placed.where("depth = length").select(*DIGEST, "conv_id").unionByName(turnless))
    return every.join(parents, PARENT, "left").join(ends, DIGEST, "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "top_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Digest of every conversation's first turns, for each depth, with the digest one turn shorter."""
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    hashed = turns.select("conv_id", "position", F.octet_length("text").cast("long").alias("bytes"), F.floor(F.col("position") / BLOCK).alias("block"), content.alias("content"))
    own = hashed.withColumns({n: F.xxhash64(F.lit(n), "position", "content") for n in DIGEST}).withColumns({f"own_{n}": F.col(n) for n in DIGEST}).drop("content")
    digests = checkpointed(running(own, ["position"], DIGEST, F.bit_xor, Column.bitwiseXOR).select(
        "conv_id", F.col("position").alias("depth"), "bytes", *DIGEST, *[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"up_{n}") for n in DIGEST]))
    return digests.join(digests.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id")


def same(column: str) -> Column:
    """The value that all rows of a group have; anything else means that two digests collided."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(F.raise_error(F.lit("two different prefixes have the same digest")).cast("long"))


class SlotTable:
    """Minimal perfect hash of distinct digests: each has a slot of its own among as many as there are digests.

    At every level the digests still without a slot are thrown into twice as many bins. Those alone in a
    bin take the next free slots in bin order, the others go on to the next level.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        used, rest = 0, np.arange(len(a))
        while len(rest):
            bins = self._bins(a[rest], b[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(bins, minlength=2 * len(rest)) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            placed = slots[bins] >= 0
            self.a[slots[bins[placed]]], self.b[slots[bins[placed]]] = a[rest[placed]], b[rest[placed]]
            used, rest = used + int(alone.sum()), rest[~placed]

    @staticmethod
    def _bins(a: np.ndarray, b: np.ndarray, level: int, bins: int) -> np.ndarray:
        mixed = (a.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ b.view(np.uint64)) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(bins)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for those that are not in the table: a slot counts only if it holds the same digest."""
        found = np.full(len(a), -1)
        for level, slots in enumerate(self.levels):
            rest = np.flatnonzero(found < 0)
            found[rest] = slots[self._bins(a[rest], b[rest], level, len(slots))]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def accumulate(rows: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings below every node of a shard."""
    columns = {c: rows[c].to_numpy(np.int64) for c in ("a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs", "bytes")}
    table = SlotTable(columns["a"], columns["b"])
    into = table.slots(columns["a"], columns["b"])
    flat = {name: np.empty_like(values) for name, values in columns.items()}
    for name, values in columns.items():
        flat[name][into] = values
    parent = table.slots(flat["up_a"], flat["up_b"])
    children = np.bincount(parent[parent >= 0], minlength=len(parent))
    leaves, saved = (children == 0).astype(np.int64), (flat["n_convs"] - 1) * flat["bytes"]
    by_depth = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pd.Series(flat["conv_id"][parent], dtype="Int64").mask(parent < 0)
    return pd.DataFrame({**{c: flat[c] for c in ("a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs")},
                         "parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def above(tops: DataFrame, shard_roots: DataFrame) -> DataFrame:
    """Children, leaves and savings below the nodes that lie above all shards."""
    sums = ["n_leaves", "saved_tokens"]
    zero = F.lit(0).cast("long")
    # A child among ``tops`` counts as a child here; what lies below it follows in the rounds.
    below = shard_roots.select(*PARENT, *sums).unionByName(tops.where("up_a IS NOT NULL").select(*PARENT, *[zero.alias(c) for c in sums]))
    own = below.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in sums])
    start = tops.join(own, DIGEST, "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "n_leaves": F.coalesce("n_leaves", F.lit(1).cast("long")),
        "saved_tokens": F.coalesce("saved_tokens", zero) + (F.col("n_convs") - 1) * F.col("bytes"), "far_a": F.col("up_a"), "far_b": F.col("up_b")})
    state = checkpointed(start)
    # After k rounds a node has the sums of all within 2^k levels below, and far names its ancestor 2^k levels up.
    while state.where("far_a IS NOT NULL").take(1):
        given = state.where("far_a IS NOT NULL").groupBy(F.col("far_a").alias("a"), F.col("far_b").alias("b")).agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
        further = state.select(F.col("a").alias("far_a"), F.col("b").alias("far_b"), F.col("far_a").alias("next_a"), F.col("far_b").alias("next_b"))
        state = checkpointed(state.join(given, DIGEST, "left").join(further, ["far_a", "far_b"], "left").withColumns({
            **{c: F.col(c) + F.coalesce(f"more_{c}", zero) for c in sums}, "far_a": F.col("next_a"), "far_b": F.col("next_b")}).select(start.columns))
    return state.select(*DIGEST, *PARENT, "conv_id", "depth", "n_convs", F.lit(None).cast("long").alias("parent_conv_id"), "n_children", *sums)


def id_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of each node's conversation ids, ascending, joined by commas.

    The ids of one node may be a large part of the table. They are sorted and joined in pieces in
    many tasks; the one task that hashes a node's pieces in order holds a piece at a time.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            piece = (rows.groupby(DIGEST, sort=False).cumcount() // JOINED_IDS).rename("piece")
            pieces = rows.groupby([*DIGEST, piece], sort=False)["conv_id"]
            yield pieces.agg(first="min", ids=lambda x: ",".join(map(str, x))).reset_index()[[*DIGEST, "first", "ids"]]

    def hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for rows in batches:
            done = []
            for a, b, ids in zip(rows["a"], rows["b"], rows["ids"]):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*DIGEST, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*DIGEST, "ends_sha256"])

    pieces = ends.repartitionByRange(*DIGEST, "conv_id").sortWithinPartitions(*DIGEST, "conv_id").mapInPandas(join_ids, "a long, b long, first long, ids string")
    return pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "first").mapInPandas(hash_pieces, "a long, b long, ends_sha256 string")

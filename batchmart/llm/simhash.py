"""Near-duplicate texts by SimHash: fingerprints joined with themselves in a binary trie.

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word shingles. Equal
fingerprints collapse to one first, so thousands of copies cost one entry. The trie of fingerprints
is then walked in pairs of nodes from the root down: a pair carries the bits in which its two
prefixes differ and is dropped once they exceed the budget. The top levels of the walk decide which
tasks meet, so each task holds two subtrees of bounded size; it walks the rest in arrays and returns
a spanning forest of the links it found, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.llm.components import connected_components
from batchmart.llm.tables import checkpointed

SUBTREE = 250_000   # fingerprints a task should hold of each subtree
LEAF = 128          # fingerprints below a node that are compared directly
BLOCK = 1 << 16     # comparisons made at once, few enough for a core's cache
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text: a bit is set if over half of the shingles' hashes have it.

    Words end at ASCII white space and A-Z is lower-cased. A text with fewer words than a shingle is
    one shingle; a text without words, or null, has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = (ends - np.fromiter(map(len, found), np.int64, len(found)) - 1).tolist()
    last = (ends - 1).tolist()[min(words, len(found)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column | str, words: int = 4) -> Column:
    """``fingerprint`` of each whole text as a long holding the 64 bits."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), words) for t in batch], np.uint64).view(np.int64))

    return simhash(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (long) and component_id.

    Fingerprints link when they differ in at most ``max_bits`` bits; component_id is the smallest id
    reachable by links, the document's own included. Null and empty texts link with one another.
    component_id is null where all reachable rows have a null id. An empty table gives none.
    """
    prints = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(text_col, words).alias("fingerprint")))
    groups = fingerprint_groups(prints, max_bits)
    first = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(first, "group"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """Exactly one row of each group of near-duplicates, with all columns of ``docs``.

    The row with the smallest id stays, one without an id only where its group has no other. Of rows
    that repeat an id and text one stays; different texts under one id are different documents.
    """
    text_key = F.xxhash64(text_col)
    prints = checkpointed(docs.select(F.col(id_col).alias("id"), text_key.alias("text_key"), fingerprints(text_col, words).alias("fingerprint")))
    keys = prints.join(fingerprint_groups(prints, max_bits), "fingerprint").groupBy("group", "id", "text_key").agg(F.count("*").alias("copies"))
    place = F.struct(F.isnull("id").alias("without_id"), "id", "text_key")
    stays = (place.eqNullSafe(F.col("first"))).alias("stays")
    ranked = keys.join(keys.groupBy("group").agg(F.min(place).alias("first")), "group").select("id", "text_key", "copies", stays)
    # Most rows stay as they are, so only the others are looked up, and only repeated rows are shuffled.
    others = checkpointed(ranked.where("NOT stays OR copies > 1"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), text_key.alias("text_key"))

    def matched(keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, rows["id"].eqNullSafe(keys["id"]) & (rows["text_key"] == keys["text_key"]), how)

    repeated = matched(others.where("stays"), "left_semi").dropDuplicates(["id", "text_key"])
    return matched(others, "left_anti").unionByName(repeated).select("row.*")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first_id, group) of every distinct fingerprint; a group has one number, its smallest fingerprint."""
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    linked = connected_components(trie_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))


def trie_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits."""
    bit = [F.sum(F.shiftrightunsigned("fingerprint", i).bitwiseAND(F.lit(1))).alias(str(i)) for i in range(64)]
    total, *ones = prints.agg(F.count("*"), *bit).first()
    # Distances do not depend on the order of the bits; evenly set ones first split the trie evenly.
    order = sorted(range(64), key=lambda i: abs(2 * (ones[i] or 0) - total))
    depth = max(3, math.ceil(math.log2(max(1, total) / SUBTREE)))
    prefix = sum((F.shiftleft(F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1)), i) for i, b in enumerate(order[:depth])), F.lit(0).cast("long"))
    node = prints.select("fingerprint", prefix.alias("node"))
    # Subtrees to meet: all prefixes that differ in no more bits than the budget, each pair once.
    masks = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    near = F.explode(F.array(*map(F.lit, masks)).cast("array<long>")).alias("mask")
    sides = node.select("*", near).withColumn("other", F.col("node").bitwiseXOR(F.col("mask"))).select(
        "fingerprint", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"),
        (F.col("node") > F.col("other")).alias("second"))

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy()
        found = reorder(prints.view(np.uint64), order)
        by = np.argsort(found)
        prints, found, second = prints[by], found[by], rows["second"].to_numpy()[by]
        roots = forest(found, second, key[0] == key[1], max_bits)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"a": prints[linked], "b": prints[roots[linked]]})

    return sides.groupBy("low", "high").applyInPandas(walk, "a long, b long")


def reorder(found: np.ndarray, order: list[int]) -> np.ndarray:
    """Move bit ``order[0]`` to the top, ``order[1]`` below it, and so on."""
    out = np.zeros_like(found)
    for place, bit in enumerate(order):
        out |= ((found >> np.uint64(bit)) & np.uint64(1)) << np.uint64(63 - place)
    return out


def forest(found: np.ndarray, second: np.ndarray, same: bool, max_bits: int) -> np.ndarray:
    """Root of each sorted fingerprint after linking those near one another.

    ``same``: all are in one subtree, and any two may link. Otherwise only fingerprints of different
    sides are compared; other tasks compare those of one side.
    """
    roots = np.arange(len(found))
    left, right = (roots, roots) if same else (np.flatnonzero(~second), np.flatnonzero(second))
    a, b = found[left], found[right]
    for start, end, ranges in near_nodes(a, b, same, max_bits):
        partners = np.concatenate([np.arange(s, e) for s, e in ranges])
        step = max(1, BLOCK // (end - start))
        for at in range(0, len(partners), step):
            block = partners[at:at + step]
            near = np.flatnonzero(np.bitwise_count(a[start:end, None] ^ b[block]) <= max_bits)
            i, j = np.divmod(near, len(block))
            join(roots, left[start + i], right[block[j]])
    return settled(roots, roots)


def near_nodes(a: np.ndarray, b: np.ndarray, same: bool, max_bits: int) -> Iterator[tuple[int, int, list]]:
    """Small trie nodes of ``a`` (start, end), each with the nodes of ``b`` that it may link with.

    A node is a range of a sorted array. All node pairs of one level move down together: each splits
    into the pairs of its children, which add a differing bit where they take different branches.
    """
    if not len(a) or not len(b):
        return
    pairs, done = np.array([[0, len(a), 0, len(b), 0]]), []
    for depth in range(65):
        small = np.maximum(pairs[:, 1] - pairs[:, 0], pairs[:, 3] - pairs[:, 2]) <= (LEAF if depth < 64 else len(a) + len(b))
        done.append(pairs[small])
        if not len(pairs := pairs[~small]):
            break
        a_start, a_end, b_start, b_end, bits = pairs.T
        a_mid, b_mid = branch(a, a_start, depth), branch(b, b_start, depth)
        pairs = np.concatenate([np.stack(x, axis=1) for x in (
            (a_start, np.minimum(a_mid, a_end), b_start, np.minimum(b_mid, b_end), bits),
            (np.minimum(a_mid, a_end), a_end, np.minimum(b_mid, b_end), b_end, bits),
            (a_start, np.minimum(a_mid, a_end), np.minimum(b_mid, b_end), b_end, bits + 1),
            (np.minimum(a_mid, a_end), a_end, b_start, np.minimum(b_mid, b_end), bits + 1))])
        keep = (pairs[:, 4] <= max_bits) & (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])
        if same:  # each pair of nodes once
            keep &= pairs[:, 0] <= pairs[:, 2]
        pairs = pairs[keep]
    met = np.concatenate(done)
    met = met[np.lexsort((met[:, 1], met[:, 0]))]
    cuts = np.flatnonzero(np.any(np.diff(met[:, :2], axis=0), axis=1)) + 1
    for group in np.split(met, cuts):
        yield int(group[0, 0]), int(group[0, 1]), group[:, 2:4].tolist()


def branch(found: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Where the right child begins in the nodes of one depth that begin at ``starts``."""
    bit = np.uint64(1) << np.uint64(63 - depth)
    first = (found[starts] | bit) & ~(bit - np.uint64(1))
    return np.searchsorted(found, first)


def settled(roots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The roots of ``nodes``, however long the way up."""
    up = roots[nodes]
    while not np.array_equal(up, nodes):
        nodes, up = up, roots[up]
    return up


def join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the groups of each pair (i, j)."""
    while len(i):
        i, j = settled(roots, i), settled(roots, j)
        apart = i != j
        i, j = np.maximum(i[apart], j[apart]), np.minimum(i[apart], j[apart])
        roots[i] = j  # of several writes to one root the last stays; the others are tried again

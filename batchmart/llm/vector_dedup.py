"""Near-duplicate vectors by NN-descent on a neighbour graph.

1. Equal vectors of one label collapse to one entry with a count.
2. Random planes sort the vectors in several orders; in each, neighbours in the order are compared,
   which gives every vector a first list of near ones.
3. Every vector introduces the members of its list to one another, and lists keep the nearest met.
   This join of neighbours of neighbours is repeated ``ROUNDS`` times.
4. Links are the list entries at or above the threshold. A list full of links is saturated: its
   vector has more. All vectors of a linked group are then compared with one another, in blocks, so
   lists grow to whatever the group needs. Only counts leave a block, never its pairs.
5. Some vectors get an artificial partner just above the threshold, so that recall is known even where
   links are rare. The more vectors a label has, the more orders it takes to find the partners:
   further ones are tried until enough are found. A second audit compares a few vectors with all
   others. If either still falls short after ``AUDITS`` searches, the job fails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.components import connected_components
from batchmart.llm.nearest import usable
from batchmart.llm.tables import checkpointed

LIST = 8                # neighbours per list
ORDERS, ROUNDS = 6, 2
CHUNK = 256             # neighbours in an order that are compared
BLOCK = 2048            # vectors of linked groups that are compared at once
AUDITED, AUDITS, RECALL = 256, 16, 0.99
PARTNERS = 2048         # artificial partners, at most one for eight vectors


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: its id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine is at least ``threshold``.
    Null and zero vectors and those with null or non-finite components link with nothing. Of rows
    that repeat an id with the same vector, each counts. component_id is the smallest id reachable by
    links, the row's own included; kept marks the rows whose id it is.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    valid = usable("v") & F.col("label").isNotNull() & F.col("id").isNotNull()
    distinct = checkpointed(rows.where(valid).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    searched, partners, real = with_partners(distinct, threshold)
    lists = None
    for audit in range(AUDITS):
        first = first_lists(searched, threshold, audit)
        lists = shorter(first if lists is None else lists.unionByName(first), threshold)
        for _ in range(ROUNDS):
            lists = shorter(lists.unionByName(introductions(lists, searched)), threshold)
        links = lists.where(F.col("cosine") >= threshold)
        if links.where(~real("id") & real("near")).select("id").distinct().count() < RECALL * partners:
            continue
        groups = checkpointed(connected_components(links.where(real("id") & real("near")), "id", "near").withColumnRenamed("node", "id"))
        if audited_recall(distinct, groups, threshold) >= RECALL:
            break
    else:
        raise RuntimeError(f"less than {RECALL:.0%} of the near-duplicate vectors were found in {AUDITS} searches")
    counted = distinct.join(link_counts(distinct, groups, threshold), "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(valid).join(counted, ["label", "v"]).select("id", "n_links", "component_id")
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def with_partners(distinct: DataFrame, threshold: float) -> tuple[DataFrame, int, Callable[[str], Column]]:
    """``distinct`` with artificial partners, their number, and a test whether an id is none of theirs."""
    count, top = distinct.agg(F.count("*"), F.max("id")).first()
    number = min(PARTNERS, count // 8)
    if not number:
        return distinct, 0, lambda column: F.lit(True)
    first = min(top + 1, 2 ** 63 - 1 - number)
    while distinct.where(F.col("id").between(first, first + number - 1)).take(1):
        first -= number
    cosine = threshold + (1 - threshold) / 10

    def partner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw, at = np.random.default_rng(0), first
        for rows in batches:
            made = []
            for v in rows["v"]:
                unit = v / np.linalg.norm(v)
                aside = draw.standard_normal(len(v))
                aside -= (aside @ unit) * unit
                made.append(cosine * unit + math.sqrt(1 - cosine ** 2) * aside / max(np.linalg.norm(aside), 1e-9))
            yield rows.assign(id=np.arange(at, at + len(rows)), v=made)
            at += len(rows)

    chosen = distinct.select("label", "v", "id").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(number).coalesce(1)
    partners = chosen.mapInPandas(partner, "label string, v array<double>, id long")
    searched = checkpointed(distinct.select("label", "v", "id").unionByName(partners))
    return searched, number, lambda column: ~F.col(column).between(first, first + number - 1)


def units(rows: pd.DataFrame) -> np.ndarray:
    matrix = np.stack(rows["v"].to_numpy())
    return matrix / np.sqrt((matrix ** 2).sum(axis=1, keepdims=True))


def first_lists(distinct: DataFrame, threshold: float, seed: int) -> DataFrame:
    """(id, near, cosine): near vectors among those beside each one in ORDERS random orders."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sizes = rows["v"].map(len)
            for size in sorted(set(sizes)):
                same = rows[sizes == size]
                for order in range(ORDERS):
                    planes = np.random.default_rng((seed, order, size)).standard_normal((size, 48))
                    place = (np.stack(same["v"].to_numpy()) @ planes > 0) @ (1 << np.arange(47, -1, -1))
                    yield same.assign(run=[f"{order} {size} {label}" for label in same["label"]], place=place)[["run", "place", "id", "v"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, run in rows.groupby("run", sort=False):
                for at in range(0, len(run), CHUNK):
                    chunk = run[at:at + CHUNK]
                    unit = units(chunk)
                    yield nearest_of(chunk["id"].to_numpy(), unit @ unit.T, threshold)

    placed = distinct.select("label", "id", "v").mapInPandas(place, "run string, place long, id long, v array<double>")
    ordered = placed.repartitionByRange("run", "place", "id").sortWithinPartitions("run", "place", "id")
    return ordered.mapInPandas(compare, "id long, near long, cosine double")


def nearest_of(ids: np.ndarray, cosines: np.ndarray, threshold: float) -> pd.DataFrame:
    """The LIST nearest others of each vector of a block, and its smallest linked id."""
    np.fill_diagonal(cosines, -2)
    k = min(LIST, len(ids) - 1)
    top = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    smallest = np.where(cosines >= threshold, ids, np.iinfo(np.int64).max).argmin(axis=1)[:, None]
    top = np.concatenate([top, smallest], axis=1)
    found = pd.DataFrame({"id": np.repeat(ids, top.shape[1]), "near": ids[top].ravel(), "cosine": np.take_along_axis(cosines, top, axis=1).ravel()})
    return found[found["cosine"] > -2]


def shorter(lists: DataFrame, threshold: float) -> DataFrame:
    """Keep each list's nearest, and its smallest linked id, so that dense groups hang together."""
    own = Window.partitionBy("id")
    ranked = lists.groupBy("id", "near").agg(F.max("cosine").alias("cosine")).withColumns({
        "rank": F.row_number().over(own.orderBy(F.desc("cosine"), "near")), "least": F.min(F.when(F.col("cosine") >= threshold, F.col("near"))).over(own)})
    return checkpointed(ranked.where((F.col("rank") <= LIST) | (F.col("near") == F.col("least"))).select("id", "near", "cosine"))


def introductions(lists: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs that meet in some vector's list and are nearer than the farthest in the list of either."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows])
            last = rows["host"].to_numpy() == rows["host"].iloc[-1]
            held, rows = rows[last], rows[~last]
            if len(rows):
                yield meetings(rows)
        if held is not None:
            yield meetings(held)

    farthest = lists.groupBy("id").agg(F.when(F.count("*") >= LIST, F.min("cosine")).otherwise(-1.0).alias("farthest"))
    guests = distinct.select("id", "v").join(farthest, "id")
    hosted = lists.select(F.col("id").alias("host"), F.col("near").alias("id")).join(guests, "id")
    return hosted.repartition("host").sortWithinPartitions("host").mapInPandas(meet, "id long, near long, cosine double")


def meetings(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the guests of each host, all hosts at once in one padded array."""
    hosts, starts, sizes = np.unique(rows["host"].to_numpy(), return_index=True, return_counts=True)
    unit, ids, farthest = units(rows), rows["id"].to_numpy(), rows["farthest"].to_numpy()
    seat = np.arange(len(rows)) - np.repeat(starts, sizes)
    table = np.full((len(hosts), sizes.max()), -1)
    table[np.repeat(np.arange(len(hosts)), sizes), seat] = np.arange(len(rows))
    guests = unit[table]
    cosines = guests @ guests.transpose(0, 2, 1)
    a, b = np.broadcast_arrays(table[:, :, None], table[:, None, :])
    new = (a >= 0) & (b >= 0) & (a != b) & (cosines > farthest[a])
    return pd.DataFrame({"id": ids[a[new]], "near": ids[b[new]], "cosine": cosines[new]}).drop_duplicates(["id", "near"])


def link_counts(distinct: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links): the copies of all other vectors of its group that each vector links with."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    small = max(1, math.ceil((sizes.where(F.col("size") <= BLOCK).agg(F.sum("size")).first()[0] or 0) / BLOCK))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    members = distinct.select("id", "v", "copies").join(groups, "id").join(sizes, "component")
    members = members.withColumns({"parts": parts, "part": F.pmod(F.xxhash64("id"), parts).cast("int")})
    # Small groups share blocks; a large one is split, and each pair of its parts is a block.
    bundle = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(small))).otherwise(-1 - F.col("component"))
    blocks = members.withColumn("bundle", bundle).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "v", "copies", "component", "bundle", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, group, copies, part = units(rows), rows["component"].to_numpy(), rows["copies"].to_numpy(), rows["part"].to_numpy()
        linked = (unit @ unit.T >= threshold) & (group[:, None] == group)
        np.fill_diagonal(linked, False)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            linked &= part[:, None] != part  # the others meet in their own part's block
        return pd.DataFrame({"id": rows["id"], "links": linked @ copies})

    return blocks.groupBy("bundle", "low", "high").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def audited_recall(distinct: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the true links of up to AUDITED vectors that lie within a group."""
    chosen = distinct.select("id", "label", "v").orderBy(F.xxhash64("id"), "id").limit(AUDITED).toPandas()
    if not len(chosen):
        return 1.0

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (label, size), mine in chosen.groupby(["label", chosen["v"].map(len)]):
                theirs = rows[(rows["label"] == label) & (rows["v"].map(len) == size)]
                if len(theirs):
                    i, j = np.nonzero(units(mine) @ units(theirs).T >= threshold)
                    yield pd.DataFrame({"id": mine["id"].to_numpy()[i], "near": theirs["id"].to_numpy()[j]})

    true = distinct.select("id", "label", "v").mapInPandas(find, "id long, near long").where("id <> near")
    of = lambda column: groups.select(F.col("id").alias(column), F.col("component").alias(f"{column}_component"))
    same = F.coalesce(F.col("id_component") == F.col("near_component"), F.lit(False)).cast("double")
    share = true.join(of("id"), "id", "left").join(of("near"), "near", "left").agg(F.avg(same)).first()[0]
    return 1.0 if share is None else share

"""Connected components of a link table, for groups of near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm.tables import checkpointed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every linked node: (node long, component long).

    Alternates two star operations. First every node's larger neighbours move to its smallest one,
    then its smaller neighbours do. Each is a minimum per node, which combines before the shuffle,
    and a join that Spark splits where a node has very many links. The links shrink to one star per
    component in a number of steps that grows with the logarithm of the longest path. Null ends and
    loops link nothing; nodes without a link are not returned.
    """
    links = checkpointed(_ordered(links.select(F.col(a).cast("long").alias("high"), F.col(b).cast("long").alias("low"))))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _to_smallest(both, both.where("low > high"))
        links = checkpointed(_ordered(_to_smallest(large, large, keep_node=True)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()


def _to_smallest(links: DataFrame, moved: DataFrame, keep_node: bool = False) -> DataFrame:
    """Link the neighbours in ``moved`` to the smallest id around their node, itself included."""
    smallest = links.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("smallest"))
    out = moved.join(smallest, "high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    if keep_node:
        out = out.unionByName(smallest.select("high", F.col("smallest").alias("low")))
    return _ordered(out)

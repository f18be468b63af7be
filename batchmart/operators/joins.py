"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` counts rows per key on the large side (a map-side combined
aggregate), and calls a key *hot* when it holds more than one task's fair
share of the rows. Hot keys are at most ``tasks`` in number, so the small
table of hot keys is broadcast with a proven size bound. Each hot key's rows
on the large side are spread over ``ceil(rows / share)`` salts by a hash of
the row, and only that key's rows on the small side are replicated once per
salt. Cold keys keep salt 0 and join as usual. The result equals the plain
join for inner, left outer, left semi and left anti joins, because every
large-side row still meets every small-side row of its key exactly once.
Rows of the large side with a NULL key match nothing; they skip the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Keys holding more than a task's share of ``big``, with their salt count.

    The share is ``rows / tasks``, so at most ``tasks`` keys
    qualify whatever the data size: the result is safe to broadcast.
    """
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    share = F.ceil(F.col("_total") / F.lit(tasks))
    salts = F.ceil(F.col("_rows") / share).cast("int")
    return (counts.crossJoin(F.broadcast(total))
                  .filter(F.col("_rows") > share)
                  .select(*keys, salts.alias("_salts")))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                condition: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys`` (plus ``condition``), splitting hot keys.

    ``small`` must carry the key columns under the same names; ``condition``
    may refer to columns of both sides by name when those names are distinct.
    Supported ``how``: inner, left, left_semi, left_anti.
    """
    spark = big.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    outside, big = big.filter(no_key), big.filter(~no_key)
    hot = F.broadcast(hot_keys(big, keys, tasks))
    row_hash = F.abs(F.xxhash64(*[F.col(c) for c in big.columns]))
    salted_big = (big.join(hot, list(keys), "left")
                     .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                                  .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                     .drop("_salts"))
    salted_small = (small.join(hot, list(keys), "left")
                         .withColumn("_salt", F.explode(F.sequence(
                             F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                         .drop("_salts"))
    cond = None
    for k in (*keys, "_salt"):
        c = salted_big[k] == salted_small[k]
        cond = c if cond is None else cond & c
    if condition is not None:
        cond = cond & condition
    joined = salted_big.join(salted_small, cond, how)
    if how in ("left_semi", "left_anti"):
        joined = joined.drop("_salt")
        return joined.unionByName(outside) if how == "left_anti" else joined
    keep = [salted_big[c] for c in big.columns]
    rest = [salted_small[c] for c in small.columns if c not in keys]
    joined = joined.select(*keep, *rest)
    if how == "inner":
        return joined
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema if f.name not in keys]
    return joined.union(outside.select(*big.columns, *empty))

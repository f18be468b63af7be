"""Reads of a versioned (type 2) dimension: current rows, snapshots, anomalies."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.functions import OPEN_END, null_safe_differs, plain_differs
from batchmart.operators.joins import salted_join


def is_open(valid_to: str = "valid_to") -> Column:
    return F.col(valid_to) == F.lit(OPEN_END)


def current(dim: DataFrame) -> DataFrame:
    """Open versions (``valid_to`` = 9999-12-31); duplicates and NULL keys kept."""
    return dim.filter(is_open())


def as_of(dim: DataFrame, day: datetime.date) -> DataFrame:
    """Versions whose half-open interval [valid_from, valid_to) holds ``day``."""
    d = F.lit(day)
    return dim.filter((F.col("valid_from") <= d) & (d < F.col("valid_to")))


def stats(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Total and open rows, empty and inverted intervals, keys with several open rows."""
    totals = dim.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_open()).alias("open_rows"),
        F.count_if(F.col("valid_to") == F.col("valid_from")).alias("empty_intervals"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted_intervals"))
    multi = (current(dim).filter(F.col(key).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("keys_multi_open")))
    return totals.crossJoin(multi)


def anomalies(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per (row, anomaly): 'empty', 'inverted' and 'multi_open'.

    Open rows are counted per key with a window; a key's open rows are few,
    so the window partition stays small even when keys are skewed elsewhere.
    """
    cols = [key, "valid_from", "valid_to"]
    empty = dim.filter(F.col("valid_to") == F.col("valid_from")).select(*cols, F.lit("empty").alias("anomaly"))
    inverted = dim.filter(F.col("valid_to") < F.col("valid_from")).select(*cols, F.lit("inverted").alias("anomaly"))
    opened = current(dim).filter(F.col(key).isNotNull()).select(*cols)
    multi = (opened.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)))
                   .filter(F.col("n") > 1)
                   .select(*cols, F.lit("multi_open").alias("anomaly")))
    return empty.unionByName(inverted).unionByName(multi)


def attach_as_of(facts: DataFrame, dim: DataFrame, key: str, day_col: str,
                 version_cols: list[str]) -> DataFrame:
    """Left-join each fact row to the versions valid on its day.

    The equi-join on the key carries the range condition
    ``valid_from <= day < valid_to`` as a join filter, so Spark plans a
    hash or sort-merge join rather than a cross product; hot keys on the
    fact side are salted (see ``joins.salted_join``).
    """
    versions = dim.filter(F.col(key).isNotNull()).select(
        F.col(key), *[F.col(c).alias("_v_" + c) for c in version_cols])
    cond = (F.col("_v_valid_from") <= F.col(day_col)) & (F.col(day_col) < F.col("_v_valid_to"))
    joined = salted_join(facts, versions, [key], "left", condition=cond)
    return joined.select(*facts.columns, *[F.col("_v_" + c).alias(c) for c in version_cols])


def classify(dim: DataFrame, updates: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Label each incoming row against every open version of its key.

    ``label_ref`` uses plain inequality (a NULL comparison is no change);
    ``label_null_safe`` treats NULL as equal only to NULL. A row without an
    open version of its key is 'new' in both labels.
    """
    opened = current(dim).filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), *[F.col(c).alias("_o_" + c) for c in tracked], F.lit(True).alias("_m"))
    joined = updates.join(opened, updates[key] == opened["_k"], "left")
    new = F.col("_m").isNull()
    inc = [F.col(c) for c in tracked]
    old = [F.col("_o_" + c) for c in tracked]
    ref = F.when(new, "new").when(plain_differs(inc, old), "changed").otherwise("unchanged")
    safe = F.when(new, "new").when(null_safe_differs(inc, old), "changed").otherwise("unchanged")
    return joined.select(*updates.columns, ref.alias("label_ref"), safe.alias("label_null_safe"))


def rebuilt(versions: DataFrame, key: str, valid_from: str, order: list[str], open_end) -> DataFrame:
    """Give every version of a key the start of the next one as its end, the last one ``open_end``.

    Versions of a key are ordered by ``valid_from``, then by ``order``, NULL
    first. From a key's first start on, exactly one version is then valid each
    day. A key's window holds its distinct versions.
    """
    own = Window.partitionBy(key).orderBy(valid_from, *order)
    return versions.withColumn("valid_to", F.lead(valid_from, 1).over(own)).withColumn(
        "valid_to", F.coalesce("valid_to", F.lit(open_end)))

"""Counting operators: per-batch counts, key cardinality and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.operators.joins import salted_join


def row_count(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows per batch of each feed plus the exact Hotel and Flight segments.

    Each feed is reduced to one row per batch before the outer join, so the
    join only ever sees one row per batch label.
    """
    b = bookings.groupBy("date_str").agg(
        F.count(F.lit(1)).alias("booking_rows"),
        F.count_if(F.col("booking_type") == "Hotel").alias("hotel_rows"),
        F.count_if(F.col("booking_type") == "Flight").alias("flight_rows"))
    c = customers.groupBy("date_str").agg(F.count(F.lit(1)).alias("customer_rows"))
    zero = F.lit(0).cast("bigint")
    return (b.join(c, "date_str", "full_outer")
             .select("date_str",
                     F.coalesce("booking_rows", zero).alias("booking_rows"),
                     F.coalesce("customer_rows", zero).alias("customer_rows"),
                     F.coalesce("hotel_rows", zero).alias("hotel_rows"),
                     F.coalesce("flight_rows", zero).alias("flight_rows")))


def feed_keys(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """(date_str, feed, key) rows of both feeds: booking_id and customer_id."""
    return (bookings.select("date_str", F.lit("bookings").alias("feed"), F.col("booking_id").alias("key"))
            .unionByName(customers.select("date_str", F.lit("customers").alias("feed"),
                                          F.col("customer_id").alias("key"))))


def key_cardinality(keys: DataFrame) -> DataFrame:
    """Exact distinct and non-NULL key counts per (date_str, feed)."""
    return keys.groupBy("date_str", "feed").agg(
        F.count_distinct("key").alias("distinct_count"),
        F.count("key").alias("total_count"))


def approx_key_cardinality(keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate with the exact non-NULL count.

    No per-key shuffle: each task keeps one sketch per group and merges it.
    """
    return keys.groupBy("date_str", "feed").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_distinct"),
        F.count("key").alias("total_count"))


def heavy_hitters(df: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` non-NULL keys by row count, with their share of all rows.

    Counting is a map-side combined aggregate, so a hot key costs one row per
    task; the top-k is a bounded ``TakeOrderedAndProject``. The denominator
    (all rows, NULL keys included) is a one-row aggregate joined on a literal.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("all_rows"))
    top = (counts.filter(F.col(key).isNotNull())
                 .orderBy(F.col("rows").desc(), F.col(key).asc())
                 .limit(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc())).cast("int"))
    return (ranked.crossJoin(F.broadcast(total))
                  .select("rank", key, "rows",
                          (F.col("rows") / F.col("all_rows")).cast("double").alias("share")))


def batch_summary(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per batch: rows of each feed, bookings without a customer, fact groups.

    Bookings are first reduced to one row per (batch, customer, type), which
    collapses hot customers before the join with the batch's customer keys.
    """
    groups = bookings.groupBy("date_str", "customer_id", "booking_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("quantity") > 0).alias("positive"))
    keys = (customers.filter(F.col("customer_id").isNotNull())
                     .select("customer_id", "date_str").distinct()
                     .withColumn("matched", F.lit(True)))
    marked = groups.join(keys, ["customer_id", "date_str"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    b = marked.groupBy("date_str").agg(
        F.sum("n").alias("booking_rows"),
        F.sum(F.when(~matched, F.col("n")).otherwise(0)).alias("dropped_bookings"),
        F.count_if(matched & (F.col("positive") > 0)).alias("fact_rows"))
    c = customers.groupBy("date_str").agg(F.count(F.lit(1)).alias("customer_rows"))
    zero = F.lit(0).cast("bigint")
    return (b.join(c, "date_str", "full_outer")
             .select("date_str",
                     F.coalesce("booking_rows", zero).cast("bigint").alias("booking_rows"),
                     F.coalesce("customer_rows", zero).alias("customer_rows"),
                     F.coalesce("dropped_bookings", zero).cast("bigint").alias("dropped_bookings"),
                     F.coalesce("fact_rows", zero).alias("fact_rows")))


def orphans(bookings: DataFrame, customers: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Bookings with a NULL customer or none in the same batch's customers.

    ``in_dimension`` tells whether the customer has any dimension row. The
    anti-join keeps one row per booking (repeated bookings repeat) and is
    salted on hot keys, since one customer may hold a large share of rows.
    """
    keys = customers.filter(F.col("customer_id").isNotNull()).select("customer_id", "date_str").distinct()
    lost = salted_join(bookings, keys, ["customer_id", "date_str"], "left_anti")
    known = (dim_keys.filter(F.col("customer_id").isNotNull()).distinct()
                     .withColumn("in_dimension", F.lit(True)))
    return (salted_join(lost, known, ["customer_id"], "left")
                .select("date_str", "source_file", "booking_id", "customer_id",
                        F.coalesce("in_dimension", F.lit(False)).alias("in_dimension")))


def reconcile(stored: DataFrame, expected: DataFrame, keys: Sequence[str], amount: str = "total_amount_sum",
              quantity: str = "total_quantity_sum") -> DataFrame:
    """Keys whose stored and expected measures disagree, with the finding and both sides.

    'missing' is only expected, 'stale' only stored, 'different' differs in a
    measure. NULL equals only NULL, in keys and measures. Both sides meet in
    one aggregate, so NULL keys need no join of their own.
    """
    side = lambda df, name: df.select(*keys, F.lit(name).alias("side"), F.struct(
        F.col(amount).alias("amount"), F.col(quantity).alias("quantity")).alias("measures"))
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("measures"))).alias(name)
    met = side(stored, "stored").unionByName(side(expected, "expected")).groupBy(*keys).agg(of("stored"), of("expected"))
    finding = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "stale")
                .when(~F.col("stored").eqNullSafe(F.col("expected")), "different"))
    return met.withColumn("finding", finding).filter(F.col("finding").isNotNull()).select(
        *keys, "finding", *[F.col(s)[m].alias(f"{s}_{m}") for s in ("stored", "expected") for m in ("amount", "quantity")])

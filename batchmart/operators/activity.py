"""Customer activity over all bookings, and summaries of batches that answer later questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 counters: a standard error of 0.8 %


def booking_runs(bookings: DataFrame, gap_days: int) -> DataFrame:
    """Each customer's bookings grouped while at most ``gap_days`` lie between one date and the next.

    Bookings are first added up per customer and date, so a customer with a large share of all rows
    is a row per date by the time the dates are put in order.
    """
    exactly = lambda kind: F.count_if(F.col("booking_type") == kind)
    days = bookings.filter(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull()).groupBy("customer_id", "booking_date").agg(
        F.count("*").alias("bookings"), exactly("Hotel").alias("hotel_bookings"), exactly("Flight").alias("flight_bookings"),
        F.sum(F.col("amount").cast("bigint") - F.col("discount")).alias("net_total"))
    in_order = Window.partitionBy("customer_id").orderBy("booking_date")
    starts = F.coalesce(F.date_diff("booking_date", F.lag("booking_date").over(in_order)) > gap_days, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return numbered.groupBy("customer_id", "run").agg(
        F.min("booking_date").alias("first_date"), F.max("booking_date").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("bookings", "hotel_bookings", "flight_bookings", "net_total")]).drop("run")


def value_counts(bookings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value of ``columns`` occurs per batch: one row per batch, column and value.

    These are whole currency units, seats and nights, so a batch has few different values however
    many bookings it has. A batch without any value has one row with a NULL value.
    """
    rows = bookings.select("date_str", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns])).alias("x"))
    return rows.groupBy("date_str", "x.column_name", "x.value").agg(F.count("x.value").alias("rows"))


def value_drift(counts: DataFrame, earlier: int, allowed: float = 0.1) -> DataFrame:
    """Compare each batch's values with those of the ``earlier`` batches before it.

    ``counts`` is the output of ``value_counts`` for all batches. The distance is the largest difference between
    the shares of values up to any number (Kolmogorov-Smirnov). A batch has drifted if it exceeds
    ``allowed`` and what chance alone would give at its size.
    """
    # One row per batch on this side.
    places = counts.select("date_str").distinct().withColumn("place", F.row_number().over(Window.orderBy("date_str")))
    placed = counts.join(F.broadcast(places), "date_str")
    compared = placed.withColumn("target", F.explode(F.sequence(F.col("place"), F.col("place") + earlier)))
    own = F.col("target") == F.col("place")
    sides = compared.groupBy("target", "column_name", "value").agg(F.sum(F.when(own, F.col("rows")).otherwise(0)).alias("own"), F.sum(F.when(own, 0).otherwise(F.col("rows"))).alias("before"))
    group = Window.partitionBy("target", "column_name")
    up_to = group.orderBy(F.asc_nulls_first("value"))
    share = lambda side: F.try_divide(F.sum(side).over(up_to), F.sum(side).over(group))
    found = sides.withColumn("apart", F.abs(share("own") - share("before"))).groupBy("target", "column_name").agg(
        F.sum("own").alias("value_count"), F.sum("before").alias("earlier_count"), F.max("apart").alias("distance"))
    chance = 1.63 / F.sqrt(F.least("value_count", "earlier_count"))
    return found.join(F.broadcast(places), found["target"] == places["place"]).filter(F.col("place") > 1).select(
        "date_str", "column_name", "value_count", "earlier_count", "distance",
        F.coalesce(F.col("distance") > allowed + chance, F.lit(False)).alias("drifted"))


def customer_sketches(bookings: DataFrame) -> DataFrame:
    """A mergeable summary of each batch's different customers, a few kilobytes however many there are."""
    return bookings.groupBy("date_str").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_in(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated number of different customers in each range of ``days`` days ending on ``last_day``.

    ``sketches`` has a ``day`` per batch. Customers who booked on several days of a range count once.
    """
    wanted = ranges.select("last_day", "days").distinct()
    each = wanted.withColumn("day", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")))
    found = each.join(sketches, "day").groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))
    return wanted.join(found, ["last_day", "days"], "left").fillna(0.0, ["customers"])

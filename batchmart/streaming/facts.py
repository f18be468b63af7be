"""The booking fact maintained from both feeds read as streams.

Bookings and customers arrive as files in any order. Each micro-batch of
bookings is reduced to partial sums per (type, customer, batch); each
micro-batch of customers to listing counts per (customer, batch). Both are
mergeable, so the fact of a batch label is recomputed from the partials
whenever either side changes, and equals the aggregate over all files once
everything has arrived, whatever the order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.operators.transforms import keep_positive
from batchmart.schemas import BOOKING_FEED, CUSTOMER_FEED, FACT_KEYS
from batchmart.functions import batch_label
from batchmart.sources.warehouse import Warehouse
from batchmart.streaming.common import read_epochs, run_available, touched, write_epoch

BOOKING_PARTIALS = T.StructType([
    T.StructField("booking_type", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("net", T.LongType()),
    T.StructField("qty", T.LongType()),
])
LISTING_PARTIALS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("listings", T.LongType()),
])


def booking_partials(bookings: DataFrame) -> DataFrame:
    """Partial net and quantity sums per fact key of one micro-batch."""
    return (keep_positive(bookings.withColumn("date_str", batch_label("source_file")))
            .filter(F.col("customer_id").isNotNull())
            .groupBy(*FACT_KEYS)
            .agg(F.sum(F.col("amount").cast("bigint") - F.col("discount")).alias("net"),
                 F.sum(F.col("quantity").cast("bigint")).alias("qty")))


def listing_partials(customers: DataFrame) -> DataFrame:
    """Customer rows per (customer, batch) of one micro-batch."""
    return (customers.withColumn("date_str", batch_label("source_file"))
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "date_str").agg(F.count(F.lit(1)).alias("listings")))


def fact_from_partials(bp: DataFrame, lp: DataFrame) -> DataFrame:
    """Merge partials into fact rows: sums per key, scaled by listing counts."""
    b = bp.groupBy(*FACT_KEYS).agg(F.sum("net").alias("net"), F.sum("qty").alias("qty"))
    c = lp.groupBy("customer_id", "date_str").agg(F.sum("listings").alias("listings"))
    return (b.join(c, ["customer_id", "date_str"])
             .select("booking_type", "customer_id", "date_str",
                     (F.col("net") * F.col("listings")).cast("decimal(18,2)").alias("total_amount_sum"),
                     (F.col("qty") * F.col("listings")).cast("bigint").alias("total_quantity_sum")))


class FactStream:
    """Partial tables and the maintained fact under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact = Warehouse(spark, os.path.join(self.root, "warehouse"))

    def _refresh(self, dates: list[str]) -> None:
        """Recompute the fact partitions of ``dates`` from all partials."""
        if not dates:
            return
        bp = read_epochs(self.spark, self.root, "booking_partials", BOOKING_PARTIALS).filter(
            F.col("date_str").isin(dates))
        lp = read_epochs(self.spark, self.root, "listing_partials", LISTING_PARTIALS).filter(
            F.col("date_str").isin(dates))
        self.fact.replace_fact(fact_from_partials(bp, lp), dates)

    def _on_bookings(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(booking_partials(batch), self.root, "booking_partials", epoch)
        self._refresh(touched(read_epochs(self.spark, self.root, "booking_partials", BOOKING_PARTIALS)
                              .filter(F.col("epoch") == epoch)))

    def _on_customers(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(listing_partials(batch), self.root, "listing_partials", epoch)
        self._refresh(touched(read_epochs(self.spark, self.root, "listing_partials", LISTING_PARTIALS)
                              .filter(F.col("epoch") == epoch)))

    def run(self, booking_source: str, customer_source: str, max_files: int | None = 1) -> None:
        """Process the feed files landed since the last run, bookings then customers."""
        run_available(self.spark, booking_source, BOOKING_FEED,
                      os.path.join(self.root, "_checkpoint_bookings"), self._on_bookings, max_files)
        run_available(self.spark, customer_source, CUSTOMER_FEED,
                      os.path.join(self.root, "_checkpoint_customers"), self._on_customers, max_files)

    def result(self) -> DataFrame:
        return self.fact.read_fact()

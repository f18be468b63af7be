"""Alerts for batches whose second feed does not land in time, from the notification stream.

What is known of each batch is kept as a small table, one row per batch, rewritten by every
micro-batch from the one before. A batch is overdue once the newest notification of any file is later than its
deadline, so the notifications themselves are the clock and a restart cannot miss a deadline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.operators import arrivals as arr
from batchmart.plans.events import JOB_NAME, event_columns
from batchmart.schemas import ARRIVALS
from batchmart.sources.warehouse import Warehouse
from batchmart.streaming.common import read_epochs, run_available, write_epoch

# First landing of each feed; the row without a batch holds the newest notification of all.
KNOWN = T.StructType([T.StructField("batch", T.StringType())] + [T.StructField(c, T.TimestampType()) for c in (*arr.FEEDS, "clock")])


def overdue(known: DataFrame, wait_hours: int) -> DataFrame:
    """Batches of which one feed had not landed ``wait_hours`` after the other, as far as the clock has come."""
    bookings, customers = arr.FEEDS
    first = F.least(*arr.FEEDS)
    clock = known.agg(F.max("clock").alias("now"))  # one row
    late = known.filter("batch IS NOT NULL").select("batch", *arr.FEEDS, first.alias("first_at"), (first + F.make_dt_interval(hours=F.lit(wait_hours))).alias("overdue_at"))
    missing = F.when(F.coalesce(F.col(bookings) > F.col("overdue_at"), F.col(bookings).isNull()), bookings).when(
        F.coalesce(F.col(customers) > F.col("overdue_at"), F.col(customers).isNull()), customers)
    return late.withColumn("missing_feed", missing).crossJoin(F.broadcast(clock)).filter("missing_feed IS NOT NULL AND now > overdue_at").select(
        F.col("batch").alias("date_str"), "missing_feed", "first_at", "overdue_at", F.concat(F.lit("Missing paired file for "), "batch").alias("error"))


class OverdueAlerts:
    """Watches the notifications landing in a folder; progress and alerts are kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse, wait_hours: int = 24):
        self.spark, self.root, self.warehouse, self.wait_hours = spark, root.rstrip("/"), warehouse, wait_hours

    def _known(self, epoch: int) -> DataFrame:
        return read_epochs(self.spark, self.root, "known", KNOWN).filter(F.col("epoch") == epoch).drop("epoch")

    def handle(self, notifications: DataFrame, epoch: int) -> None:
        landed = lambda feed: F.min(F.when(F.col("feed") == feed, F.col("event_time"))).alias(feed)
        new = arr.feed_notifications(notifications).groupBy(F.col("date_str").alias("batch")).agg(*[landed(feed) for feed in arr.FEEDS])
        clock = notifications.agg(F.max("event_time").alias("clock"))
        before = self._known(epoch - 1)
        rows = before.unionByName(new, allowMissingColumns=True).unionByName(clock, allowMissingColumns=True)
        write_epoch(rows.groupBy("batch").agg(*[F.min(feed).alias(feed) for feed in arr.FEEDS], F.max("clock").alias("clock")).coalesce(1), self.root, "known", epoch)
        told = overdue(before, self.wait_hours).select("date_str")
        alerts = overdue(self._known(epoch), self.wait_hours).join(told, "date_str", "left_anti")
        write_epoch(alerts.withColumnRenamed("date_str", "batch").coalesce(1), self.root, "alerts", epoch)
        # A replayed micro-batch repeats its events under the same number, and readers take them once.
        self.warehouse.append_events(self.alerts().filter(F.col("epoch") == epoch).select(
            *event_columns(JOB_NAME, "file_check_failure", F.col("error")), F.lit(epoch).cast("bigint").alias("commit_seq")))

    def run(self, source: str, max_files: int | None = 1) -> None:
        """Process the notifications landed since the last run."""
        run_available(self.spark, source, ARRIVALS, os.path.join(self.root, "_checkpoint"), self.handle, max_files)

    def alerts(self) -> DataFrame:
        """One row per overdue batch so far, with the micro-batch (``epoch``) that raised it."""
        schema = T.StructType.fromDDL("batch string, missing_feed string, first_at timestamp, overdue_at timestamp, error string")
        return read_epochs(self.spark, self.root, "alerts", schema).withColumnRenamed("batch", "date_str")

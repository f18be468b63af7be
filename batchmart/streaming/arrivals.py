"""Arrival tracking: landed-file notifications as a stream, ready batches handed on.

Each micro-batch appends its feed-file notifications to the arrivals table,
recomputes readiness for the batch labels it touched, and hands batches that
became ready to ``on_ready`` exactly once (a replayed micro-batch recomputes
the same hand-off, because it only compares with earlier epochs).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.operators import arrivals as arr
from batchmart.schemas import ARRIVALS
from batchmart.streaming.common import read_epochs, run_available, touched, write_epoch

NOTES = T.StructType(ARRIVALS.fields + [T.StructField("feed", T.StringType()),
                                        T.StructField("date_str", T.StringType())])
READY = T.StructType([
    T.StructField("date_str", T.StringType()),
    T.StructField("booking_files", T.LongType()),
    T.StructField("customer_files", T.LongType()),
    T.StructField("ready", T.BooleanType()),
    T.StructField("ready_at", T.TimestampType()),
])


class ArrivalTracker:
    """Arrivals table and ready-batch hand-off kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 on_ready: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_ready = on_ready

    def notes(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, self.root, "arrivals", NOTES, before)

    def handed(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, self.root, "handoff", READY, before)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        notes = arr.feed_notifications(batch).select(*NOTES.names)
        write_epoch(notes, self.root, "arrivals", epoch)
        dates = touched(self.notes().filter(F.col("epoch") == epoch))
        if not dates:
            write_epoch(self.spark.createDataFrame([], READY), self.root, "handoff", epoch)
            return
        ready = arr.readiness(self.notes(before=epoch + 1).filter(F.col("date_str").isin(dates)).drop("epoch"))
        new = (ready.filter(F.col("ready"))
                    .join(self.handed(before=epoch).select("date_str"), "date_str", "left_anti"))
        write_epoch(new.select(*READY.names), self.root, "handoff", epoch)
        if self.on_ready is not None:
            self.on_ready(self.handed().filter(F.col("epoch") == epoch).drop("epoch"), epoch)

    def run(self, source: str, max_files: int | None = 1) -> None:
        """Process notifications landed in ``source`` since the last run."""
        run_available(self.spark, source, ARRIVALS, os.path.join(self.root, "_checkpoint"),
                      self.handle, max_files)

    def readiness(self) -> DataFrame:
        """Per batch label: files per feed, ready flag and ready time, from the arrivals table."""
        return arr.readiness(self.notes().drop("epoch"))

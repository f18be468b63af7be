"""Loads started by file notifications, each batch when its second feed lands.

The arrival tracker hands over every batch once. Its load checks the ledger
first, so a micro-batch that is replayed after a stop loads nothing twice. What
became of each notification follows from the arrivals table and the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmart.operators import arrivals as arr
from batchmart.plans import admission
from batchmart.plans.events import JOB_NAME, event_columns
from batchmart.plans.load import run_load
from batchmart.sources.warehouse import Warehouse
from batchmart.streaming.arrivals import ArrivalTracker

WAITING = "waiting"


class ArrivalLoads:
    """Loads from ``tables_dir`` into ``warehouse``; the stream's progress is kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables_dir: str, warehouse: Warehouse):
        self.spark, self.tables_dir, self.warehouse = spark, tables_dir, warehouse
        self.tracker = ArrivalTracker(spark, os.path.join(root, "arrivals"), self._load)

    def run(self, arrival_source: str, max_files: int | None = 1) -> None:
        """Process the notifications landed since the last run."""
        self.tracker.run(arrival_source, max_files)

    def _load(self, ready: DataFrame, epoch: int) -> None:
        decisions = arr.launches(self.tracker.notes().drop("epoch"))
        batches = arr.launch_order(decisions.join(ready.select("date_str"), "date_str", "left_semi"))
        if batches:
            run_load(self.spark, self.tables_dir, self.warehouse, batches=batches)
        self._report_repeats(epoch)

    def _report_repeats(self, epoch: int) -> None:
        """An event for every further launch of a batch, which its load has refused."""
        new = self.tracker.notes().filter(F.col("epoch") == epoch).select("event_id")
        repeats = self._attempts().filter((F.col("attempt") > 1) & F.col("launch")).join(new, "event_id", "left_semi")
        text = F.concat(F.lit("Notification "), "event_id", F.lit(": batch "), "date_str", F.lit(" is "), "outcome")
        for outcome, kind in ((admission.ALREADY_PROCESSED, "checkpoint_failure"), (admission.REJECTED, "data_quality_failure")):
            self.warehouse.append_events(repeats.filter(F.col("outcome") == outcome).select(
                *event_columns(JOB_NAME, kind, text), F.lit(None).cast("bigint").alias("commit_seq")))

    def _attempts(self) -> DataFrame:
        """Every notification with the number of launches of its batch so far, and its outcome."""
        so_far = Window.partitionBy("date_str").orderBy("event_time", "event_id")
        launches = arr.launches(self.tracker.notes().drop("epoch")).withColumn("attempt", F.sum(F.col("launch").cast("int")).over(so_far))
        # Rows without a commit were in the ledger before any of these loads.
        ledger = self.warehouse.read_ledger().groupBy("date_str").agg(F.min(F.coalesce("commit_seq", F.lit(0))).alias("commit"))
        outcome = (F.when(~F.col("launch"), WAITING).when(F.col("commit").isNull(), admission.REJECTED)
                    .when((F.col("commit") > 0) & (F.col("attempt") == 1), admission.LOADED).otherwise(admission.ALREADY_PROCESSED))
        return launches.join(ledger, "date_str", "left").withColumn("outcome", outcome)

    def outcomes(self) -> DataFrame:
        """One row per notification: event_id, date_str, outcome and, if it loaded its batch, the load's number."""
        attempts = self._attempts()
        # One row per loaded batch, so a single window task stays small.
        loads = attempts.filter(F.col("outcome") == admission.LOADED).select(
            "event_id", F.row_number().over(Window.orderBy("event_time", "event_id")).cast("bigint").alias("load_number"))
        return attempts.join(loads, "event_id", "left").select("event_id", "date_str", "outcome", "load_number")

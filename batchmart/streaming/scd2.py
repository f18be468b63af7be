"""Complete SCD2 merges applied as batches become ready, in arrival order.

The arrival tracker hands over batches the moment both feeds have landed.
Each hand-off admits the batches that are not in the ledger and pass the
quality gate, folds their customer rows into the latest dimension version in
(ready_at, date_str) order, and writes the result as the version of that
micro-batch (only open versions are rewritten). A late older batch is
therefore applied after newer ones, as an arrival-driven load applies it. The
ledger names the version last, so a replayed micro-batch is either skipped or
starts again from the version before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import merge as mg
from batchmart.operators import quality as q
from batchmart.plans.feeds import bookings, customers
from batchmart.plans.quality import customers_checked
from batchmart.rules import BOOKING_RULES, CUSTOMER_RULES
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import SPEC, Warehouse
from batchmart.streaming.arrivals import ArrivalTracker


class ArrivalOrderLoader:
    """Dimension versions per micro-batch under ``root``, from feeds in ``tables_dir``."""

    def __init__(self, spark: SparkSession, root: str, tables_dir: str, mode: str = mg.COMPLETE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables_dir = tables_dir
        self.mode = mode
        self.tracker = ArrivalTracker(spark, os.path.join(self.root, "arrivals"), self.apply)
        self.warehouse = Warehouse(spark, os.path.join(self.root, "warehouse"))
        self.warehouse.initialize(None, Tables(spark, tables_dir).customer_dim, None)

    def admitted(self, ready: DataFrame) -> DataFrame:
        """Ready batches not in the ledger that pass the quality gate."""
        t = Tables(self.spark, self.tables_dir)
        dates = [r[0] for r in ready.select("date_str").collect()]
        fresh = ready.join(t.processed_ledger.select("date_str"), "date_str", "left_anti")
        b = bookings(self.spark, self.tables_dir).filter(F.col("date_str").isin(dates))
        c = customers_checked(self.spark, self.tables_dir).filter(F.col("date_str").isin(dates))
        gate = q.gate(q.evaluate(ready.select("date_str"), [
            (BOOKING_RULES, q.profile(b, BOOKING_RULES)), (CUSTOMER_RULES, q.profile(c, CUSTOMER_RULES))]))
        return fresh.join(gate.filter(F.col("passed")).select("date_str"), "date_str", "left_semi")

    def apply(self, ready: DataFrame, epoch: int) -> None:
        if self.warehouse.read_ledger().filter(F.col("commit_seq") == epoch + 1).take(1):
            return  # a replay of a micro-batch that had been committed
        dates = [r[0] for r in self.admitted(ready).orderBy("ready_at", "date_str").select("date_str").collect()]
        if not dates:
            return
        incoming = (customers(self.spark, self.tables_dir).filter(F.col("date_str").isin(dates))
                    .withColumn("valid_from", parse_day("valid_from")))
        place = F.array_position(F.lit(dates), F.col("date_str"))  # rather than a join, which would repeat the quality gate
        base = self.warehouse.current_dimension_version()
        merged = mg.scd2_merge(self.warehouse.read_dimension(base, open_only=True), incoming,
                               place, F.col("date_str"), SPEC, self.mode)
        version = self.warehouse.write_dimension(merged, self.warehouse.new_dimension_version(epoch + 1))
        # A row per batch, from which the version after each one reads back.
        self.warehouse.commit(dates, epoch + 1, version)

    def run(self, arrival_source: str, max_files: int | None = 1) -> None:
        self.tracker.run(arrival_source, max_files)

    def result(self) -> DataFrame:
        return self.warehouse.read_dimension(self.warehouse.current_dimension_version()).select(*SPEC.columns)

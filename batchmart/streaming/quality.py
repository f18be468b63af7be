"""The per-batch quality report computed incrementally while files stream in.

Three streams feed it: notifications (which batches are expected), bookings
files and customers files. Each micro-batch stores additive counters and the
key values it saw; after it, the report of every batch label it touched is
recomputed from all partials, so a batch's report is revised as its files
arrive and ends equal to the report over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.functions import batch_label, parse_day
from batchmart.operators import arrivals as arr
from batchmart.operators import quality as q
from batchmart.rules import BOOKING_RULES, CUSTOMER_RULES
from batchmart.schemas import ARRIVALS, BOOKING_FEED, CUSTOMER_FEED
from batchmart.streaming.common import read_epochs, run_available, touched, write_epoch

EXPECTED = T.StructType([T.StructField("feed", T.StringType()), T.StructField("date_str", T.StringType())])
KEYS = T.StructType([T.StructField("date_str", T.StringType()), T.StructField("key", T.LongType()),
                     T.StructField("n", T.LongType())])
REPORT = T.StructType([
    T.StructField("date_str", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("ordinal", T.IntegerType()), T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("violations", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("passed", T.BooleanType()),
    T.StructField("message", T.StringType()),
])


def _bookings(batch: DataFrame) -> DataFrame:
    return batch.withColumn("date_str", batch_label("source_file"))


def _customers(batch: DataFrame) -> DataFrame:
    return batch.withColumns({"date_str": batch_label("source_file"),
                              "valid_from": parse_day("valid_from"), "valid_to": parse_day("valid_to")})


class QualityStream:
    """Partial counters and the revised report under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {rules.feed: self._empty_counters(rules) for rules in (BOOKING_RULES, CUSTOMER_RULES)}

    def _report_path(self) -> str:
        return os.path.join(self.root, "report")

    def _refresh(self, dates: list[str]) -> None:
        if not dates:
            return
        expected = read_epochs(self.spark, self.root, "expected", EXPECTED).filter(F.col("date_str").isin(dates))
        profiles = []
        for rules, name in ((BOOKING_RULES, "bookings"), (CUSTOMER_RULES, "customers")):
            parts = read_epochs(self.spark, self.root, f"{name}_counters", self.schemas[name]).drop("epoch")
            keys = read_epochs(self.spark, self.root, f"{name}_keys", KEYS).drop("epoch")
            parts = parts.filter(F.col("date_str").isin(dates))
            keys = keys.filter(F.col("date_str").isin(dates))
            profiles.append((rules, q.merged_profile(parts, keys, rules)))
        report = q.report(q.evaluate(expected.select("date_str").distinct(), profiles))
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("date_str").parquet(self._report_path()))

    def _empty_counters(self, rules: q.FeedRules) -> T.StructType:
        """Schema of a feed's partial counters (known before any file arrives)."""
        probe = self.spark.createDataFrame([], BOOKING_FEED if rules.feed == "bookings" else CUSTOMER_FEED)
        prepared = _bookings(probe) if rules.feed == "bookings" else _customers(probe)
        return q.partial_profile(prepared, rules).schema

    def _on_feed(self, name: str, rules: q.FeedRules, prepare):
        def handle(batch: DataFrame, epoch: int) -> None:
            rows = prepare(batch)
            counters = q.partial_profile(rows, rules)
            write_epoch(counters, self.root, f"{name}_counters", epoch)
            write_epoch(q.key_partials(rows, rules), self.root, f"{name}_keys", epoch)
            self._refresh(touched(read_epochs(self.spark, self.root, f"{name}_counters", counters.schema)
                                  .filter(F.col("epoch") == epoch)))
        return handle

    def _on_arrivals(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(arr.feed_files(batch).select("feed", "date_str").distinct(), self.root, "expected", epoch)
        self._refresh(touched(read_epochs(self.spark, self.root, "expected", EXPECTED)
                              .filter(F.col("epoch") == epoch)))

    def run(self, arrival_source: str, booking_source: str, customer_source: str,
            max_files: int | None = 1) -> None:
        """Process files landed since the last run on all three streams."""
        run_available(self.spark, arrival_source, ARRIVALS, os.path.join(self.root, "_cp_arrivals"),
                      self._on_arrivals, max_files)
        run_available(self.spark, booking_source, BOOKING_FEED, os.path.join(self.root, "_cp_bookings"),
                      self._on_feed("bookings", BOOKING_RULES, _bookings), max_files)
        run_available(self.spark, customer_source, CUSTOMER_FEED, os.path.join(self.root, "_cp_customers"),
                      self._on_feed("customers", CUSTOMER_RULES, _customers), max_files)

    def result(self) -> DataFrame:
        return self.spark.read.schema(REPORT).parquet(self._report_path()).select(*REPORT.names)

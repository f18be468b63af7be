"""Feed views shared by the jobs: both feeds with their batch label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.operators.arrivals import feed_files
from batchmart.operators.transforms import with_batch
from batchmart.sources.tables import Tables


def bookings(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """booking_feed with ``date_str`` taken from each row's source file."""
    return with_batch(Tables.of(spark, tables).booking_feed)


def customers(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """customer_feed with ``date_str`` taken from each row's source file."""
    return with_batch(Tables.of(spark, tables).customer_feed)


def landed_files(arrivals: DataFrame, batches: Sequence[str]) -> dict[str, list[str]]:
    """Names of the feed files that landed for each of ``batches``."""
    found: dict[str, list[str]] = {}
    for file in feed_files(arrivals).filter(F.col("date_str").isin(list(batches))).collect():
        found.setdefault(file["date_str"], []).append(file["object_key"])
    return found


def rows_of(files: dict[str, list[str]], batches: Sequence[str]) -> Column:
    """Condition on the feed rows of ``batches``.

    The scan tests it on a Parquet file's statistics, so files of other batches are
    skipped. It stays one expression however many batches there are.
    """
    return F.col("source_file").isin([name for d in batches for name in files.get(d, [])])

"""Read the load's tables from a folder of Parquet files by declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from batchmart.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored Parquet table by path, with a declared schema if given.

    The declared schema fixes column types without a discovery pass over the
    data; the scan still prunes columns and pushes filters to Parquet.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """The input tables of one environment, read lazily from ``root``.

    ``root`` holds one ``<name>.parquet`` per table. Nothing is read until a
    table is used, and every use is a fresh lazy scan. ``given`` names tables
    that are taken from DataFrames instead, such as feeds read from CSV files.
    """

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = given or {}

    @classmethod
    def of(cls, spark: SparkSession, source: str | Tables) -> Tables:
        """The tables of a folder, or ``source`` itself if it is tables already."""
        return source if isinstance(source, Tables) else cls(spark, source)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS.get(name))

    @property
    def booking_feed(self) -> DataFrame:
        return self.read("booking_feed")

    @property
    def customer_feed(self) -> DataFrame:
        return self.read("customer_feed")

    @property
    def customer_dim(self) -> DataFrame:
        return self.read("customer_dim")

    @property
    def fact_prior(self) -> DataFrame:
        return self.read("fact_prior")

    @property
    def processed_ledger(self) -> DataFrame:
        return self.read("processed_ledger")

    @property
    def file_arrivals(self) -> DataFrame:
        return self.read("file_arrivals")

"""Read feed batches delivered as headed CSV files.

Files are comma-separated with a header and '"' quoting (quotes doubled
inside values). The batch label comes from each file's own path through the
``_metadata.file_path`` column, so many batches are read in one scan.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.functions import batch_label, parse_day


def read_feed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
              multiline: bool = False, infer: bool = False, landing: str | None = None) -> DataFrame:
    """Read CSV feed files and add ``date_str`` from each file's path.

    With a declared ``schema`` no inference pass runs. ``infer=True`` infers
    types from the text instead (one extra pass over the files).
    ``multiline`` allows quoted values that span lines; such files cannot be
    split, so a batch should arrive as several files for parallelism.
    Leading and trailing spaces are kept, and empty fields read as NULL.
    ``landing`` adds ``source_file``, each file's path below that folder.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.csv(paths)
    path = F.col("_metadata.file_path")
    added = {"date_str": batch_label(path)}
    if landing is not None:
        added["source_file"] = _below(landing)
    return df.withColumns(added)


def headers(spark: SparkSession, landing: str, keys: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Column names in the first line of every file, found in one pass over all files."""
    lines = spark.read.text([f"{landing}/{key}" for key in keys]).select(
        _below(landing).alias("key"), F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"), "value")
    first = lines.groupBy("key").agg(F.min_by("value", "place").alias("line")).collect()
    return {row["key"]: tuple(next(csv.reader([row["line"]]))) for row in first}


def _below(landing: str) -> Column:
    """Path of each row's file below the landing folder."""
    folder = re.sub(r"^\w+:(//[^/]*)?", "", landing).rstrip("/") + "/"
    return F.substring_index(F.col("_metadata.file_path"), folder, -1)


def read_landed(spark: SparkSession, landing: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Feed rows of the files ``keys`` below ``landing``, with the columns of ``schema``.

    Each file's own header says which column stands where; a column that it
    lacks is NULL, as is empty text. Values may span lines.
    """
    if not keys:
        return spark.createDataFrame([], schema)
    found = headers(spark, landing, keys)
    out = [spark.createDataFrame([], schema)]
    for columns in sorted(set(found.values())):
        declared = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in columns])
        files = [f"{landing}/{key}" for key, names in found.items() if names == columns]
        rows = read_feed(spark, files, declared, multiline=True, landing=landing)
        out.append(rows.select(*[_value(rows, field) for field in schema]))
    return reduce(DataFrame.unionByName, out)


def _value(rows: DataFrame, field: T.StructField) -> Column:
    value = F.col(field.name) if field.name in rows.columns else F.lit(None).cast(field.dataType)
    return (F.nullif(value, F.lit("")) if field.dataType == T.StringType() else value).alias(field.name)


BOOKING_TYPES = {
    "booking_id": "bigint", "customer_id": "bigint", "booking_date": "date", "amount": "int",
    "booking_type": "string", "quantity": "int", "discount": "int", "booking_status": "string",
    "hotel_name": "string", "flight_number": "string",
}

CUSTOMER_TEXT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
])


def read_bookings_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Bookings CSV with inferred types, widened to the load's column types."""
    df = read_feed(spark, paths, infer=True, multiline=True)
    cols = [F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in BOOKING_TYPES.items()]
    return df.select(*cols, "date_str")


def read_customers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Customers CSV with declared columns; validity text parsed, bad text NULL."""
    df = read_feed(spark, paths, CUSTOMER_TEXT, multiline=True)
    return df.withColumns({"valid_from": parse_day("valid_from"), "valid_to": parse_day("valid_to")})

"""Shared pieces of the streaming jobs: epoch-partitioned sinks and runners."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.sources.warehouse import _exists


def write_epoch(df: DataFrame, root: str, name: str, epoch: int) -> None:
    """Write one micro-batch's rows to ``<root>/<name>/epoch=<epoch>`` (replaces a replay).

    Rows are further partitioned by ``date_str`` when present, so a refresh
    of a few batch labels prunes to their folders in every epoch instead of
    scanning all partials written so far.
    """
    writer = df.write.mode("overwrite")
    if "date_str" in df.columns:
        writer = writer.partitionBy("date_str")
    writer.parquet(os.path.join(root, name, f"epoch={epoch}"))


def read_epochs(spark: SparkSession, root: str, name: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """All epochs of a partial table (optionally only those before ``before``).

    The declared schema types ``date_str`` as text, so partition values are
    never read back as dates.
    """
    path = os.path.join(root, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("epoch", T.LongType())]))
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])).parquet(path)
    return df if before is None else df.filter(F.col("epoch") < before)


def run_available(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], max_files: int | None = 1) -> None:
    """Process every file now in ``source`` and stop (``availableNow``).

    Files are taken in arrival order, ``max_files`` per micro-batch. The
    checkpoint records progress, so the next call continues with new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def touched(df: DataFrame, col: str = "date_str") -> list[str]:
    """Distinct batch labels of one micro-batch (bounded by the files it holds)."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]

"""Which batches a load takes: pairing, ledger check and quality gate, in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.operators import arrivals as arr
from batchmart.operators import quality as q
from batchmart.plans.feeds import landed_files, rows_of
from batchmart.plans.quality import evaluated
from batchmart.sources.tables import Tables

UNPAIRED = "unpaired"
ALREADY_PROCESSED = "already_processed"
REJECTED = "rejected"
LOADED = "loaded"


def admit(paired: DataFrame, ledger: DataFrame | None, gate: DataFrame,
          reprocess: Sequence[str] = ()) -> DataFrame:
    """Status of every batch of feed files, checks taken in the load's order.

    'unpaired' if a feed has no file; else 'already_processed' if the ledger
    lists it (unless named in ``reprocess``); else 'rejected' if the quality
    gate fails, with the first failing check; else 'loaded'.
    """
    out = paired.select("date_str", "ready")
    if ledger is not None:
        done = ledger.select("date_str").distinct().withColumn("_done", F.lit(True))
        if reprocess:
            done = done.filter(~F.col("date_str").isin(list(reprocess)))
        out = out.join(done, "date_str", "left")
    else:
        out = out.withColumn("_done", F.lit(None).cast("boolean"))
    out = out.join(gate.withColumnRenamed("passed", "_passed"), "date_str", "left")
    status = (F.when(~F.col("ready"), F.lit(UNPAIRED))
               .when(F.coalesce("_done", F.lit(False)), F.lit(ALREADY_PROCESSED))
               .when(~F.col("_passed"), F.lit(REJECTED))
               .otherwise(F.lit(LOADED)))
    rejected = status == F.lit(REJECTED)
    return out.select("date_str", status.alias("status"),
                      F.when(rejected, F.col("failed_ordinal")).alias("failed_ordinal"),
                      F.when(rejected, F.col("message")).alias("message"))


def batch_status(spark: SparkSession, tables_dir: str, ledger: DataFrame | None = None,
                 reprocess: Sequence[str] = ()) -> DataFrame:
    """Admission status of every batch of feed files in ``tables_dir``; only files of pending batches are read."""
    t = Tables(spark, tables_dir)
    if ledger is None:
        ledger = t.processed_ledger
    paired = arr.pair(t.file_arrivals)
    waiting = arr.pending(paired, ledger, reprocess)
    to_check = sorted(r[0] for r in waiting.collect())
    rows = rows_of(landed_files(t.file_arrivals, to_check), to_check)
    return admit(paired, ledger, q.gate(evaluated(spark, t, waiting, rows)), reprocess)


def loadable(spark: SparkSession, tables_dir: str, ledger: DataFrame | None = None,
             reprocess: Sequence[str] = ()) -> DataFrame:
    """Batches the load takes: ready, not yet loaded (or forced back), passing the gate."""
    return (batch_status(spark, tables_dir, ledger, reprocess)
            .filter(F.col("status") == F.lit(LOADED)).select("date_str"))

"""Recovery drill: stop the daily load at each step, resume, compare.

A load that writes three tables without a transaction must be safe to start
again after stopping anywhere. The drill runs the load against a fresh
warehouse, stopping it at each named step in turn (each time resuming from
the tables as left behind), then lets a last run finish. The final tables
must equal those of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchmart.plans import load

# Before any write, during the fact write, between fact and dimension, between
# dimension and ledger, and during the ledger write.
STOP_POINTS = ("fact", "fact:publish", "dimension", "ledger", "ledger:verify")


class StopRequested(RuntimeError):
    """Raised by the drill's step hook to stop a run at a chosen step."""


def _stop_at(point: str):
    def hook(step: str) -> None:
        if step == point:
            raise StopRequested(point)
    return hook


def drill(spark: SparkSession, tables_dir: str, stops: Sequence[str] = STOP_POINTS,
          warehouse=None):
    """Run the load once per stop point, stopping there, then to completion."""
    wh = warehouse or load.new_warehouse(spark, tables_dir, "recovery")
    stopped = []
    for point in stops:
        try:
            load.run_load(spark, tables_dir, wh, on_step=_stop_at(point))
        except StopRequested:
            stopped.append(point)
    load.run_load(spark, tables_dir, wh)
    return wh, stopped


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after a load stopped and resumed at every step."""
    wh, _ = drill(spark, tables_dir)
    return load.ledger_after_load(wh)

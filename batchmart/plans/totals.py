"""Monthly totals of the fact, kept current from the rows that each load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.plans.load import DAILY_LOAD_FACT_TABLE_SQL, REPROCESS, REPROCESS_BATCH_SQL, new_warehouse, run_load
from batchmart.schemas import FACT_KEYS
from batchmart.sources.warehouse import Warehouse, _exists

TOTALS = "month string, booking_type string, net_total decimal(28,2), amounts bigint, quantity_total bigint, fact_rows bigint"
GROUP = ["month", "booking_type"]


class MonthlyTotals:
    """Totals per month and booking type, and the fact changes they were made from.

    Every write to the fact gives one set of changes and one small totals table, both named by the
    write's number. A run that stops in between is completed by the next ``refresh``, and none counts twice.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark

    def _path(self, kind: str, write: int) -> str:
        return self.warehouse.path("monthly", kind, f"write={write}")

    def _last(self) -> int | None:
        """The newest write whose totals are complete."""
        return next((w for w in reversed(self.warehouse.fact_writes()) if _exists(self.spark, f"{self._path('totals', w)}/_SUCCESS")), None)

    def _stored(self) -> DataFrame:
        last = self._last()
        return self.spark.createDataFrame([], TOTALS) if last is None else self.spark.read.schema(TOTALS).parquet(self._path("totals", last))

    def refresh(self) -> None:
        """Take in every write to the fact since the last refresh, reading only the partitions it replaced."""
        last = self._last()
        for write in self.warehouse.fact_writes():
            if last is None or write > last:
                self._changes(write).write.mode("overwrite").parquet(self._path("changes", write))
                changes = self.spark.read.parquet(self._path("changes", write))
                self._added(self._stored(), changes).coalesce(1).write.mode("overwrite").parquet(self._path("totals", write))

    def _changes(self, write: int) -> DataFrame:
        """Old and new values of the fact rows that differ; ``was`` and ``is`` are NULL where there is no such row."""
        before, after = self.warehouse.fact_before_and_after(write)
        value = F.struct("total_amount_sum", "total_quantity_sum")
        sides = before.select(*FACT_KEYS, value.alias("was"), F.lit(None).cast("struct<total_amount_sum:decimal(18,2),total_quantity_sum:bigint>").alias("is")).unionByName(
            after.select(*FACT_KEYS, F.lit(None).cast("struct<total_amount_sum:decimal(18,2),total_quantity_sum:bigint>").alias("was"), value.alias("is")))
        return sides.groupBy(*FACT_KEYS).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("was", "is")]).filter(~F.col("was").eqNullSafe(F.col("is")))

    def _added(self, totals: DataFrame, changes: DataFrame) -> DataFrame:
        def signed(side: str, sign: int) -> DataFrame:
            amount, quantity = F.col(f"{side}.total_amount_sum"), F.col(f"{side}.total_quantity_sum")
            return changes.filter(F.col(side).isNotNull()).select(
                F.substring("date_str", 1, 7).alias("month"), "booking_type", (amount * sign).cast("decimal(28,2)").alias("net_total"),
                (amount.isNotNull().cast("bigint") * sign).alias("amounts"), (quantity * sign).alias("quantity_total"), F.lit(sign).cast("bigint").alias("fact_rows"))

        every = totals.unionByName(signed("was", -1)).unionByName(signed("is", 1)).groupBy(*GROUP).agg(
            *[F.sum(c).alias(c) for c in ("net_total", "amounts", "quantity_total", "fact_rows")]).filter("fact_rows > 0")
        # Without any amount the total is NULL, as it would be if taken afresh.
        return every.select(*GROUP, F.when(F.col("amounts") > 0, F.col("net_total")).cast("decimal(28,2)").alias("net_total"), "amounts", "quantity_total", "fact_rows")

    def read(self) -> DataFrame:
        return self._stored().drop("amounts")


TOTALS_FROM_CHANGES_SQL = f"""
WITH r AS ({REPROCESS_BATCH_SQL}), f AS (
  SELECT * FROM ({DAILY_LOAD_FACT_TABLE_SQL}) x WHERE date_str NOT IN ('2025-05-02', '2025-05-03') UNION ALL SELECT * FROM r
)
SELECT substr(date_str, 1, 7) AS month, booking_type, CAST(SUM(total_amount_sum) AS DECIMAL(28, 2)) AS net_total,
       CAST(SUM(total_quantity_sum) AS BIGINT) AS quantity_total, COUNT(*) AS fact_rows
FROM f GROUP BY ALL
"""


def totals_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals after the daily load and the reprocessing of two batches, updated after each."""
    wh = new_warehouse(spark, tables_dir, "totals")
    totals = MonthlyTotals(wh)
    totals.refresh()
    run_load(spark, tables_dir, wh)
    totals.refresh()
    run_load(spark, tables_dir, wh, reprocess=REPROCESS, batches=REPROCESS)
    totals.refresh()
    return totals.read()

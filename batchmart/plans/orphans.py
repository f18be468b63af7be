"""Bookings that a load dropped for lack of a customer, put into the fact once the customer is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.operators import transforms as tr
from batchmart.plans.feeds import bookings, customers, landed_files, rows_of
from batchmart.plans.load import DAILY_LOAD_SQL, new_warehouse, run_load
from batchmart.plans.merges import latest_dimension
from batchmart.plans.sql_snippets import BOOKINGS, CUSTOMERS
from batchmart.schemas import FACT
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import Warehouse


def recover(spark: SparkSession, tables: str | Tables, warehouse: Warehouse) -> DataFrame:
    """Upsert the orphaned bookings of loaded batches whose customer the dimension now has.

    Bookings are added up per customer, type and batch before they meet the customers, so one with very many
    bookings is a few rows. Those of customers still unknown are listed in the quality output
    'orphans', for a later run. Running it again changes nothing. Returns the rows put into the fact.
    """
    t = Tables.of(spark, tables)
    loaded = sorted({r[0] for r in warehouse.read_ledger().filter("commit_seq IS NOT NULL").select("date_str").collect()})
    rows = rows_of(landed_files(t.file_arrivals, loaded), loaded)
    listed = customers(spark, t).filter(rows).select("customer_id", "date_str").distinct()
    groups = tr.booking_groups(bookings(spark, t).filter(rows)).filter("customer_id IS NOT NULL AND positive > 0")
    orphans = groups.join(listed, ["customer_id", "date_str"], "left_anti")
    known = latest_dimension(warehouse).select("customer_id", F.lit(True).alias("known")).distinct()
    found = warehouse.stage(orphans.join(known, "customer_id", "left").select(
        "booking_type", "customer_id", "date_str", F.col("net").cast("decimal(18,2)").alias("total_amount_sum"),
        F.col("qty").alias("total_quantity_sum"), F.coalesce("known", F.lit(False)).alias("known")), "orphans")
    warehouse.write_quality("orphans", found.filter("NOT known").drop("known"))
    recovered = found.filter("known").select(*FACT.names)
    warehouse.upsert_fact(recovered, sorted(r[0] for r in recovered.select("date_str").distinct().collect()))
    return recovered


# The dimension's customers after the load: those it had, and all listed in loaded batches.
RECOVER_ORPHAN_BOOKINGS_SQL = f"""
WITH st AS ({DAILY_LOAD_SQL}), l AS (SELECT date_str FROM st WHERE status = 'loaded'),
c AS (SELECT customer_id, date_str FROM {CUSTOMERS} x WHERE date_str IN (SELECT date_str FROM l)),
k AS (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM c)
SELECT booking_type, customer_id, date_str, CAST(SUM(amount - discount) AS DECIMAL(18, 2)) AS total_amount_sum,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sum
FROM {BOOKINGS} b
WHERE date_str IN (SELECT date_str FROM l) AND quantity > 0 AND customer_id IN (SELECT customer_id FROM k WHERE customer_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = b.customer_id AND c.date_str = b.date_str)
GROUP BY ALL
"""


def recover_orphan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows gained after the daily load from bookings it had dropped."""
    wh = new_warehouse(spark, tables_dir, "orphans")
    run_load(spark, tables_dir, wh)
    return recover(spark, tables_dir, wh)

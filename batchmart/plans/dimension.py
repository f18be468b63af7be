"""Jobs over the customer dimension as stored: scans, snapshots, anomalies."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession


from batchmart.functions import parse_day
from batchmart.operators import history
from batchmart.plans.feeds import customers
from batchmart.plans.sql_snippets import CUSTOMERS, day
from batchmart.schemas import DIMENSION, TRACKED_COLUMNS
from batchmart.sources.tables import Tables, read_table

TABLE_SCAN_SQL = "SELECT * FROM customer_dim"


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension read by path with its declared schema, unchanged."""
    return read_table(spark, Tables(spark, tables_dir).path("customer_dim"), DIMENSION)


CURRENT_VERSIONS_SQL = "SELECT * FROM customer_dim WHERE valid_to = DATE '9999-12-31'"


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rows of the dimension; the filter is pushed to the Parquet scan."""
    return history.current(Tables(spark, tables_dir).customer_dim)


DIMENSION_STATS_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE valid_to = DATE '9999-12-31') AS open_rows,
       COUNT(*) FILTER (WHERE valid_to = valid_from) AS empty_intervals,
       COUNT(*) FILTER (WHERE valid_to < valid_from) AS inverted_intervals,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM customer_dim
         WHERE valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL
         GROUP BY customer_id HAVING COUNT(*) > 1)) AS keys_multi_open
FROM customer_dim
"""


def dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, open, empty, inverted and multi-open counts of the dimension."""
    return history.stats(Tables(spark, tables_dir).customer_dim)


INTERVAL_ANOMALIES_SQL = """
SELECT customer_id, valid_from, valid_to, 'empty' AS anomaly FROM customer_dim WHERE valid_to = valid_from
UNION ALL
SELECT customer_id, valid_from, valid_to, 'inverted' FROM customer_dim WHERE valid_to < valid_from
UNION ALL
SELECT customer_id, valid_from, valid_to, 'multi_open' FROM customer_dim
WHERE valid_to = DATE '9999-12-31' AND customer_id IN (
  SELECT customer_id FROM customer_dim WHERE valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL
  GROUP BY customer_id HAVING COUNT(*) > 1)
"""


def interval_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with empty or inverted intervals and keys with several open rows."""
    return history.anomalies(Tables(spark, tables_dir).customer_dim)


AS_OF_DAY = datetime.date(2025, 4, 15)

DIMENSION_AS_OF_SQL = """
SELECT * FROM customer_dim WHERE valid_from <= DATE '2025-04-15' AND DATE '2025-04-15' < valid_to
"""


def dimension_as_of(spark: SparkSession, tables_dir: str, as_of: datetime.date = AS_OF_DAY) -> DataFrame:
    """The dimension as valid on ``as_of`` (half-open intervals)."""
    return history.as_of(Tables(spark, tables_dir).customer_dim, as_of)


BOOKING_CUSTOMER_AS_OF_SQL = """
SELECT b.source_file, b.booking_id, b.customer_id, b.booking_date, d.customer_name, d.valid_from, d.valid_to
FROM booking_feed b LEFT JOIN customer_dim d
  ON b.customer_id = d.customer_id AND d.valid_from <= b.booking_date AND b.booking_date < d.valid_to
"""


def booking_customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking with the customer version valid on its booking date."""
    t = Tables(spark, tables_dir)
    facts = t.booking_feed.select("source_file", "booking_id", "customer_id", "booking_date")
    return history.attach_as_of(facts, t.customer_dim, "customer_id", "booking_date",
                                ["customer_name", "valid_from", "valid_to"])


DETECT_CHANGES_SQL = f"""
WITH c AS (
  SELECT date_str, customer_id, customer_name, customer_address, phone_number, email,
         {day('valid_from')} AS valid_from FROM {CUSTOMERS} x
), o AS (SELECT * FROM customer_dim WHERE valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL)
SELECT c.date_str, c.customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'new'
            WHEN COALESCE(c.customer_name <> o.customer_name, FALSE)
              OR COALESCE(c.customer_address <> o.customer_address, FALSE)
              OR COALESCE(c.phone_number <> o.phone_number, FALSE)
              OR COALESCE(c.email <> o.email, FALSE)
              OR COALESCE(c.valid_from <> o.valid_from, FALSE) THEN 'changed' ELSE 'unchanged' END AS label_ref,
       CASE WHEN o.customer_id IS NULL THEN 'new'
            WHEN c.customer_name IS DISTINCT FROM o.customer_name
              OR c.customer_address IS DISTINCT FROM o.customer_address
              OR c.phone_number IS DISTINCT FROM o.phone_number
              OR c.email IS DISTINCT FROM o.email
              OR c.valid_from IS DISTINCT FROM o.valid_from THEN 'changed' ELSE 'unchanged' END AS label_null_safe
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
"""


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming customers labelled new, changed or unchanged, two ways."""
    incoming = customers(spark, tables_dir).withColumn("valid_from", parse_day("valid_from"))
    labelled = history.classify(Tables(spark, tables_dir).customer_dim, incoming,
                                "customer_id", TRACKED_COLUMNS)
    return labelled.select("date_str", "customer_id", "label_ref", "label_null_safe")



"""Jobs over landed-file notifications and the processed-batch ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchmart.operators import arrivals as arr
from batchmart.plans.sql_snippets import FEED_FILES
from batchmart.sources.tables import Tables

BATCH_IDS_SQL = """
SELECT DISTINCT object_key, replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
       CASE WHEN contains(object_key, '/booking-data/') THEN 'bookings'
            WHEN contains(object_key, '/customer-data/') THEN 'customers' END AS feed
FROM file_arrivals
"""


def batch_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch label and feed of every landed object, from its key alone."""
    return arr.label_objects(Tables(spark, tables_dir).file_arrivals)


PAIRED_BATCHES_SQL = f"""
WITH f AS {FEED_FILES},
g AS (
  SELECT date_str, COUNT(*) FILTER (WHERE feed = 'bookings') AS booking_files,
         COUNT(*) FILTER (WHERE feed = 'customers') AS customer_files
  FROM f GROUP BY date_str
)
SELECT date_str, booking_files, customer_files, booking_files > 0 AND customer_files > 0 AS ready,
       list_filter([CASE WHEN booking_files = 0 THEN 'bookings' END,
                    CASE WHEN customer_files = 0 THEN 'customers' END], lambda x: x IS NOT NULL) AS missing
FROM g
"""


def paired_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches marked ready only when both feeds landed, naming missing feeds."""
    return arr.pair(Tables(spark, tables_dir).file_arrivals)


PENDING_BATCHES_SQL = f"""
WITH f AS {FEED_FILES},
r AS (SELECT date_str FROM f GROUP BY date_str
      HAVING COUNT(*) FILTER (WHERE feed = 'bookings') > 0 AND COUNT(*) FILTER (WHERE feed = 'customers') > 0)
SELECT date_str FROM r WHERE date_str NOT IN (SELECT date_str FROM processed_ledger)
"""


def pending_batches(spark: SparkSession, tables_dir: str, reprocess: Sequence[str] = ()) -> DataFrame:
    """Ready batches the ledger does not list, plus ready ``reprocess`` dates."""
    t = Tables(spark, tables_dir)
    return arr.pending(arr.pair(t.file_arrivals), t.processed_ledger, reprocess)


DUPLICATE_NOTIFICATIONS_SQL = """
SELECT event_id, any_value(object_key) AS object_key, COUNT(*) AS deliveries
FROM file_arrivals GROUP BY event_id HAVING COUNT(*) > 1
"""


def duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications delivered more than once."""
    return arr.repeated_notifications(Tables(spark, tables_dir).file_arrivals)


REDELIVERED_FILES_SQL = """
SELECT object_key, COUNT(DISTINCT etag) AS uploads, MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time, arg_max(etag, (event_time, etag)) AS last_etag
FROM file_arrivals GROUP BY object_key HAVING COUNT(DISTINCT etag) > 1
"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys uploaded more than once with different content."""
    return arr.reuploads(Tables(spark, tables_dir).file_arrivals)


READY_SQL = f"""
WITH n AS (
  SELECT DISTINCT event_id, event_time, object_key,
         replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
         CASE WHEN regexp_matches(split_part(object_key, '/', -1), '^bookings_.*\\.csv$') THEN 'bookings'
              ELSE 'customers' END AS feed
  FROM file_arrivals
  WHERE regexp_matches(split_part(object_key, '/', -1), '^(bookings|customers)_.*\\.csv$')
)
SELECT date_str,
       COUNT(DISTINCT object_key) FILTER (WHERE feed = 'bookings') AS booking_files,
       COUNT(DISTINCT object_key) FILTER (WHERE feed = 'customers') AS customer_files,
       MIN(event_time) FILTER (WHERE feed = 'bookings') AS b_first,
       MIN(event_time) FILTER (WHERE feed = 'customers') AS c_first
FROM n GROUP BY date_str
"""

OUT_OF_ORDER_BATCHES_SQL = f"""
WITH g AS ({READY_SQL}),
r AS (SELECT date_str, greatest(b_first, c_first) AS ready_at FROM g WHERE b_first IS NOT NULL AND c_first IS NOT NULL)
SELECT a.date_str, a.ready_at, COUNT(*) AS newer_ready_before
FROM r a JOIN r b ON b.date_str > a.date_str AND b.ready_at < a.ready_at
GROUP BY a.date_str, a.ready_at
"""


def out_of_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that became ready after a newer batch did."""
    return arr.out_of_order(arr.readiness(Tables(spark, tables_dir).file_arrivals))


ARRIVAL_TRIGGER_SQL = f"""
WITH n AS (
  SELECT DISTINCT event_id, event_time, object_key,
         replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
         CASE WHEN regexp_matches(split_part(object_key, '/', -1), '^bookings_.*\\.csv$') THEN 'bookings'
              ELSE 'customers' END AS feed
  FROM file_arrivals
  WHERE regexp_matches(split_part(object_key, '/', -1), '^(bookings|customers)_.*\\.csv$')
), g AS ({READY_SQL})
SELECT n.event_id, n.event_time, n.object_key, n.date_str, n.feed,
       COALESCE(g.b_first <= n.event_time AND g.c_first <= n.event_time, FALSE) AS launch
FROM n JOIN g USING (date_str)
"""


def arrival_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed-file notification: whether the load would launch for its batch."""
    return arr.launches(Tables(spark, tables_dir).file_arrivals)


LATE_FILES_SQL = """
WITH n AS (
  SELECT object_key, replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
         CASE WHEN regexp_matches(split_part(object_key, '/', -1), '^bookings_.*\\.csv$') THEN 'bookings'
              ELSE 'customers' END AS feed,
         MIN(event_time) AS first_event_time
  FROM file_arrivals
  WHERE regexp_matches(split_part(object_key, '/', -1), '^(bookings|customers)_.*\\.csv$')
  GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN regexp_matches(date_str, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(date_str AS DATE) END AS day FROM n
)
SELECT object_key, date_str, feed, first_event_time,
       CAST(epoch_us(first_event_time) - epoch_us(CAST(day + 1 AS TIMESTAMPTZ)) AS DOUBLE) / 3600000000 AS hours_late,
       (epoch_us(first_event_time) - epoch_us(CAST(day + 1 AS TIMESTAMPTZ))) / 3600000000 > 24 AS late
FROM d
"""


def late_files(spark: SparkSession, tables_dir: str, grace_hours: float = 24.0) -> DataFrame:
    """Feed files that first landed more than ``grace_hours`` after their batch day ended."""
    return arr.lateness(Tables(spark, tables_dir).file_arrivals, grace_hours)

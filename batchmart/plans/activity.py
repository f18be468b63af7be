"""Jobs on customer activity: travel plans, drifting values and customers in any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import activity
from batchmart.plans.feeds import bookings
from batchmart.plans.sql_snippets import BOOKINGS, day
from batchmart.session import fresh_dir
from batchmart.sources.warehouse import Warehouse

GAP_DAYS = 7
COMPARED = ("amount", "quantity", "discount")
EARLIER_BATCHES = 28
RANGES = (7, 28)

BOOKING_RUNS_SQL = f"""
WITH b AS (
  SELECT *, booking_date - lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date) > {GAP_DAYS} AS gap
  FROM booking_feed WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL
), r AS (
  SELECT *, SUM(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY booking_date) AS run FROM b
)
SELECT customer_id, MIN(booking_date) AS first_date, MAX(booking_date) AS last_date, COUNT(*) AS bookings,
       COUNT(*) FILTER (WHERE booking_type = 'Hotel') AS hotel_bookings,
       COUNT(*) FILTER (WHERE booking_type = 'Flight') AS flight_bookings, CAST(SUM(amount - discount) AS BIGINT) AS net_total
FROM r GROUP BY customer_id, run
"""


def booking_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of one customer at most a week apart, taken as one travel plan."""
    return activity.booking_runs(bookings(spark, tables_dir), GAP_DAYS)


BATCH_VALUE_DRIFT_SQL = f"""
WITH b AS (SELECT * FROM {BOOKINGS} x),
v AS (SELECT date_str, unnest({list(COMPARED)}) AS column_name, unnest([amount, quantity, discount]) AS value FROM b),
d AS (SELECT date_str, row_number() OVER (ORDER BY date_str) AS place FROM (SELECT DISTINCT date_str FROM b)),
p AS (
  SELECT t.date_str, v.column_name, v.value, t.place = o.place AS own
  FROM d t JOIN d o ON o.place BETWEEN t.place - {EARLIER_BATCHES} AND t.place JOIN v ON v.date_str = o.date_str WHERE t.place > 1
), n AS (
  SELECT date_str, column_name, COUNT(value) FILTER (WHERE own) AS value_count,
         COUNT(value) FILTER (WHERE NOT own) AS earlier_count FROM p GROUP BY ALL
), s AS (
  SELECT date_str, column_name, value, COUNT(value) FILTER (WHERE own) AS o, COUNT(value) FILTER (WHERE NOT own) AS e FROM p GROUP BY ALL
), c AS (
  SELECT date_str, column_name, SUM(o) OVER w AS o, SUM(e) OVER w AS e FROM s WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY date_str, column_name ORDER BY value)
), m AS (
  SELECT date_str, column_name, MAX(abs(c.o / NULLIF(value_count, 0) - c.e / NULLIF(earlier_count, 0))) AS distance
  FROM c JOIN n USING (date_str, column_name) GROUP BY ALL
)
SELECT date_str, column_name, value_count, earlier_count, distance,
       COALESCE(distance > 0.1 + 1.63 / sqrt(least(value_count, earlier_count)), FALSE) AS drifted
FROM n LEFT JOIN m USING (date_str, column_name)
"""


def batch_value_drift(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Batches whose amounts, quantities or discounts are spread unlike those of the 28 batches before.

    The batches' value counts are stored, so a later run has to read only new batches.
    """
    wh = warehouse or Warehouse(spark, fresh_dir(spark, "value-counts"))
    counts = activity.value_counts(bookings(spark, tables_dir), COMPARED)
    wh.write_quality("value_counts", counts)
    return activity.value_drift(wh.read_quality("value_counts", counts.schema), EARLIER_BATCHES)


# The exact numbers, which the job estimates.
CUSTOMERS_IN_ANY_WINDOW_SQL = f"""
WITH b AS (SELECT customer_id, {day('date_str')} AS day FROM {BOOKINGS} x),
r AS (SELECT DISTINCT day AS last_day, unnest({list(RANGES)}) AS days FROM b WHERE day IS NOT NULL)
SELECT last_day, days, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers
FROM r JOIN b ON b.day > last_day - CAST(days AS INTEGER) AND b.day <= last_day GROUP BY ALL
"""


def customers_in_any_window(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Different customers in ranges of days, by default the 7 and 28 days up to each batch.

    A summary of each batch's customers is stored, and every range is answered from these alone.
    ``ranges`` has last_day (date) and days (int).
    """
    wh = warehouse or Warehouse(spark, fresh_dir(spark, "customer-sketches"))
    made = activity.customer_sketches(bookings(spark, tables_dir))
    wh.write_quality("customer_sketches", made)
    sketches = wh.read_quality("customer_sketches", made.schema).withColumn("day", parse_day("date_str")).filter("day IS NOT NULL")
    if ranges is None:
        ranges = sketches.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, RANGES))).alias("days"))
    return activity.customers_in(sketches, ranges)

"""Row-level views and per-batch statistics of the two feeds."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import stats
from batchmart.operators import transforms as tr
from batchmart.plans.feeds import bookings, customers
from batchmart.plans.sql_snippets import BOOKINGS, CUSTOMERS, LABEL, day
from batchmart.sources.tables import Tables

NET_COST_SQL = """
SELECT source_file, booking_id, amount, discount, amount - discount AS total_cost FROM booking_feed
"""


def net_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's net cost, amount minus discount (NULL-propagating)."""
    feed = Tables(spark, tables_dir).booking_feed
    return tr.with_net_cost(feed).select("source_file", "booking_id", "amount", "discount", "total_cost")


FILTER_POSITIVE_QUANTITY_SQL = "SELECT * FROM booking_feed WHERE quantity > 0"


def filter_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with a positive quantity; the filter reaches the Parquet scan."""
    return tr.keep_positive(Tables(spark, tables_dir).booking_feed)


STAMP_INGESTION_SQL = f"""
SELECT *, TIMESTAMP '2025-07-01 00:00:00' AS ingestion_time, {LABEL.format(c='source_file')} AS date_str
FROM booking_feed
"""

STAMP_AT = datetime.datetime(2025, 7, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def stamp_ingestion(spark: SparkSession, tables_dir: str,
                    at: datetime.datetime | None = STAMP_AT) -> DataFrame:
    """Bookings stamped with the load time ``at`` (UTC) and their batch label."""
    return tr.stamp(Tables(spark, tables_dir).booking_feed, at=at)


SEGMENT_ROWS_SQL = f"""
SELECT date_str, booking_id, booking_type,
       CASE WHEN booking_type = 'Hotel' THEN hotel_name ELSE flight_number END AS detail
FROM {BOOKINGS} b WHERE booking_type IN ('Hotel', 'Flight')
"""


def segment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel and Flight rows (exact spelling) with their type-specific column."""
    return tr.segment(bookings(spark, tables_dir)).select("date_str", "booking_id", "booking_type", "detail")


PARSE_VALIDITY_DATES_SQL = f"""
SELECT customer_id, source_file, valid_from AS valid_from_text, valid_to AS valid_to_text,
       {day('valid_from')} AS valid_from, {day('valid_to')} AS valid_to
FROM customer_feed
"""


def parse_validity_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity text parsed as dates beside the raw text; bad text gives NULL."""
    feed = Tables(spark, tables_dir).customer_feed
    return feed.select("customer_id", "source_file",
                       F.col("valid_from").alias("valid_from_text"),
                       F.col("valid_to").alias("valid_to_text"),
                       parse_day("valid_from").alias("valid_from"),
                       parse_day("valid_to").alias("valid_to"))


OPEN_VERSIONS_SQL = f"""
SELECT customer_id, customer_name, customer_address, phone_number, email,
       {day('valid_from')} AS valid_from, DATE '9999-12-31' AS valid_to, date_str
FROM {CUSTOMERS} c
"""


def open_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming customers projected as open dimension versions."""
    return (tr.open_versions(customers(spark, tables_dir))
              .select("customer_id", "customer_name", "customer_address", "phone_number",
                      "email", "valid_from", "valid_to", "date_str"))


ROW_COUNT_SQL = f"""
WITH b AS (
  SELECT date_str, COUNT(*) AS booking_rows,
         COUNT(*) FILTER (WHERE booking_type = 'Hotel') AS hotel_rows,
         COUNT(*) FILTER (WHERE booking_type = 'Flight') AS flight_rows
  FROM {BOOKINGS} x GROUP BY date_str
), c AS (SELECT date_str, COUNT(*) AS customer_rows FROM {CUSTOMERS} y GROUP BY date_str)
SELECT COALESCE(b.date_str, c.date_str) AS date_str,
       COALESCE(booking_rows, 0) AS booking_rows, COALESCE(customer_rows, 0) AS customer_rows,
       COALESCE(hotel_rows, 0) AS hotel_rows, COALESCE(flight_rows, 0) AS flight_rows
FROM b FULL OUTER JOIN c ON b.date_str = c.date_str
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per batch of each feed, and of the Hotel and Flight segments."""
    return stats.row_count(bookings(spark, tables_dir), customers(spark, tables_dir))


KEY_CARDINALITY_SQL = f"""
SELECT date_str, 'bookings' AS feed, COUNT(DISTINCT booking_id) AS distinct_count,
       COUNT(booking_id) AS total_count FROM {BOOKINGS} b GROUP BY date_str
UNION ALL
SELECT date_str, 'customers', COUNT(DISTINCT customer_id), COUNT(customer_id)
FROM {CUSTOMERS} c GROUP BY date_str
"""


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct and non-NULL key counts per batch and feed."""
    return stats.key_cardinality(stats.feed_keys(bookings(spark, tables_dir), customers(spark, tables_dir)))


def approx_key_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct key counts (HyperLogLog++) with exact non-NULL totals."""
    return stats.approx_key_cardinality(
        stats.feed_keys(bookings(spark, tables_dir), customers(spark, tables_dir)), rsd)


DISCOUNT_OVER_AMOUNT_SQL = f"""
SELECT date_str, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE discount > amount) AS over_rows,
       COUNT(*) FILTER (WHERE amount < 0) AS negative_amount_rows
FROM {BOOKINGS} b GROUP BY date_str
"""


def discount_over_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per batch whose discount exceeds the amount, and negative amounts."""
    return (bookings(spark, tables_dir).groupBy("date_str")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("discount") > F.col("amount")).alias("over_rows"),
                 F.count_if(F.col("amount") < 0).alias("negative_amount_rows")))


STATUS_MIX_SQL = f"""
SELECT date_str, booking_type, booking_status, COUNT(*) AS rows
FROM {BOOKINGS} b GROUP BY date_str, booking_type, booking_status
"""


def status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per batch, type and status exactly as spelled (NULL its own group)."""
    return (bookings(spark, tables_dir).groupBy("date_str", "booking_type", "booking_status")
            .agg(F.count(F.lit(1)).alias("rows")))


CUSTOMER_BOOKING_SKEW_SQL = """
WITH t AS (SELECT COUNT(*) AS n FROM booking_feed),
c AS (SELECT customer_id, COUNT(*) AS rows FROM booking_feed WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, customer_id) AS INT) AS rank, customer_id, rows FROM c)
SELECT rank, customer_id, rows, rows / t.n AS share FROM r, t WHERE rank <= 20
"""


def customer_booking_skew(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers holding the most booking rows and their share of all rows."""
    return stats.heavy_hitters(Tables(spark, tables_dir).booking_feed, "customer_id", k)


def approx_customer_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per batch for the Hotel and Flight types."""
    df = bookings(spark, tables_dir).filter(F.col("booking_type").isin("Hotel", "Flight"))
    return (df.groupBy("date_str", "booking_type")
              .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_net_cost_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net cost per type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one map-side partial aggregate and a tiny shuffle; the rank error is at
    most ``1 / accuracy`` of the rows.
    """
    df = (Tables(spark, tables_dir).booking_feed
          .filter(F.col("booking_type").isin("Hotel", "Flight")
                  & F.col("amount").isNotNull() & F.col("discount").isNotNull()))
    q = F.percentile_approx(F.col("amount") - F.col("discount"), [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("booking_type").agg(q.alias("q"))
              .select("booking_type",
                      F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"),
                      F.col("q")[2].cast("double").alias("p99")))


BATCH_SUMMARY_SQL = f"""
WITH b AS (SELECT * FROM {BOOKINGS} x),
c AS (SELECT * FROM {CUSTOMERS} y),
ck AS (SELECT DISTINCT customer_id, date_str FROM c WHERE customer_id IS NOT NULL),
bm AS (
  SELECT b.*, ck.customer_id IS NOT NULL AS matched
  FROM b LEFT JOIN ck ON b.customer_id = ck.customer_id AND b.date_str = ck.date_str
),
bs AS (
  SELECT date_str, COUNT(*) AS booking_rows, COUNT(*) FILTER (WHERE NOT matched) AS dropped_bookings,
         COUNT(DISTINCT CASE WHEN matched AND quantity > 0
               THEN COALESCE(booking_type, '<null>') || '|' || CAST(customer_id AS VARCHAR) END) AS fact_rows
  FROM bm GROUP BY date_str
),
cs AS (SELECT date_str, COUNT(*) AS customer_rows FROM c GROUP BY date_str)
SELECT COALESCE(bs.date_str, cs.date_str) AS date_str,
       COALESCE(booking_rows, 0) AS booking_rows, COALESCE(customer_rows, 0) AS customer_rows,
       COALESCE(dropped_bookings, 0) AS dropped_bookings, COALESCE(fact_rows, 0) AS fact_rows
FROM bs FULL OUTER JOIN cs ON bs.date_str = cs.date_str
"""


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: feed rows, bookings dropped for lack of a customer, fact groups."""
    return stats.batch_summary(bookings(spark, tables_dir), customers(spark, tables_dir))


ORPHAN_BOOKINGS_SQL = f"""
WITH b AS (SELECT * FROM {BOOKINGS} x),
ck AS (SELECT DISTINCT customer_id, date_str FROM {CUSTOMERS} y WHERE customer_id IS NOT NULL),
dk AS (SELECT DISTINCT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
SELECT b.date_str, b.source_file, b.booking_id, b.customer_id,
       b.customer_id IS NOT NULL AND b.customer_id IN (SELECT customer_id FROM dk) AS in_dimension
FROM b
WHERE b.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ck WHERE ck.customer_id = b.customer_id AND ck.date_str = b.date_str)
"""


def orphan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings the fact loses because their customer is missing from the batch."""
    dim_keys = Tables(spark, tables_dir).customer_dim.select("customer_id")
    return stats.orphans(bookings(spark, tables_dir), customers(spark, tables_dir), dim_keys)

"""The booking fact and the reports computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import history, stats
from batchmart.operators import transforms as tr
from batchmart.plans.feeds import bookings, customers
from batchmart.schemas import FACT_KEYS
from batchmart.sources.tables import Tables

# SQL stating the fact aggregate, over views named like the tables.
BOOKING_FACT_SQL = """
WITH b AS (
  SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str FROM booking_feed
), c AS (
  SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str FROM customer_feed
)
SELECT b.booking_type, b.customer_id, b.date_str,
       CAST(SUM(b.amount - b.discount) AS DECIMAL(18, 2)) AS total_amount_sum,
       CAST(SUM(b.quantity) AS BIGINT) AS total_quantity_sum
FROM b JOIN c ON b.customer_id = c.customer_id AND b.date_str = c.date_str
WHERE b.quantity > 0
GROUP BY b.booking_type, b.customer_id, b.date_str
"""


def booking_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cost and quantity per booking type, customer and batch.

    Bookings are matched to the same batch's customers file; all statuses
    count and no quality gate applies.
    """
    return tr.booking_fact(bookings(spark, tables_dir), customers(spark, tables_dir))


FACT_DAILY_TOTALS_SQL = f"""
WITH f AS ({BOOKING_FACT_SQL})
SELECT date_str, booking_type,
       CAST(SUM(total_amount_sum) AS DECIMAL(28, 2)) AS net_total,
       CAST(SUM(total_quantity_sum) AS BIGINT) AS quantity_total,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM f GROUP BY date_str, booking_type
"""


def fact_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net cost, quantity and distinct customers per booking type."""
    fact = booking_fact(spark, tables_dir)
    return (fact.groupBy("date_str", "booking_type")
                .agg(F.sum("total_amount_sum").cast("decimal(28,2)").alias("net_total"),
                     F.sum("total_quantity_sum").cast("bigint").alias("quantity_total"),
                     F.count_distinct("customer_id").alias("customers")))


TOP_CUSTOMERS_BY_NET_COST_SQL = f"""
WITH f AS ({BOOKING_FACT_SQL}),
t AS (
  SELECT booking_type, customer_id, CAST(SUM(total_amount_sum) AS DECIMAL(28, 2)) AS net_total
  FROM f GROUP BY booking_type, customer_id HAVING COUNT(total_amount_sum) > 0
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY booking_type ORDER BY net_total DESC, customer_id) AS INT) AS rank
  FROM t
)
SELECT booking_type, rank, customer_id, net_total FROM r WHERE rank <= 10
"""


def top_customers_by_net_cost(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest lifetime net cost per booking type.

    Totals are summed per (type, customer) first, so the ranking window sees
    one row per customer and type; the per-type top-k keeps ``k`` rows.
    """
    totals = (booking_fact(spark, tables_dir)
              .groupBy("booking_type", "customer_id")
              .agg(F.sum("total_amount_sum").cast("decimal(28,2)").alias("net_total"))
              .filter(F.col("net_total").isNotNull()))
    w = Window.partitionBy("booking_type").orderBy(F.col("net_total").desc(), F.col("customer_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
                  .filter(F.col("rank") <= k)
                  .select("booking_type", "rank", "customer_id", "net_total"))


CUSTOMER_NET_TOTALS_SQL = f"""
WITH f AS ({BOOKING_FACT_SQL})
SELECT customer_id,
       CAST(SUM(total_amount_sum) AS DECIMAL(28, 2)) AS net_total,
       CAST(SUM(total_quantity_sum) AS BIGINT) AS quantity_total,
       CAST(COUNT(DISTINCT date_str) AS BIGINT) AS batches,
       CAST(COUNT(DISTINCT booking_type) AS BIGINT) AS types
FROM f GROUP BY customer_id
"""


def customer_net_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime net cost, quantity, active batches and type spellings per customer."""
    fact = booking_fact(spark, tables_dir)
    return (fact.groupBy("customer_id")
                .agg(F.sum("total_amount_sum").cast("decimal(28,2)").alias("net_total"),
                     F.sum("total_quantity_sum").cast("bigint").alias("quantity_total"),
                     F.count_distinct("date_str").alias("batches"),
                     F.count_distinct("booking_type").alias("types")))


PREVIEW_SQL = f"""
WITH f AS ({BOOKING_FACT_SQL})
SELECT * FROM f ORDER BY booking_type NULLS LAST, customer_id NULLS LAST, date_str NULLS LAST LIMIT 20
"""


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` fact rows in key order, for inspection."""
    return tr.preview(booking_fact(spark, tables_dir), FACT_KEYS, n)


ENRICH_BOOKINGS_SQL = """
WITH b AS (
  SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str FROM booking_feed
), c AS (
  SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str FROM customer_feed
)
SELECT b.booking_id, b.customer_id, b.booking_date, b.amount, b.booking_type, b.quantity,
       b.discount, b.booking_status, b.hotel_name, b.flight_number, b.date_str,
       c.customer_name, c.customer_address, c.phone_number, c.email,
       CASE WHEN regexp_matches(c.valid_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(c.valid_from AS DATE) END AS valid_from,
       CASE WHEN regexp_matches(c.valid_to, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(c.valid_to AS DATE) END AS valid_to
FROM b JOIN c ON b.customer_id = c.customer_id AND b.date_str = c.date_str
"""


def enrich_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings joined to their customer's row in the same batch's customers file."""
    return tr.enrich(bookings(spark, tables_dir), customers(spark, tables_dir))


FACT_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT DISTINCT date_str FROM processed_ledger
  WHERE date_str IN (SELECT replace(split_part(source_file, '_', -1), '.csv', '') FROM booking_feed)
), s AS (SELECT * FROM fact_prior WHERE date_str IN (SELECT date_str FROM d)),
e AS (SELECT * FROM ({BOOKING_FACT_SQL}) f WHERE date_str IN (SELECT date_str FROM d)),
j AS (
  SELECT COALESCE(s.date_str, e.date_str) AS date_str, COALESCE(s.booking_type, e.booking_type) AS booking_type,
         COALESCE(s.customer_id, e.customer_id) AS customer_id,
         CASE WHEN s.date_str IS NULL THEN 'missing' WHEN e.date_str IS NULL THEN 'stale'
              WHEN s.total_amount_sum IS DISTINCT FROM e.total_amount_sum
                OR s.total_quantity_sum IS DISTINCT FROM e.total_quantity_sum THEN 'different' END AS finding,
         s.total_amount_sum AS stored_amount, e.total_amount_sum AS expected_amount,
         s.total_quantity_sum AS stored_quantity, e.total_quantity_sum AS expected_quantity
  FROM s FULL JOIN e ON s.date_str = e.date_str AND s.customer_id IS NOT DISTINCT FROM e.customer_id
                    AND s.booking_type IS NOT DISTINCT FROM e.booking_type
)
SELECT * FROM j WHERE finding IS NOT NULL
"""


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored fact of processed batches disagrees with their files.

    Only batches whose bookings are still at hand are compared. Both feeds are
    reduced to those batches before they are aggregated.
    """
    t = Tables(spark, tables_dir)
    b, c = bookings(spark, tables_dir), customers(spark, tables_dir)
    at_hand = b.select("date_str").distinct()
    done = t.processed_ledger.select("date_str").distinct().join(at_hand, "date_str", "left_semi")
    kept = lambda df: df.join(done, "date_str", "left_semi")
    return stats.reconcile(kept(t.fact_prior), tr.booking_fact(kept(b), kept(c)), FACT_KEYS).select(
        "date_str", "booking_type", "customer_id", "finding", "stored_amount", "expected_amount",
        "stored_quantity", "expected_quantity")


# A state stands in capitals before a five-digit postcode that ends a line.
STATE_AND_POSTCODE = r" ([A-Z]{2}) [0-9]{5}(?=[\r\n]|\z)"

NET_COST_BY_STATE_SQL = r"""
WITH f AS (
  SELECT *, row_number() OVER () AS n,
         CASE WHEN regexp_matches(date_str, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_str AS DATE) END AS day
  FROM fact_prior
), v AS (
  SELECT f.n, d.customer_address AS address,
         row_number() OVER (PARTITION BY f.n ORDER BY d.valid_from DESC, d.customer_address DESC NULLS LAST) AS place
  FROM f JOIN customer_dim d ON f.customer_id = d.customer_id AND d.valid_from <= f.day AND f.day < d.valid_to
), s AS (
  SELECT n, regexp_extract_all(address, ' ([A-Z]{2}) [0-9]{5}(?:[\r\n]|\z)', 1)[-1] AS state FROM v WHERE place = 1
)
SELECT left(f.date_str, 7) AS month, s.state, CAST(SUM(total_amount_sum) AS DECIMAL(28, 2)) AS net_total,
       CAST(SUM(total_quantity_sum) AS BIGINT) AS quantity_total, COUNT(DISTINCT customer_id) AS customers
FROM f LEFT JOIN s ON f.n = s.n GROUP BY ALL
"""


def net_cost_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net cost and quantity per customer state, by the address valid on each batch's day.

    The fact is summed per customer and day first, so a customer's versions
    are looked up once a day and every fact row counts once.
    """
    t = Tables(spark, tables_dir)
    daily = t.fact_prior.groupBy("customer_id", "date_str").agg(
        F.sum("total_amount_sum").alias("net"), F.sum("total_quantity_sum").alias("quantity")).withColumn("day", parse_day("date_str"))
    seen = history.attach_as_of(daily, t.customer_dim, "customer_id", "day", ["customer_address", "valid_from", "valid_to"])
    placed = seen.groupBy("customer_id", "date_str").agg(
        F.first("net").alias("net"), F.first("quantity").alias("quantity"),
        F.max(F.struct("valid_from", "customer_address"))["customer_address"].alias("address"))
    state = F.try_element_at(F.regexp_extract_all("address", F.lit(STATE_AND_POSTCODE), F.lit(1)), F.lit(-1))
    return placed.groupBy(F.substring("date_str", 1, 7).alias("month"), state.alias("state")).agg(
        F.sum("net").cast("decimal(28,2)").alias("net_total"), F.sum("quantity").cast("bigint").alias("quantity_total"),
        F.count_distinct("customer_id").alias("customers"))

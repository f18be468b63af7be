"""Quality jobs of the booking load: per-rule checks, report, gate, violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import arrivals as arr
from batchmart.operators import quality as q
from batchmart.plans.events import JOB_NAME, event_columns
from batchmart.plans.feeds import bookings, customers
from batchmart.plans.sql_snippets import BOOKINGS, CUSTOMERS, FEED_FILES, day
from batchmart.rules import BOOKING_RULES, CUSTOMER_RULES
from batchmart.session import fresh_dir
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import Warehouse


def customers_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_feed with batch label and validity dates parsed for the rules."""
    return customers(spark, tables_dir).withColumns(
        {"valid_from": parse_day("valid_from"), "valid_to": parse_day("valid_to")})


def expected_batches(arrivals: DataFrame) -> DataFrame:
    """Batch labels of every landed feed file: the batches the gate must judge."""
    return arr.feed_files(arrivals).select("date_str").distinct()


def evaluated(spark: SparkSession, tables_dir: str, batches: DataFrame | None = None,
              rows: Column | None = None) -> DataFrame:
    """All 19 verdicts per expected batch, as an ordered array ``checks``.

    ``rows`` restricts both feeds to the files of ``batches``.
    """
    if batches is None:
        batches = expected_batches(Tables(spark, tables_dir).file_arrivals)
    rows = F.lit(True) if rows is None else rows
    return q.evaluate(batches, [
        (BOOKING_RULES, q.profile(bookings(spark, tables_dir).filter(rows), BOOKING_RULES)),
        (CUSTOMER_RULES, q.profile(customers_checked(spark, tables_dir).filter(rows), CUSTOMER_RULES)),
    ])


def present_batches(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    src = bookings(spark, tables_dir) if feed == "bookings" else customers(spark, tables_dir)
    return src.select("date_str").distinct()


# Checks in ordinal order with their verdicts, over every expected batch.
_CHECKS_SQL = f"""
WITH e AS (SELECT DISTINCT date_str FROM {FEED_FILES} f),
b AS (
  SELECT date_str, COUNT(*) AS n, COUNT(booking_id) AS k, COUNT(DISTINCT booking_id) AS d,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS n3, COUNT(*) FILTER (WHERE booking_date IS NULL) AS n4,
         COUNT(*) FILTER (WHERE amount IS NULL) AS n5, COUNT(*) FILTER (WHERE booking_type IS NULL) AS n6,
         COUNT(*) FILTER (WHERE booking_status IS NULL) AS n7,
         COUNT(*) FILTER (WHERE amount < 0) AS n8, COUNT(*) FILTER (WHERE quantity < 0) AS n9,
         COUNT(*) FILTER (WHERE discount < 0) AS n10,
         COUNT(*) FILTER (WHERE booking_type = 'Hotel') AS h,
         COUNT(*) FILTER (WHERE booking_type = 'Hotel' AND trim(hotel_name, ' ') <> '') AS hf,
         COUNT(*) FILTER (WHERE booking_type = 'Flight') AS fl,
         COUNT(*) FILTER (WHERE booking_type = 'Flight' AND trim(flight_number, ' ') <> '') AS ff
  FROM {BOOKINGS} x GROUP BY date_str
),
c AS (
  SELECT date_str, COUNT(*) AS n, COUNT(customer_id) AS k, COUNT(DISTINCT customer_id) AS d,
         COUNT(*) FILTER (WHERE customer_name IS NULL) AS n15, COUNT(*) FILTER (WHERE customer_address IS NULL) AS n16,
         COUNT(*) FILTER (WHERE email IS NULL) AS n17,
         COUNT(*) FILTER (WHERE {day('valid_from')} IS NULL) AS n18,
         COUNT(*) FILTER (WHERE {day('valid_to')} IS NULL) AS n19
  FROM {CUSTOMERS} y GROUP BY date_str
),
w AS (
  SELECT e.date_str,
         COALESCE(b.n, 0) bn, COALESCE(b.k, 0) bk, COALESCE(b.d, 0) bd,
         COALESCE(n3, 0) n3, COALESCE(n4, 0) n4, COALESCE(n5, 0) n5, COALESCE(n6, 0) n6, COALESCE(n7, 0) n7,
         COALESCE(n8, 0) n8, COALESCE(n9, 0) n9, COALESCE(n10, 0) n10,
         COALESCE(h, 0) h, COALESCE(hf, 0) hf, COALESCE(fl, 0) fl, COALESCE(ff, 0) ff,
         COALESCE(c.n, 0) cn, COALESCE(c.k, 0) ck, COALESCE(c.d, 0) cd,
         COALESCE(n15, 0) n15, COALESCE(n16, 0) n16, COALESCE(n17, 0) n17, COALESCE(n18, 0) n18, COALESCE(n19, 0) n19
  FROM e LEFT JOIN b ON e.date_str = b.date_str LEFT JOIN c ON e.date_str = c.date_str
),
r AS (
  SELECT date_str, 'bookings' feed, 1 ordinal, 'non_empty' rule, NULL column_name, CASE WHEN bn = 0 THEN 1 ELSE 0 END violations, bn total, bn > 0 passed, 'Size is 0' txt, NULL ratio FROM w
  UNION ALL SELECT date_str, 'bookings', 2, 'unique', 'booking_id', bk - bd, bk, bk = bd, 'booking_id is not unique', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 3, 'not_null', 'customer_id', n3, bn, n3 = 0, 'customer_id has null values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 4, 'not_null', 'booking_date', n4, bn, n4 = 0, 'booking_date has null values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 5, 'not_null', 'amount', n5, bn, n5 = 0, 'amount has null values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 6, 'not_null', 'booking_type', n6, bn, n6 = 0, 'booking_type has null values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 7, 'not_null', 'booking_status', n7, bn, n7 = 0, 'booking_status has null values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 8, 'non_negative', 'amount', n8, bn, n8 = 0, 'amount has negative values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 9, 'non_negative', 'quantity', n9, bn, n9 = 0, 'quantity has negative values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 10, 'non_negative', 'discount', n10, bn, n10 = 0, 'discount has negative values', NULL FROM w
  UNION ALL SELECT date_str, 'bookings', 11, 'completeness', 'hotel_name', h - hf, h, h = 0 OR hf / h >= 0.5,
                   'hotel_name completeness is ' || printf('%.2f', hf * 100.0 / NULLIF(h, 0)) || '%', hf / NULLIF(h, 0) FROM w
  UNION ALL SELECT date_str, 'bookings', 12, 'completeness', 'flight_number', fl - ff, fl, fl = 0 OR ff / fl >= 0.8,
                   'flight_number completeness is ' || printf('%.2f', ff * 100.0 / NULLIF(fl, 0)) || '%', ff / NULLIF(fl, 0) FROM w
  UNION ALL SELECT date_str, 'customers', 13, 'non_empty', NULL, CASE WHEN cn = 0 THEN 1 ELSE 0 END, cn, cn > 0, 'Size is 0', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 14, 'unique', 'customer_id', ck - cd, ck, ck = cd, 'customer_id is not unique', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 15, 'not_null', 'customer_name', n15, cn, n15 = 0, 'customer_name has null values', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 16, 'not_null', 'customer_address', n16, cn, n16 = 0, 'customer_address has null values', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 17, 'not_null', 'email', n17, cn, n17 = 0, 'email has null values', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 18, 'not_null', 'valid_from', n18, cn, n18 = 0, 'valid_from has null values', NULL FROM w
  UNION ALL SELECT date_str, 'customers', 19, 'not_null', 'valid_to', n19, cn, n19 = 0, 'valid_to has null values', NULL FROM w
)
SELECT date_str, feed, CAST(ordinal AS INTEGER) AS ordinal, rule, CAST(column_name AS VARCHAR) AS column_name,
       CAST(violations AS BIGINT) AS violations, CAST(total AS BIGINT) AS total, passed,
       CASE WHEN NOT passed THEN (CASE WHEN feed = 'bookings' THEN 'Booking Data Check Failed: '
                                       ELSE 'Customer Data Check Failed: ' END) || txt END AS message,
       ratio
FROM r
"""

QUALITY_REPORT_SQL = f"""
SELECT date_str, feed, ordinal, rule, column_name, violations, total, passed, message FROM ({_CHECKS_SQL}) t
"""


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 19 checks of every expected batch, written per batch and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "quality-report"))
    report = q.report(evaluated(spark, tables_dir))
    wh.write_quality("report", report)
    return wh.read_quality("report", report.schema).select(*q.REPORT_COLUMNS)


QUALITY_GATE_SQL = f"""
WITH t AS ({_CHECKS_SQL}),
f AS (SELECT date_str, MIN(ordinal) FILTER (WHERE NOT passed) AS failed_ordinal FROM t GROUP BY date_str)
SELECT f.date_str, f.failed_ordinal IS NULL AS passed, f.failed_ordinal, t.message
FROM f LEFT JOIN t ON t.date_str = f.date_str AND t.ordinal = f.failed_ordinal
"""


def gate_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expected batch: the verdict of the 19 checks taken in order."""
    return q.gate(evaluated(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The gate's verdicts, with an audit event for every rejected batch."""
    wh = warehouse or Warehouse(spark, fresh_dir(spark, "quality-gate"))
    gate = wh.stage(gate_verdicts(spark, tables_dir), "gate")
    wh.append_events(gate.filter(~F.col("passed")).select(
        *event_columns(JOB_NAME, "data_quality_failure", F.col("message")), F.lit(None).cast("bigint").alias("commit_seq")))
    return gate


CHECK_NON_EMPTY_SQL = f"""
SELECT date_str, feed, total AS rows, passed FROM ({_CHECKS_SQL}) t WHERE rule = 'non_empty'
"""


def check_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per expected batch and feed; a feed with none fails."""
    rules = [(q.only(BOOKING_RULES, q.NON_EMPTY), bookings), (q.only(CUSTOMER_RULES, q.NON_EMPTY), customers)]
    counted = q.evaluate(expected_batches(Tables(spark, tables_dir).file_arrivals),
                         [(chosen, q.profile(feed(spark, tables_dir), chosen)) for chosen, feed in rules])
    return (q.checks_of(counted, q.NON_EMPTY)
             .select("date_str", "feed", F.col("total").alias("rows"), "passed"))


def _per_present_feed(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    """Verdicts of one rule over batches present in each feed that has such checks.

    Only this rule's counters are computed, from the columns that it names.
    """
    found = []
    for rules, feed in ((BOOKING_RULES, bookings), (CUSTOMER_RULES, customers_checked)):
        chosen = q.only(rules, rule)
        if chosen.checks:
            found.append(q.verdicts(q.profile(feed(spark, tables_dir), chosen), chosen))
    return reduce(DataFrame.unionByName, found)


CHECK_UNIQUE_SQL = f"""
SELECT date_str, 'bookings' AS feed, COUNT(DISTINCT booking_id) AS distinct_count, COUNT(booking_id) AS total_count,
       COUNT(DISTINCT booking_id) = COUNT(booking_id) AS passed FROM {BOOKINGS} b GROUP BY date_str
UNION ALL
SELECT date_str, 'customers', COUNT(DISTINCT customer_id), COUNT(customer_id),
       COUNT(DISTINCT customer_id) = COUNT(customer_id) FROM {CUSTOMERS} c GROUP BY date_str
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versus non-NULL key counts per batch and feed."""
    return (_per_present_feed(spark, tables_dir, q.UNIQUE)
            .select("date_str", "feed", (F.col("total") - F.col("violations")).alias("distinct_count"),
                    F.col("total").alias("total_count"), "passed"))


CHECK_NOT_NULL_SQL = f"""
WITH b AS (SELECT * FROM {BOOKINGS} x), c AS (SELECT * FROM {CUSTOMERS} y)
SELECT date_str, 'bookings' AS feed, col AS column_name, COUNT(*) FILTER (WHERE nul) AS null_count,
       COUNT(*) FILTER (WHERE nul) = 0 AS passed
FROM (SELECT date_str, unnest(['customer_id', 'booking_date', 'amount', 'booking_type', 'booking_status']) AS col,
             unnest([customer_id IS NULL, booking_date IS NULL, amount IS NULL, booking_type IS NULL,
                     booking_status IS NULL]) AS nul FROM b) GROUP BY date_str, col
UNION ALL
SELECT date_str, 'customers', col, COUNT(*) FILTER (WHERE nul), COUNT(*) FILTER (WHERE nul) = 0
FROM (SELECT date_str, unnest(['customer_name', 'customer_address', 'email', 'valid_from', 'valid_to']) AS col,
             unnest([customer_name IS NULL, customer_address IS NULL, email IS NULL,
                     {day('valid_from')} IS NULL, {day('valid_to')} IS NULL]) AS nul FROM c) GROUP BY date_str, col
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per batch of each required column; unparseable dates count."""
    return (_per_present_feed(spark, tables_dir, q.NOT_NULL)
            .select("date_str", "feed", "column_name", F.col("violations").alias("null_count"), "passed"))


CHECK_NON_NEGATIVE_SQL = f"""
SELECT date_str, col AS column_name, COUNT(*) FILTER (WHERE neg) AS negative_count,
       COUNT(*) FILTER (WHERE neg) = 0 AS passed
FROM (SELECT date_str, unnest(['amount', 'quantity', 'discount']) AS col,
             unnest([amount < 0, quantity < 0, discount < 0]) AS neg FROM {BOOKINGS} b)
GROUP BY date_str, col
"""


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-value counts per bookings batch of amount, quantity and discount."""
    return (_per_present_feed(spark, tables_dir, q.NON_NEGATIVE)
            .select("date_str", "column_name", F.col("violations").alias("negative_count"), "passed"))


CHECK_COMPLETENESS_SQL = f"""
SELECT date_str, seg AS segment, col AS column_name, COUNT(*) FILTER (WHERE booking_type = seg) AS segment_rows,
       COUNT(*) FILTER (WHERE booking_type = seg AND trim(v, ' ') <> '') AS filled_rows,
       COUNT(*) FILTER (WHERE booking_type = seg AND trim(v, ' ') <> '')
         / NULLIF(COUNT(*) FILTER (WHERE booking_type = seg), 0) AS ratio,
       COUNT(*) FILTER (WHERE booking_type = seg) = 0
         OR COUNT(*) FILTER (WHERE booking_type = seg AND trim(v, ' ') <> '')
            / COUNT(*) FILTER (WHERE booking_type = seg) >= th AS passed
FROM (SELECT date_str, booking_type, unnest(['Hotel', 'Flight']) AS seg,
             unnest(['hotel_name', 'flight_number']) AS col, unnest([hotel_name, flight_number]) AS v,
             unnest([0.5, 0.8]) AS th FROM {BOOKINGS} b)
GROUP BY date_str, seg, col, th
"""


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled share of hotel names (Hotel rows) and flight numbers (Flight rows)."""
    return (_per_present_feed(spark, tables_dir, q.COMPLETENESS)
            .select("date_str", "segment", "column_name", F.col("total").alias("segment_rows"),
                    (F.col("total") - F.col("violations")).alias("filled_rows"), "ratio", "passed"))


VIOLATING_ROWS_SQL = f"""
WITH b AS (SELECT * FROM {BOOKINGS} x), c AS (SELECT * FROM {CUSTOMERS} y)
SELECT 'bookings' AS feed, date_str, source_file, booking_id AS row_id, 'not_null' AS rule, col AS column_name
FROM (SELECT *, unnest(['customer_id', 'booking_date', 'amount', 'booking_type', 'booking_status']) AS col,
             unnest([customer_id IS NULL, booking_date IS NULL, amount IS NULL, booking_type IS NULL,
                     booking_status IS NULL]) AS hit FROM b) WHERE hit
UNION ALL
SELECT 'bookings', date_str, source_file, booking_id, 'non_negative', col
FROM (SELECT *, unnest(['amount', 'quantity', 'discount']) AS col,
             unnest([amount < 0, quantity < 0, discount < 0]) AS hit FROM b) WHERE hit
UNION ALL
SELECT 'bookings', date_str, source_file, booking_id, 'blank', 'hotel_name' FROM b
WHERE booking_type = 'Hotel' AND (hotel_name IS NULL OR trim(hotel_name, ' ') = '')
UNION ALL
SELECT 'bookings', date_str, source_file, booking_id, 'blank', 'flight_number' FROM b
WHERE booking_type = 'Flight' AND (flight_number IS NULL OR trim(flight_number, ' ') = '')
UNION ALL
SELECT 'customers', date_str, source_file, customer_id, 'not_null', col
FROM (SELECT *, unnest(['customer_name', 'customer_address', 'email', 'valid_from', 'valid_to']) AS col,
             unnest([customer_name IS NULL, customer_address IS NULL, email IS NULL,
                     {day('valid_from')} IS NULL, {day('valid_to')} IS NULL]) AS hit FROM c) WHERE hit
"""


def violating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row that breaks a row-level rule, written per batch and read back."""
    b = q.violations(bookings(spark, tables_dir), BOOKING_RULES, "booking_id")
    c = q.violations(customers_checked(spark, tables_dir), CUSTOMER_RULES, "customer_id")
    rows = b.unionByName(c)
    wh = Warehouse(spark, fresh_dir(spark, "violations"))
    wh.write_quality("violations", rows)
    return wh.read_quality("violations", rows.schema).select(*rows.columns)


QUARANTINE_REJECTED_BATCHES_SQL = f"""
WITH g AS ({QUALITY_GATE_SQL}),
f AS {FEED_FILES},
n AS (SELECT source_file, COUNT(*) AS rows FROM booking_feed GROUP BY source_file
      UNION ALL SELECT source_file, COUNT(*) FROM customer_feed GROUP BY source_file)
SELECT f.object_key, f.date_str, f.feed, COALESCE(n.rows, 0) AS rows, g.failed_ordinal, g.message
FROM f JOIN g ON f.date_str = g.date_str AND NOT g.passed
LEFT JOIN n ON n.source_file = f.object_key
"""


def quarantine_rejected_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files of batches the gate rejects, with their row counts and reason."""
    t = Tables(spark, tables_dir)
    rejected = gate_verdicts(spark, tables_dir).filter(~F.col("passed"))
    listed = quarantine(arr.feed_files(t.file_arrivals), rejected, t.booking_feed, t.customer_feed)
    wh = Warehouse(spark, fresh_dir(spark, "quarantine"))
    wh.write_quality("quarantine", listed)
    return wh.read_quality("quarantine", listed.schema).select(*listed.columns)


def quarantine(files: DataFrame, rejected: DataFrame, booking_feed: DataFrame,
               customer_feed: DataFrame) -> DataFrame:
    """Files of rejected batches with rows per file (0 for header-only files)."""
    rows = (booking_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
            .unionByName(customer_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))))
    rej = rejected.select("date_str", "failed_ordinal", "message")
    return (files.join(rej, "date_str", "inner")
                 .join(rows, files["object_key"] == rows["source_file"], "left")
                 .select("object_key", "date_str", "feed",
                         F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                         "failed_ordinal", "message"))

"""Shared fragments of the SQL written beside each job to state its result.

The fragments use functions common to Spark SQL and DuckDB where possible;
each job's SQL constant states what that job returns over views named like
the input tables.
"""

# Batch label of a path: text after the last '_', '.csv' removed.
LABEL = "replace(split_part({c}, '_', -1), '.csv', '')"

# yyyy-MM-dd text as a date, NULL when malformed or impossible.
DAY = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
       "THEN TRY_CAST({c} AS DATE) END")

BOOKINGS = ("(SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str "
            "FROM booking_feed)")
CUSTOMERS = ("(SELECT *, replace(split_part(source_file, '_', -1), '.csv', '') AS date_str "
             "FROM customer_feed)")

# Feed files among the landed objects, with their batch and feed.
FEED_FILES = """(
  SELECT DISTINCT object_key,
         replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
         CASE WHEN regexp_matches(split_part(object_key, '/', -1), '^bookings_.*\\.csv$') THEN 'bookings'
              ELSE 'customers' END AS feed
  FROM file_arrivals
  WHERE regexp_matches(split_part(object_key, '/', -1), '^(bookings|customers)_.*\\.csv$')
)"""


def day(column: str) -> str:
    return DAY.format(c=column)

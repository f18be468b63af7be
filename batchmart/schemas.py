"""Declared schemas of the feeds and tables of the booking load."""

from __future__ import annotations

from pyspark.sql import types as T

BOOKING_COLUMNS = [
    "booking_id", "customer_id", "booking_date", "amount", "booking_type",
    "quantity", "discount", "booking_status", "hotel_name", "flight_number",
]

BOOKING_FEED = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("booking_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("booking_status", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("flight_number", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "customer_address", "phone_number", "email",
    "valid_from", "valid_to",
]

# Customer attributes compared to detect a new version, in report order.
TRACKED_COLUMNS = ["customer_name", "customer_address", "phone_number", "email", "valid_from"]

CUSTOMER_FEED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

DIMENSION = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

FACT_KEYS = ["booking_type", "customer_id", "date_str"]

FACT = T.StructType([
    T.StructField("booking_type", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("total_amount_sum", T.DecimalType(18, 2)),
    T.StructField("total_quantity_sum", T.LongType()),
])

LEDGER = T.StructType([
    T.StructField("date_str", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ARRIVALS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("etag", T.StringType()),
])

TABLE_SCHEMAS = {
    "booking_feed": BOOKING_FEED,
    "customer_feed": CUSTOMER_FEED,
    "customer_dim": DIMENSION,
    "fact_prior": FACT,
    "processed_ledger": LEDGER,
    "file_arrivals": ARRIVALS,
}

"""Column functions on small literal inputs."""

import datetime

import pytest
from pyspark.sql import functions as F

from batchmart.functions import batch_label, feed_file_kind, is_filled, landing_feed, parse_day


@pytest.mark.parametrize("text,expected", [
    ("2025-06-14", datetime.date(2025, 6, 14)), ("9999-12-31", datetime.date(9999, 12, 31)),
    ("N/A", None), ("14/06/2025", None), ("2025/06/14", None), ("2025-02-30", None), ("", None),
    ("2025-6-14", None), (" 2025-06-14", None), (None, None),
])
def test_parse_day(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_day("t")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("Inn", True), ("", False), ("   ", False), (None, False), ("\t", True), (" ", True), (" x ", True),
])
def test_is_filled_strips_only_spaces(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(is_filled("t")).first()[0] is expected


@pytest.mark.parametrize("key,label,kind,landing", [
    ("landing/booking-data/shard-1/bookings_2025-05-01.csv", "2025-05-01", "bookings", "bookings"),
    ("landing/customer-data/customers_20250520.csv", "20250520", "customers", "customers"),
    ("landing/booking-data/shard-1/bookings_2025-05-03.csv.tmp", "2025-05-03.tmp", None, "bookings"),
    ("landing/booking-data/_SUCCESS", "SUCCESS", None, "bookings"),
    ("other/readme", "other/readme", None, None),
])
def test_batch_label_and_feed(spark, key, label, kind, landing):
    row = spark.createDataFrame([(key,)], "k string").select(
        batch_label("k"), feed_file_kind("k"), landing_feed(F.col("k"))).first()
    assert tuple(row) == (label, kind, landing)

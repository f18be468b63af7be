"""Edge cases of the gate, the fact and the merges on small hand-made batches.

All rows here are made up for the tests.
"""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from batchmart.operators import merge as mg
from batchmart.operators import quality as q
from batchmart.operators import transforms as tr
from batchmart.rules import BOOKING_RULES, CUSTOMER_RULES

BOOKINGS = ("booking_id long, customer_id long, booking_date date, amount int, booking_type string, "
            "quantity int, discount int, booking_status string, hotel_name string, flight_number string, "
            "date_str string")
CUSTOMERS = ("customer_id long, customer_name string, customer_address string, phone_number string, email string, "
             "valid_from date, valid_to date, date_str string")
D = datetime.date(2025, 1, 1)
OPEN = datetime.date(9999, 12, 31)


def hotel(i, name="Inn", cust=1, amount=10, qty=1, disc=0, batch="b1"):
    return (i, cust, D, amount, "Hotel", qty, disc, "Completed", name, None, batch)


def flight(i, number="AB1234", cust=1, batch="b1"):
    return (i, cust, D, 10, "Flight", 1, 0, "Completed", None, number, batch)


def customer(cid=1, batch="b1", valid_from=D, email="a@x"):
    return (cid, "Ann", "1 St\nTown", "555", email, valid_from, OPEN, batch)


def gate(spark, bookings, customers, batches=("b1",)):
    b = spark.createDataFrame(bookings, BOOKINGS)
    c = spark.createDataFrame(customers, CUSTOMERS)
    expected = spark.createDataFrame([(x,) for x in batches], "date_str string")
    ev = q.evaluate(expected, [(BOOKING_RULES, q.profile(b, BOOKING_RULES)),
                               (CUSTOMER_RULES, q.profile(c, CUSTOMER_RULES))])
    return {r.date_str: (r.failed_ordinal, r.message) for r in q.gate(ev).collect()}


def test_header_only_bookings_fail_check_one(spark):
    assert gate(spark, [], [customer()]) == {"b1": (1, "Booking Data Check Failed: Size is 0")}


def test_duplicate_id_and_negative_amount_report_only_the_first(spark):
    got = gate(spark, [hotel(1), hotel(1, amount=-5)], [customer()])
    assert got == {"b1": (2, "Booking Data Check Failed: booking_id is not unique")}


def test_null_ids_and_ids_repeated_across_batches_pass(spark):
    rows = [hotel(None), hotel(None), hotel(1), hotel(1, batch="b2")]
    got = gate(spark, rows, [customer(), customer(batch="b2")], ("b1", "b2"))
    assert got == {"b1": (None, None), "b2": (None, None)}


def test_completeness_at_the_thresholds_passes(spark):
    rows = [hotel(1), hotel(2, name=None)] + [flight(10 + i) for i in range(4)] + [flight(20, number="  ")]
    assert gate(spark, rows, [customer()]) == {"b1": (None, None)}


def test_one_of_three_hotels_named_fails_at_a_third(spark):
    rows = [hotel(1), hotel(2, name=None), hotel(3, name="   ")]
    assert gate(spark, rows, [customer()]) == {
        "b1": (11, "Booking Data Check Failed: hotel_name completeness is 33.33%")}


def test_tab_counts_as_a_name(spark):
    rows = [hotel(1), hotel(2, name="\t"), hotel(3, name=" ")]
    assert gate(spark, rows, [customer()]) == {"b1": (None, None)}


def test_unparseable_valid_from_fails_check_eighteen(spark):
    got = gate(spark, [hotel(1)], [customer(valid_from=None)])
    assert got == {"b1": (18, "Customer Data Check Failed: valid_from has null values")}


def test_missing_customers_file_fails_check_thirteen(spark):
    assert gate(spark, [hotel(1)], []) == {"b1": (13, "Customer Data Check Failed: Size is 0")}


def _fact(spark, bookings, customers):
    b = spark.createDataFrame(bookings, BOOKINGS)
    c = spark.createDataFrame(customers, CUSTOMERS)
    return {(r.booking_type, r.customer_id): (r.total_amount_sum, r.total_quantity_sum)
            for r in tr.booking_fact(b, c).collect()}


def test_zero_and_null_quantities_stay_out_of_the_fact(spark):
    rows = [hotel(1, qty=0), hotel(2, qty=None), hotel(3, qty=2, amount=30, disc=5)]
    assert _fact(spark, rows, [customer()]) == {("Hotel", 1): (decimal.Decimal("25.00"), 2)}


def test_null_discount_alone_gives_a_null_amount_but_counts_quantity(spark):
    assert _fact(spark, [hotel(1, disc=None, qty=3)], [customer()]) == {("Hotel", 1): (None, 3)}


def test_booking_without_customer_in_its_batch_is_dropped(spark):
    rows = [hotel(1, cust=1), hotel(2, cust=2)]
    assert _fact(spark, rows, [customer(1), customer(2, batch="b2")]) == {("Hotel", 1): (decimal.Decimal("10.00"), 1)}


def test_rerun_replaces_changed_groups_and_keeps_removed_ones(spark):
    schema = "booking_type string, customer_id long, date_str string, total_amount_sum decimal(18,2), total_quantity_sum long"
    target = spark.createDataFrame([("Hotel", 1, "b1", decimal.Decimal(5), 1), ("Hotel", 2, "b1", decimal.Decimal(7), 1)], schema)
    source = spark.createDataFrame([("Hotel", 1, "b1", None, 4)], schema)
    got = {(r.customer_id): (r.total_amount_sum, r.total_quantity_sum)
           for r in mg.upsert(target, source, ["booking_type", "customer_id", "date_str"]).collect()}
    assert got == {1: (None, 4), 2: (decimal.Decimal("7.00"), 1)}


def test_closed_valid_to_kept_on_first_load_and_forced_open_later(spark):
    from batchmart.plans.sinks import first_dimension
    feed = spark.createDataFrame([(1, "Ann", "1 St", None, "a@x", "2024-01-01", "2024-06-30", "b1")],
                                 "customer_id long, customer_name string, customer_address string, "
                                 "phone_number string, email string, valid_from string, valid_to string, date_str string")
    assert first_dimension(feed, "b1").first().valid_to == datetime.date(2024, 6, 30)
    assert tr.open_versions(feed).first().valid_to == OPEN


@pytest.mark.parametrize("mode", [mg.CLOSE_ONLY, mg.COMPLETE])
def test_absent_customers_stay_open(spark, mode):
    dim = spark.createDataFrame([(1, "Ann", "1 St", "5", "a@x", D, OPEN)],
                                "customer_id long, customer_name string, customer_address string, "
                                "phone_number string, email string, valid_from date, valid_to date")
    inc = spark.createDataFrame([(2, "Bo", "2 St", "6", "b@x", D, None, "b1")], CUSTOMERS)
    out = mg.scd2_merge(dim, inc, F.col("date_str"), F.col("date_str"), mode=mode).collect()
    assert sorted((r.customer_id, r.valid_to) for r in out) == [(1, OPEN), (2, OPEN)]

"""Properties of the merges on generated rows (Hypothesis)."""

import datetime
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchmart.operators import merge as mg
from batchmart.operators.transforms import booking_fact

OPEN = datetime.date(9999, 12, 31)
DAYS = [datetime.date(2024, 1, d) for d in (1, 5, 9, 13)]
DIM = ("customer_id long, customer_name string, customer_address string, phone_number string, "
       "email string, valid_from date, valid_to date")

names = st.sampled_from(["Ann", "Bo", "Cy"])
phones = st.sampled_from(["555", "777", None])
days = st.sampled_from(DAYS)


def version(key, nullable_phone=True):
    phone = phones if nullable_phone else st.sampled_from(["555", "777"])
    return st.tuples(st.just(key), names, st.sampled_from(["A St", "B St"]), phone,
                     st.sampled_from(["a@x", "b@x"]), days)


@st.composite
def dimension_and_batch(draw, nullable=True):
    keys = draw(st.lists(st.integers(1, 6), min_size=1, max_size=5, unique=True))
    dim = []
    for k in keys:
        v = draw(version(k, nullable))
        dim.append(v + (OPEN,))
        if draw(st.booleans()):
            old = draw(version(k, nullable))
            dim.append(old + (draw(days),))
    batch_keys = draw(st.lists(st.integers(1, 8), min_size=1, max_size=5, unique=True))
    batch = [draw(version(k, nullable)) + (None,) for k in batch_keys]
    return dim, batch


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _merge(spark, dim_rows, batches, mode):
    dim = spark.createDataFrame(dim_rows, DIM)
    rows = [r + (label,) for label, rs in batches for r in rs]
    inc = spark.createDataFrame(rows, DIM + ", date_str string")
    out = mg.scd2_merge(dim, inc, F.col("date_str"), F.col("date_str"), mg.Scd2Spec(), mode)
    return sorted((tuple(r)[:7] for r in out.collect()), key=str)


@SETTINGS
@given(dimension_and_batch())
def test_complete_merge_is_idempotent(spark, data):
    dim, batch = data
    once = _merge(spark, dim, [("b1", batch)], mg.COMPLETE)
    twice = _merge(spark, dim, [("b1", batch), ("b2", batch)], mg.COMPLETE)
    assert once == twice


@SETTINGS
@given(dimension_and_batch())
def test_complete_merge_keeps_one_open_row_per_key(spark, data):
    dim, batch = data
    out = _merge(spark, dim, [("b1", batch)], mg.COMPLETE)
    opened = [r[0] for r in out if r[6] == OPEN]
    assert len(opened) == len(set(opened))


@SETTINGS
@given(dimension_and_batch(), st.sampled_from([mg.COMPLETE, mg.CLOSE_ONLY]))
def test_closed_rows_never_change(spark, data, mode):
    dim, batch = data
    out = _merge(spark, dim, [("b1", batch)], mode)
    for row in dim:
        if row[6] != OPEN:
            assert row in out


@SETTINGS
@given(dimension_and_batch(nullable=False))
def test_close_only_twice_equals_complete_once_without_nulls(spark, data):
    dim, batch = data
    twice = _merge(spark, dim, [("b1", batch), ("b2", batch)], mg.CLOSE_ONLY)
    once = _merge(spark, dim, [("b1", batch)], mg.COMPLETE)
    assert twice == once


CENT = decimal.Decimal("0.01")
FACT = "booking_type string, customer_id long, date_str string, total_amount_sum decimal(18,2), total_quantity_sum long"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Hotel", "Flight"]), st.integers(1, 4), st.sampled_from(["d1", "d2"]),
                          st.one_of(st.none(), st.integers(-50, 50)), st.integers(0, 9)),
                min_size=1, max_size=12, unique_by=lambda r: r[:3]),
       st.lists(st.tuples(st.sampled_from(["Hotel", "Flight"]), st.integers(1, 4), st.sampled_from(["d1", "d3"]),
                          st.one_of(st.none(), st.integers(-50, 50)), st.integers(0, 9)),
                min_size=1, max_size=12, unique_by=lambda r: r[:3]))
def test_upsert_is_idempotent_and_replaces_by_key(spark, target, source):
    def money(rows):
        return [r[:3] + (None if r[3] is None else decimal.Decimal(r[3]).quantize(CENT), r[4]) for r in rows]
    target, source = money(target), money(source)
    t = spark.createDataFrame(target, FACT)
    s = spark.createDataFrame(source, FACT)
    once = mg.upsert(t, s, ["booking_type", "customer_id", "date_str"])
    twice = mg.upsert(once, s, ["booking_type", "customer_id", "date_str"])
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted(map(tuple, twice.collect()), key=str)
    want = {r[:3]: r for r in target}
    want.update({r[:3]: r for r in source})
    assert sorted(rows, key=str) == sorted((tuple(v) for v in want.values()), key=str)


BOOK = "booking_type string, customer_id long, date_str string, amount int, discount int, quantity int"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Hotel", "Flight", "hotel"]), st.one_of(st.none(), st.integers(1, 3)),
                          st.sampled_from(["d1", "d2", "d3"]), st.integers(0, 99),
                          st.one_of(st.none(), st.integers(0, 99)), st.one_of(st.none(), st.integers(-1, 4))),
                max_size=20),
       st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["d1", "d2", "d3"])), max_size=8))
def test_fact_over_many_batches_is_union_of_single_batches(spark, bookings, customers):
    b = spark.createDataFrame(bookings, BOOK)
    c = spark.createDataFrame(customers, "customer_id long, date_str string")
    whole = sorted(map(tuple, booking_fact(b, c).collect()), key=str)
    parts = []
    for d in ("d1", "d2", "d3"):
        parts += booking_fact(b.filter(F.col("date_str") == d), c.filter(F.col("date_str") == d)).collect()
    assert whole == sorted(map(tuple, parts), key=str)

"""Activity jobs, orphan recovery and monthly totals against SQL and on rows made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchmart.operators import activity
from batchmart.plans import activity as jobs
from batchmart.plans import orphans, totals
from batchmart.plans.load import new_warehouse, run_load
from batchmart.session import fresh_dir
from batchmart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, duck_rows, spark_rows

FACT_ROW = "booking_type string, customer_id long, date_str string, total_amount_sum decimal(18,2), total_quantity_sum long"


@pytest.mark.parametrize("job, sql", [(jobs.booking_runs, jobs.BOOKING_RUNS_SQL), (jobs.batch_value_drift, jobs.BATCH_VALUE_DRIFT_SQL)], ids=["runs", "drift"])
def test_activity_equals_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)


def test_runs_end_at_longer_gaps_only(spark):
    days = ["2025-01-01", "2025-01-08", "2025-01-08", "2025-01-16", None]
    rows = spark.createDataFrame([(1, d, "Hotel", 10, None if d == "2025-01-16" else 1) for d in days], "customer_id long, d string, booking_type string, amount int, discount int")
    found = activity.booking_runs(rows.withColumn("booking_date", F.to_date("d")), 7)
    assert sorted((str(r.first_date), str(r.last_date), r.bookings, r.net_total) for r in found.collect()) == [
        ("2025-01-01", "2025-01-08", 3, 27), ("2025-01-16", "2025-01-16", 1, None)]


def test_only_the_shifted_batch_drifts(spark):
    values = F.when(F.col("b") == 25, F.col("id") % 100 + 40).otherwise(F.col("id") % 100)
    rows = spark.range(30 * 500).withColumn("b", F.col("id") % 30).select(F.format_string("day-%02d", "b").alias("date_str"), values.alias("amount"))
    found = activity.value_drift(activity.value_counts(rows, ["amount"]), earlier=10).collect()
    assert len(found) == 29 and [r.date_str for r in found if r.drifted] == ["day-25"]


def test_customers_of_ranges_are_within_five_percent(spark, medium_dir):
    exact = {(a, b): n for a, b, n in duck_rows(medium_dir, jobs.CUSTOMERS_IN_ANY_WINDOW_SQL)}
    found = {(r.last_day, r.days): r.customers for r in jobs.customers_in_any_window(spark, medium_dir).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    # Many customers, each on several days, and a range without any.
    rows = spark.range(200_000).select(F.concat(F.lit("2025-01-0"), (F.col("id") % 4 + 1).cast("string")).alias("date_str"), (F.col("id") % 70_001).alias("customer_id"))
    ranges = spark.sql("SELECT DATE'2025-01-04' AS last_day, 4 AS days UNION ALL SELECT DATE'2024-01-01', 7")
    many, none = [r.customers for r in activity.customers_in(activity.customer_sketches(rows).withColumn("day", F.to_date("date_str")), ranges).orderBy(F.desc("last_day")).collect()]
    assert abs(many - 70_001) <= 0.05 * 70_001 and none == 0


def test_orphans_are_recovered_once(spark, medium_dir):
    wh = new_warehouse(spark, medium_dir, "test-orphans")
    run_load(spark, medium_dir, wh)
    before = wh.read_fact().count()
    recovered = orphans.recover(spark, medium_dir, wh)
    assert_same_rows(recovered, medium_dir, orphans.RECOVER_ORPHAN_BOOKINGS_SQL)
    after = spark_rows(wh.read_fact())
    assert len(after) == before + recovered.count() > before
    orphans.recover(spark, medium_dir, wh)
    assert spark_rows(wh.read_fact()) == after


def test_totals_follow_every_change(spark):
    wh = Warehouse(spark, fresh_dir(spark, "test-totals"))
    monthly = totals.MonthlyTotals(wh)
    monthly.refresh()
    assert monthly.read().count() == 0
    rows = lambda *r: spark.createDataFrame([(t, c, d, None if a is None else Decimal(a), q) for t, c, d, a, q in r], FACT_ROW)
    fresh = lambda: spark_rows(wh.read_fact().groupBy(F.substring("date_str", 1, 7), "booking_type").agg(
        F.sum("total_amount_sum").cast("decimal(28,2)"), F.sum("total_quantity_sum"), F.count("*")))
    wh.create_fact(rows(("Hotel", 1, "2025-01-01", 5, 1), ("Hotel", 2, "2025-01-02", None, 2), (None, 1, "2025-02-01", 7, 3)))
    monthly.refresh()
    assert spark_rows(monthly.read()) == fresh()
    # An amount goes and another comes, and two writes pass before the next refresh.
    wh.upsert_fact(rows(("Hotel", 1, "2025-01-01", None, 4)), ["2025-01-01"])
    monthly.refresh()
    assert spark_rows(monthly.read()) == fresh()
    wh.upsert_fact(rows(("Hotel", 2, "2025-01-02", 3, 2), ("Flight", 9, "2025-01-02", 1, 1)), ["2025-01-02"])
    wh.upsert_fact(rows(("Hotel", 2, "2025-01-02", 4, 2)), ["2025-01-02"])
    for _ in range(2):
        totals.MonthlyTotals(wh).refresh()
        assert spark_rows(monthly.read()) == fresh()


def test_totals_after_load_and_reprocessing(spark, small_dir):
    assert_same_rows(totals.totals_from_changes(spark, small_dir), small_dir, totals.TOTALS_FROM_CHANGES_SQL)

"""The daily load agrees with SQL over the input tables, and survives restarts."""

import json

import pytest
from pyspark.sql import functions as F

from batchmart.plans import load, recovery
from batchmart.plans.feeds import landed_files, rows_of
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.fixture(scope="module")
def loaded(spark, medium_dir):
    wh = load.new_warehouse(spark, medium_dir, "test-load")
    status = spark_rows(load.run_load(spark, medium_dir, wh))
    return wh, status


def test_status(loaded, medium_dir):
    _, status = loaded
    assert status == duck_rows(medium_dir, load.DAILY_LOAD_SQL)


def test_fact_table(loaded, medium_dir):
    wh, _ = loaded
    assert_same_rows(wh.read_fact(), medium_dir, load.DAILY_LOAD_FACT_TABLE_SQL)


def test_ledger(loaded, medium_dir):
    wh, _ = loaded
    assert_same_rows(load.ledger_after_load(wh), medium_dir, load.LEDGER_COMMIT_SQL)


def test_events(loaded, medium_dir):
    wh, _ = loaded
    got = sorted((r.job_name, r.date_str, r.event_type, json.dumps(json.loads(r.detail), sort_keys=True))
                 for r in wh.read_events().collect())
    want = sorted((a, b, c, json.dumps(json.loads(d), sort_keys=True))
                  for a, b, c, d in duck_rows(medium_dir, load.AUDIT_EVENTS_SQL))
    assert got == want


def test_dimension_equals_close_only_backfill(spark, loaded, medium_dir):
    from batchmart.plans.merges import DIM_COLUMNS, scd2_backfill_close_only
    wh, _ = loaded
    dim = wh.read_dimension(wh.current_dimension_version()).select(*DIM_COLUMNS)
    assert spark_rows(dim) == spark_rows(scd2_backfill_close_only(spark, medium_dir))


def test_second_run_commits_nothing(spark, loaded, medium_dir):
    wh, _ = loaded
    before = wh.read_ledger().count()
    status = load.run_load(spark, medium_dir, wh).collect()
    assert not [r for r in status if r.status == "loaded"]
    assert wh.read_ledger().count() == before


def test_reprocess(spark, medium_dir):
    assert_same_rows(load.reprocess_batch(spark, medium_dir), medium_dir, load.REPROCESS_BATCH_SQL)


def test_restart_after_each_stop_matches_uninterrupted(spark, medium_dir):
    from batchmart.plans import recovery
    from batchmart.plans.merges import DIM_COLUMNS, scd2_backfill_close_only
    wh, stopped = recovery.drill(spark, medium_dir, stops=("fact:publish", "growth", "ledger:verify"))
    assert stopped == ["fact:publish", "growth", "ledger:verify"]
    assert_same_rows(load.ledger_after_load(wh), medium_dir, load.LEDGER_COMMIT_SQL)
    assert_same_rows(wh.read_fact(), medium_dir, load.DAILY_LOAD_FACT_TABLE_SQL)
    dim = wh.read_dimension(wh.current_dimension_version()).select(*DIM_COLUMNS)
    assert spark_rows(dim) == spark_rows(scd2_backfill_close_only(spark, medium_dir))


def test_restart_goes_on_from_completed_steps(spark, small_dir, monkeypatch):
    written = []
    publish = Warehouse._publish
    monkeypatch.setattr(Warehouse, "_publish", lambda self, rows, partitions, folder, *more: (written.append(folder), publish(self, rows, partitions, folder, *more))[1])
    wh, stopped = recovery.drill(spark, small_dir)
    assert stopped == list(recovery.STOP_POINTS)
    steps = [folder.removeprefix(wh.root).split("/")[1:] for folder in written]
    assert sorted(name[1].rsplit("-", 1)[0] for name in steps if name[0] == "staging") == ["booking-groups", "checks", "checks", "fact-rows", "listings"]
    assert sum(name[0] == "dimension" for name in steps) == 2  # the initial version and the load's


def test_growth_anomaly_raises_an_event(spark):
    """Made-up snapshot: batch b1 added three versions from one incoming row."""
    import datetime
    from batchmart.plans.merges import growth_events
    d, open_end = datetime.date(2024, 1, 1), datetime.date(9999, 12, 31)
    merged = spark.createDataFrame(
        [(1, "A", "x", None, "e", d, open_end, None, None)] + [(k, "B", "y", None, "f", d, open_end, "b1", None)
                                                              for k in (2, 3, 4)],
        "customer_id long, customer_name string, customer_address string, phone_number string, email string, "
        "valid_from date, valid_to date, added_in string, closed_in string")
    listings = spark.createDataFrame([(2, "b1", 1)], "customer_id long, date_str string, listings long")
    base_active = merged.filter("added_in is null")
    growth = load.growth_per_batch(1, load.added_per_batch(merged, base_active), listings, ["b1"]).collect()
    assert [(r.rows_before, r.incoming, r.rows_after, r.anomaly) for r in growth] == [(1, 1, 4, True)]
    event = growth_events(spark.createDataFrame(growth)).collect()[0]
    assert event.event_type == "row_count_anomaly"
    assert json.loads(event.detail) == {"job_name": "booking_load", "date_str": "b1", "row_count_before": 1,
                                        "row_count_after": 4, "expected_max": 2}


def test_open_rows_of_the_dimension_are_stored_apart(loaded):
    wh, _ = loaded
    version = wh.current_dimension_version()
    whole, opened = wh.read_dimension(version), wh.read_dimension(version, open_only=True)
    is_open = "valid_to = date'9999-12-31' and customer_id is not null"
    assert opened.filter(f"not ({is_open})").count() == 0
    assert opened.count() == whole.filter(is_open).count() < whole.count()


def test_rows_added_per_batch_add_up_to_the_new_version(loaded):
    from batchmart.sources.warehouse import INITIAL_VERSION
    wh, _ = loaded
    version = wh.current_dimension_version()
    added = load.added_per_batch(wh.read_dimension(version, own_only=True),
                                 wh.read_dimension(INITIAL_VERSION, open_only=True)).collect()
    assert all(r.added >= 0 for r in added)
    assert wh.read_dimension(INITIAL_VERSION).count() + sum(r.added for r in added) == wh.read_dimension(version).count()


def test_fact_state_of_a_batch_outlives_later_loads(spark, medium_dir):
    assert_same_rows(load.fact_at_batch(spark, medium_dir), medium_dir, load.FACT_AT_BATCH_SQL)


def test_corrected_batch_leaves_the_quarantine(spark, small_dir):
    """The faulty rows of one rejected batch are left out, as a producer's corrected file would."""
    from pyspark.sql import functions as F
    from batchmart.sources.tables import Tables
    t, wh = Tables(spark, small_dir), load.new_warehouse(spark, small_dir, "test-resubmit")
    rejected = load.run_load(spark, small_dir, wh).filter("failed_ordinal = 8").first()
    assert rejected is not None
    schema = "object_key string, date_str string, feed string, rows long, failed_ordinal int, message string"
    listed = lambda: {r.date_str for r in wh.read_quarantine(schema).collect()}
    before = listed()
    bookings = t.booking_feed.filter("amount >= 0 AND quantity >= 0 AND discount >= 0")
    status = load.resubmit(spark, Tables(spark, small_dir, {"booking_feed": bookings}), wh, [rejected.date_str]).first()
    assert status.status == "loaded" and status.fact_rows == wh.read_fact([rejected.date_str]).count()
    assert before - listed() == {rejected.date_str}
    assert wh.read_ledger().filter(F.col("date_str") == rejected.date_str).count() == 1


def test_ten_years_of_pending_batches_load_at_once(spark, tmp_path):
    # Made-up feeds: one booking and one customer row in each of 3,650 batches.
    days = spark.range(3650).selectExpr("date_format(date_add(DATE'2015-01-01', int(id)), 'yyyy-MM-dd') AS day", "id")
    day = days.select("id", "day", F.format_string("landing/booking-data/bookings_%s.csv", "day").alias("b"),
                      F.format_string("landing/customer-data/customers_%s.csv", "day").alias("c"))
    tables = str(tmp_path / "tables")
    day.selectExpr("id AS booking_id", "1L AS customer_id", "DATE(day) AS booking_date", "10 AS amount", "'Hotel' AS booking_type", "1 AS quantity", "2 AS discount",
                   "'Completed' AS booking_status", "'Inn' AS hotel_name", "CAST(NULL AS string) AS flight_number", "b AS source_file").write.parquet(f"{tables}/booking_feed.parquet")
    day.selectExpr("1L AS customer_id", "'A' AS customer_name", "'Street' AS customer_address", "CAST(NULL AS string) AS phone_number", "'a@b.example' AS email",
                   "'2015-01-01' AS valid_from", "'9999-12-31' AS valid_to", "c AS source_file").write.parquet(f"{tables}/customer_feed.parquet")
    day.selectExpr("explode(array(b, c)) AS object_key", "day").selectExpr("object_key AS event_id", "TIMESTAMP(day) AS event_time", "'ObjectCreated:Put' AS event_name",
                                                                           "object_key", "1L AS size_bytes", "object_key AS etag").write.parquet(f"{tables}/file_arrivals.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    status = load.run_load(spark, tables, wh, batches=[r.day for r in days.collect()])
    assert [tuple(r) for r in status.groupBy("status").count().collect()] == [("loaded", 3650)]
    assert wh.read_ledger().count() == wh.read_fact().count() == 3650
    assert wh.read_dimension(wh.current_dimension_version()).count() == 1


def test_files_of_other_batches_are_skipped(spark, small_dir, tmp_path):
    feed = Tables(spark, small_dir).booking_feed
    feed.repartitionByRange(20, "source_file").sortWithinPartitions("source_file").write.parquet(str(tmp_path / "feed"))
    batch = ["2025-06-11"]
    files = landed_files(Tables(spark, small_dir).file_arrivals, batch)
    rows = spark.read.parquet(str(tmp_path / "feed")).filter(rows_of(files, batch))
    pushed = rows._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1].split("]")[0]
    assert "source_file" in pushed
    assert rows.count() == feed.filter(F.col("source_file").contains(batch[0])).count() > 0

"""Overdue alerts across restarts, replays and late partners, on notifications made up for the test."""

import os

from pyspark.sql import functions as F

from batchmart.session import fresh_dir
from batchmart.sources.warehouse import Warehouse
from batchmart.streaming.overdue import OverdueAlerts


def test_each_overdue_batch_alerts_once(spark):
    root = fresh_dir(spark, "test-overdue")
    landing, warehouse = os.path.join(root, "landing"), Warehouse(spark, os.path.join(root, "wh"))

    def land(number, *files):
        rows = [(f"{number}-{i}", "ObjectCreated:Put", f"landing/{key}", 1, "e", at) for i, (key, at) in enumerate(files)]
        notes = spark.createDataFrame(rows, "event_id string, event_name string, object_key string, size_bytes long, etag string, at string")
        notes.select("event_id", F.to_timestamp("at").alias("event_time"), "event_name", "object_key", "size_bytes", "etag").coalesce(1).write.parquet(f"{landing}/part-{number}")
        alerts = OverdueAlerts(spark, os.path.join(root, "state"), warehouse, wait_hours=24)
        alerts.run(f"{landing}/part-*")
        return alerts

    land(0, ("bookings_a.csv", "2025-01-01 00:00:00"), ("customers_b.csv", "2025-01-01 01:00:00"), ("bookings_c.csv", "2025-01-01 02:00:00"))
    # On time to the second; the clock stands exactly at the first batch's deadline, which is not over yet.
    alerts = land(1, ("customers_c.csv", "2025-01-01 03:00:00"), ("other.txt", "2025-01-02 00:00:00"))
    assert alerts.alerts().count() == 0
    # The partner of a is late and ends the wait of b, whose own partner comes later still.
    alerts = land(2, ("customers_a.csv", "2025-01-02 05:00:00"))
    expected = [("a", "customers", "Missing paired file for a"), ("b", "bookings", "Missing paired file for b")]
    found = lambda: sorted(map(tuple, alerts.alerts().select("date_str", "missing_feed", "error").collect()))
    assert found() == expected
    alerts = land(3, ("bookings_b.csv", "2025-01-03 00:00:00"), ("bookings_a.csv", "2025-01-01 00:00:00"))
    assert found() == expected
    alerts.handle(spark.read.parquet(f"{landing}/part-3"), 3)
    assert found() == expected
    events = warehouse.read_events().filter("event_type = 'file_check_failure'")
    assert sorted(r.date_str for r in events.collect()) == ["a", "b"]

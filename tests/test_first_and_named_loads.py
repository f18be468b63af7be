"""Loads into an empty warehouse, of one named batch, and after a stop inside a publish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchmart.plans import load, quality
from batchmart.session import fresh_dir
from batchmart.sources.warehouse import Warehouse
from tests.conftest import spark_rows


def test_first_load_creates_every_table_and_repeats_nothing(spark, small_dir):
    wh = Warehouse(spark, fresh_dir(spark, "test-first"))
    loaded = [r.date_str for r in load.run_load(spark, small_dir, wh).collect() if r.status == "loaded"]
    assert loaded and {r.date_str for r in wh.read_ledger().collect()} == set(loaded)
    assert {r.date_str for r in wh.read_fact().select("date_str").distinct().collect()} <= set(loaded)
    dimension = wh.read_dimension(wh.current_dimension_version())
    first = load.first_dimension(load.customers(spark, small_dir), min(loaded))
    assert dimension.filter(F.col("added_in") == min(loaded)).count() == first.count()
    before = spark_rows(dimension)
    again = load.run_load(spark, small_dir, wh).collect()
    assert not [r for r in again if r.status == "loaded"]
    assert spark_rows(wh.read_dimension(wh.current_dimension_version())) == before


def test_named_batch_loads_alone(spark, small_dir):
    row = load.load_named_batch(spark, small_dir).first()
    other = load.load_named_batch(spark, small_dir, f"x/bookings_{row.date_str}.csv").first()
    assert row == other and row.status in ("loaded", "rejected")
    missing = load.load_named_batch(spark, small_dir, "x/bookings_1999-01-01.csv").first()
    assert missing.status == "unpaired" and missing.fact_rows == 0
    assert missing.dimension_rows_before == missing.dimension_rows_after


def test_stop_before_a_publish_is_noted_changes_nothing(spark, small_dir):
    whole, stopped = (load.new_warehouse(spark, small_dir, n) for n in ("test-whole", "test-stopped"))
    load.run_load(spark, small_dir, whole, reprocess=load.REPROCESS)
    before = spark_rows(stopped.read_fact())

    def stop(step):
        if step == "fact:publish":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        load.run_load(spark, small_dir, stopped, reprocess=load.REPROCESS, on_step=stop)
    assert spark_rows(stopped.read_fact()) == before
    load.run_load(spark, small_dir, stopped, reprocess=load.REPROCESS)
    assert spark_rows(stopped.read_fact()) == spark_rows(whole.read_fact())
    assert spark_rows(stopped.read_events()) == spark_rows(whole.read_events())


def test_a_failed_merge_reports_its_whole_error(spark, small_dir, monkeypatch):
    wh = load.new_warehouse(spark, small_dir, "test-error")

    def fail(*args, **kwargs):
        raise ValueError("x" * 5000)

    monkeypatch.setattr(load.mg, "scd2_merge", fail)
    with pytest.raises(ValueError):
        load.run_load(spark, small_dir, wh)
    details = [r.detail for r in wh.read_events().filter("event_type = 'scd_merge_failure'").collect()]
    assert details and all("x" * 5000 in d for d in details)


def test_gate_writes_an_event_per_rejected_batch(spark, small_dir):
    wh = Warehouse(spark, fresh_dir(spark, "test-gate"))
    rejected = [r.date_str for r in quality.quality_gate(spark, small_dir, wh).collect() if not r.passed]
    assert rejected and sorted(r.date_str for r in wh.read_events().collect()) == sorted(rejected)

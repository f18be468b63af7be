"""Physical plans: pushed filters, pruned columns, partial aggregation, no Python UDFs."""

import pytest

from batchmart.plans import batches, dimension, facts, feed_stats, merges, quality
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInArrow", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    facts.booking_fact, facts.enrich_bookings, facts.top_customers_by_net_cost, feed_stats.batch_summary,
    feed_stats.orphan_bookings, quality.quality_gate, quality.check_completeness, dimension.detect_changes,
    dimension.booking_customer_as_of, merges.scd2_backfill_close_only, merges.feed_change_log,
    batches.arrival_trigger, batches.out_of_order_batches,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_fact_pushes_filters_and_aggregates_before_the_shuffle(spark, small_dir):
    text = plan(facts.booking_fact(spark, small_dir))
    assert "GreaterThan(quantity,0)" in text
    assert "partial_sum" in text
    scans = [line for line in text.splitlines() if "booking_feed.parquet" in line]
    assert scans and all("hotel_name" not in line for line in scans)


def test_fact_reads_only_requested_partitions(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_fact(facts.booking_fact(spark, small_dir))
    # Long enough for the whole filter: its attributes' numbers get longer as a session goes on.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(wh.read_fact(["2025-05-05"]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = text.split("PartitionFilters: [")[1].split("], PushedFilters")[0]
    assert "date_str" in filters and "= 2025-05-05" in filters and "DataFilters: []" in text


def test_gate_scans_each_feed_for_counters_and_keys_only(spark, small_dir):
    text = plan(quality.gate_verdicts(spark, small_dir))
    booking_scans = [line for line in text.splitlines() if "booking_feed.parquet" in line]
    assert 1 <= len(booking_scans) <= 2
    assert any("ReadSchema: struct<booking_id:bigint,source_file:string>" in line for line in booking_scans)


def test_counting_rows_reads_only_file_names(spark, small_dir):
    text = plan(quality.check_non_empty(spark, small_dir))
    scans = [line for line in text.splitlines() if "_feed.parquet" in line]
    assert len(scans) == 2 and all("ReadSchema: struct<source_file:string>" in line for line in scans)


def test_open_version_filter_reaches_the_scan(spark, small_dir):
    text = plan(dimension.current_versions(spark, small_dir))
    assert "EqualTo(valid_to,9999-12-31)" in text


def test_fold_shuffles_once_by_key(spark, small_dir):
    text = plan(merges.merge_batches(Tables(spark, small_dir).customer_dim, merges.incoming_versions(spark, small_dir), "complete"))
    fold_exchanges = [line for line in text.splitlines()
                      if "Exchange hashpartitioning(customer_id" in line and "REPARTITION_BY_COL" in line]
    assert len(fold_exchanges) == 1



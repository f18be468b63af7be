"""Batch control over notifications agrees with plain SQL."""

import os

import pytest

from batchmart.plans import batches as bt
from tests.conftest import assert_same_rows

CASES = [
    (bt.batch_ids, bt.BATCH_IDS_SQL),
    (bt.paired_batches, bt.PAIRED_BATCHES_SQL),
    (bt.pending_batches, bt.PENDING_BATCHES_SQL),
    (bt.duplicate_notifications, bt.DUPLICATE_NOTIFICATIONS_SQL),
    (bt.redelivered_files, bt.REDELIVERED_FILES_SQL),
    (bt.out_of_order_batches, bt.OUT_OF_ORDER_BATCHES_SQL),
    (bt.arrival_trigger, bt.ARRIVAL_TRIGGER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), d, sql)


def test_reprocess_forces_ledger_dates_back(spark, medium_dir):
    plain = {r.date_str for r in bt.pending_batches(spark, medium_dir).collect()}
    forced = {r.date_str for r in bt.pending_batches(spark, medium_dir, ["2025-05-02", "2025-05-03"]).collect()}
    assert forced - plain == {"2025-05-02", "2025-05-03"}


def test_late_files(spark, medium_dir):
    assert_same_rows(bt.late_files(spark, medium_dir), medium_dir, bt.LATE_FILES_SQL)


def test_missing_ledger_counts_as_empty(spark, medium_dir):
    from batchmart.operators import arrivals as arr
    from batchmart.sources.tables import Tables
    paired = arr.pair(Tables(spark, medium_dir).file_arrivals)
    ready = {r.date_str for r in paired.filter("ready").collect()}
    assert {r.date_str for r in arr.pending(paired, None).collect()} == ready

"""Feed statistics and dimension reads agree with plain SQL on the given tables."""

import pytest

from batchmart.plans import dimension as dim
from batchmart.plans import feed_stats as fs
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (fs.net_cost, fs.NET_COST_SQL),
    (fs.filter_positive_quantity, fs.FILTER_POSITIVE_QUANTITY_SQL),
    (fs.stamp_ingestion, fs.STAMP_INGESTION_SQL),
    (fs.segment_rows, fs.SEGMENT_ROWS_SQL),
    (fs.parse_validity_dates, fs.PARSE_VALIDITY_DATES_SQL),
    (fs.open_versions, fs.OPEN_VERSIONS_SQL),
    (fs.row_count, fs.ROW_COUNT_SQL),
    (fs.key_cardinality, fs.KEY_CARDINALITY_SQL),
    (fs.discount_over_amount, fs.DISCOUNT_OVER_AMOUNT_SQL),
    (fs.status_mix, fs.STATUS_MIX_SQL),
    (fs.customer_booking_skew, fs.CUSTOMER_BOOKING_SKEW_SQL),
    (fs.batch_summary, fs.BATCH_SUMMARY_SQL),
    (fs.orphan_bookings, fs.ORPHAN_BOOKINGS_SQL),
    (dim.table_scan, dim.TABLE_SCAN_SQL),
    (dim.current_versions, dim.CURRENT_VERSIONS_SQL),
    (dim.dimension_stats, dim.DIMENSION_STATS_SQL),
    (dim.interval_anomalies, dim.INTERVAL_ANOMALIES_SQL),
    (dim.dimension_as_of, dim.DIMENSION_AS_OF_SQL),
    (dim.booking_customer_as_of, dim.BOOKING_CUSTOMER_AS_OF_SQL),
    (dim.detect_changes, dim.DETECT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:13], ids=[c[0].__name__ for c in CASES[:13]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    """The copy with nulls, repeated rows and repeated keys gives the same answers."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_distinct_within_five_percent(spark, medium_dir):
    exact = {(r[0], r[1]): r[2] for r in duck_rows(medium_dir, """
        SELECT replace(split_part(source_file, '_', -1), '.csv', ''), booking_type, COUNT(DISTINCT customer_id)
        FROM booking_feed WHERE booking_type IN ('Hotel', 'Flight') GROUP BY ALL""")}
    got = {(r[0], r[1]): r[2] for r in spark_rows(fs.approx_customer_reach(spark, medium_dir))}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_key_cardinality(spark, medium_dir):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(medium_dir, fs.KEY_CARDINALITY_SQL)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(fs.approx_key_cardinality(spark, medium_dir))}
    assert got.keys() == exact.keys()
    for k, (d, t) in exact.items():
        assert got[k][1] == t and abs(got[k][0] - d) <= 0.05 * d


def test_approx_quantiles_rank_error(spark, medium_dir):
    values = {}
    for t, v in duck_rows(medium_dir, """SELECT booking_type, amount - discount FROM booking_feed
                                          WHERE booking_type IN ('Hotel', 'Flight')
                                            AND amount IS NOT NULL AND discount IS NOT NULL"""):
        values.setdefault(t, []).append(v)
    for row in fs.approx_net_cost_quantiles(spark, medium_dir).collect():
        xs = sorted(values[row.booking_type])
        n = len(xs)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = xs[max(0, int((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi

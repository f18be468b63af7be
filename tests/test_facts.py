"""The booking fact and its reports agree with plain SQL on the given tables."""

import pytest

from batchmart.plans import facts
from tests.conftest import assert_same_rows, duck_rows

FACT_COLUMNS = ["booking_type", "customer_id", "date_str", "total_amount_sum", "total_quantity_sum"]

CASES = [
    (facts.booking_fact, facts.BOOKING_FACT_SQL, FACT_COLUMNS),
    (facts.fact_daily_totals, facts.FACT_DAILY_TOTALS_SQL,
     ["date_str", "booking_type", "net_total", "quantity_total", "customers"]),
    (facts.top_customers_by_net_cost, facts.TOP_CUSTOMERS_BY_NET_COST_SQL,
     ["booking_type", "rank", "customer_id", "net_total"]),
    (facts.customer_net_totals, facts.CUSTOMER_NET_TOTALS_SQL,
     ["customer_id", "net_total", "quantity_total", "batches", "types"]),
    (facts.preview, facts.PREVIEW_SQL, FACT_COLUMNS),
    (facts.enrich_bookings, facts.ENRICH_BOOKINGS_SQL, None),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, job, sql, columns):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql, columns)


def test_listed_twice_doubles(spark):
    """A customer listed twice in a batch doubles that batch's totals."""
    from batchmart.operators.transforms import booking_fact
    b = spark.createDataFrame(
        [(1, 7, 100, "Hotel", 2, 10, "2025-01-01"), (2, 7, 50, "Hotel", 1, None, "2025-01-01"),
         (3, 8, 10, "Flight", 0, 1, "2025-01-01"), (4, None, 10, "Flight", 1, 1, "2025-01-01")],
        "booking_id long, customer_id long, amount int, booking_type string, quantity int, discount int, date_str string")
    c = spark.createDataFrame([(7, "2025-01-01"), (7, "2025-01-01"), (8, "2025-01-01"), (None, "2025-01-01")],
                              "customer_id long, date_str string")
    rows = booking_fact(b, c).collect()
    assert len(rows) == 1
    assert rows[0].total_amount_sum == 180 and rows[0].total_quantity_sum == 6


def test_reconciliation_matches_sql(spark, medium_dir):
    assert_same_rows(facts.fact_reconciliation(spark, medium_dir), medium_dir, facts.FACT_RECONCILIATION_SQL)


def test_net_cost_by_state_matches_sql_and_counts_every_row_once(spark, medium_dir):
    report = facts.net_cost_by_state(spark, medium_dir)
    assert_same_rows(report, medium_dir, facts.NET_COST_BY_STATE_SQL)
    total = duck_rows(medium_dir, "SELECT CAST(SUM(total_quantity_sum) AS BIGINT) FROM fact_prior")[0][0]
    assert sum(r.quantity_total or 0 for r in report.collect()) == total

"""The quality rules agree with plain SQL and behave on hand-made batches."""

import os

import pytest

from batchmart.plans import quality as qp
from tests.conftest import assert_same_rows

CASES = [
    (qp.quality_report, qp.QUALITY_REPORT_SQL),
    (qp.quality_gate, qp.QUALITY_GATE_SQL),
    (qp.check_non_empty, qp.CHECK_NON_EMPTY_SQL),
    (qp.check_unique, qp.CHECK_UNIQUE_SQL),
    (qp.check_not_null, qp.CHECK_NOT_NULL_SQL),
    (qp.check_non_negative, qp.CHECK_NON_NEGATIVE_SQL),
    (qp.check_completeness, qp.CHECK_COMPLETENESS_SQL),
    (qp.violating_rows, qp.VIOLATING_ROWS_SQL),
    (qp.quarantine_rejected_batches, qp.QUARANTINE_REJECTED_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), d, sql)

"""Merges agree with SQL where a single MERGE states them, else with a plain fold."""

import datetime
import os

import pytest

from batchmart.operators import merge as mg
from batchmart.plans import merges as m
from tests import sequential_fold as ref
from tests.conftest import assert_same_rows, duck_rows, spark_rows

OPEN = datetime.date(9999, 12, 31)


@pytest.mark.parametrize("job,sql", [
    (m.fact_upsert, m.FACT_UPSERT_SQL),
    (m.scd2_close_only, m.SCD2_CLOSE_ONLY_SQL),
    (m.scd2_complete, m.SCD2_COMPLETE_SQL),
    (m.check_row_growth, m.CHECK_ROW_GROWTH_SQL),
], ids=["fact_upsert", "scd2_close_only", "scd2_complete", "check_row_growth"])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)


LOADABLE_SQL = """
WITH g AS ({gate}),
f AS (SELECT DISTINCT object_key, replace(split_part(object_key, '_', -1), '.csv', '') AS date_str,
             split_part(object_key, '/', -1) AS name FROM file_arrivals
      WHERE regexp_matches(split_part(object_key, '/', -1), '^(bookings|customers)_.*\\.csv$')),
r AS (SELECT date_str FROM f GROUP BY date_str
      HAVING COUNT(*) FILTER (WHERE name LIKE 'bookings%') > 0 AND COUNT(*) FILTER (WHERE name LIKE 'customers%') > 0)
SELECT date_str FROM r WHERE date_str NOT IN (SELECT date_str FROM processed_ledger)
  AND date_str IN (SELECT date_str FROM g WHERE passed) ORDER BY date_str
"""


def _day(text):
    try:
        if text is None or len(text) != 10:
            return None
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def _inputs(folder):
    from batchmart.plans.quality import QUALITY_GATE_SQL
    batches = [r[0] for r in duck_rows(folder, LOADABLE_SQL.format(gate=QUALITY_GATE_SQL))]
    dim = duck_rows(folder, "SELECT * FROM customer_dim")
    feed = duck_rows(folder, """SELECT customer_id, customer_name, customer_address, phone_number, email,
                                       valid_from, valid_to, replace(split_part(source_file, '_', -1), '.csv', '')
                                FROM customer_feed""")
    per = {b: [] for b in batches}
    for r in feed:
        if r[7] in per:
            per[r[7]].append(r[:5] + (_day(r[5]), None))
    return dim, [per[b] for b in sorted(batches)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["close_only", "complete"])
def test_backfill_matches_sequential_fold(spark, folder, mode):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dim, batches = _inputs(d)
    want = ref.fold([tuple(r) for r in dim], batches, mode)
    job = m.scd2_backfill_close_only if mode == "close_only" else m.scd2_backfill
    got = spark_rows(job(spark, d))
    key = lambda t: tuple((v is None, str(v)) for v in t)
    assert sorted(got, key=key) == sorted((tuple(r) for r in want), key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_log_matches_plain_version(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck_rows(d, """SELECT customer_id, replace(split_part(source_file, '_', -1), '.csv', ''),
                                  customer_name, customer_address, phone_number, email, valid_from FROM customer_feed""")
    want = sorted(ref.change_log(rows), key=str)
    got = sorted(((r[0], r[1], r[2], tuple(r[3])) for r in m.feed_change_log(spark, d).collect()), key=str)
    assert got == want


DIM_SCHEMA = ("customer_id long, customer_name string, customer_address string, phone_number string, "
              "email string, valid_from date, valid_to date")


def _merge(spark, dim_rows, batches, mode):
    from pyspark.sql import functions as F
    dim = spark.createDataFrame(dim_rows, DIM_SCHEMA)
    inc = spark.createDataFrame(
        [r + (b,) for b, rows in batches for r in rows], DIM_SCHEMA + ", date_str string")
    out = mg.scd2_merge(dim, inc, F.col("date_str"), F.col("date_str"), mg.Scd2Spec(), mode)
    return _sorted(tuple(r)[:7] for r in out.collect())


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


D1, D2, D3 = datetime.date(2024, 1, 1), datetime.date(2024, 6, 1), datetime.date(2024, 9, 1)


def test_phone_to_null_only_detected_null_safely(spark):
    dim = [(1, "Ann", "A St", "555", "a@x", D1, OPEN)]
    batch = [("b1", [(1, "Ann", "A St", None, "a@x", D1, None)])]
    assert _merge(spark, dim, batch, "close_only") == _sorted(dim)
    got = _merge(spark, dim, batch, "complete")
    assert got == _sorted([(1, "Ann", "A St", "555", "a@x", D1, D1), (1, "Ann", "A St", None, "a@x", D1, OPEN)])


def test_closed_key_reappears_and_is_inserted(spark):
    dim = [(1, "Ann", "A St", "555", "a@x", D1, OPEN)]
    batches = [("b1", [(1, "Ann B", "A St", "555", "a@x", D2, None)]),
               ("b2", [(1, "Ann B", "A St", "555", "a@x", D2, None)])]
    got = _merge(spark, dim, batches, "close_only")
    assert got == _sorted([(1, "Ann", "A St", "555", "a@x", D1, D2), (1, "Ann B", "A St", "555", "a@x", D2, OPEN)])


def test_complete_is_idempotent_and_null_keys_always_insert(spark):
    dim = [(1, "Ann", "A St", "555", "a@x", D1, OPEN), (2, "Bo", "B St", None, "b@x", D1, OPEN),
           (2, "Bo", "B St", "777", "b@x", D1, OPEN)]
    rows = [(1, "Ann", "A St", "555", "a@x", D3, None), (2, "Bo", "B St", None, "b@x", D1, None),
            (None, "Nobody", "N St", None, "n@x", D2, None)]
    once = _merge(spark, dim, [("b1", rows)], "complete")
    twice = _merge(spark, dim, [("b1", rows), ("b2", rows)], "complete")
    assert [r for r in once if r[0] is not None] == [r for r in twice if r[0] is not None]
    assert sum(1 for r in twice if r[0] is None) == 2
    # Key 2 had two open rows: the identical one stays open, the other closes, nothing is inserted.
    assert _sorted(r for r in once if r[0] == 2) == _sorted(
        [(2, "Bo", "B St", None, "b@x", D1, OPEN), (2, "Bo", "B St", "777", "b@x", D1, D1)])


def test_version_after_reads_each_intermediate_version(spark):
    from pyspark.sql import functions as F
    dim = spark.createDataFrame([(1, "Ann", "A St", "555", "a@x", D1, OPEN)], DIM_SCHEMA)
    inc = spark.createDataFrame([(1, "Ann B", "A St", "555", "a@x", D2, None, "b1"),
                                 (1, "Ann C", "A St", "555", "a@x", D3, None, "b2")], DIM_SCHEMA + ", date_str string")
    merged = mg.scd2_merge(dim, inc, F.col("date_str"), F.col("date_str"), mode=mg.COMPLETE)
    after_b1 = _sorted(tuple(r) for r in mg.version_after(merged, ["b1"]).collect())
    assert after_b1 == [(1, "Ann", "A St", "555", "a@x", D1, D2), (1, "Ann B", "A St", "555", "a@x", D2, OPEN)]
    assert len(mg.version_after(merged, None).collect()) == 3


def test_backfill_changes_add_up(spark, medium_dir):
    """Per-batch inserts and closes add up to the backfilled dimension."""
    from batchmart.sources.tables import Tables
    changes = m.backfill_changes(spark, medium_dir).orderBy("date_str").collect()
    final = m.scd2_backfill_close_only(spark, medium_dir)
    initial = Tables(spark, medium_dir).customer_dim
    assert sum(r.inserted for r in changes) == final.count() - initial.count()
    assert changes[-1].open_after == final.filter(final.valid_to == OPEN).count()


def test_attribute_churn_counts_the_change_log(spark, medium_dir):
    rows = duck_rows(medium_dir, """SELECT customer_id, replace(split_part(source_file, '_', -1), '.csv', ''),
                                           customer_name, customer_address, phone_number, email, valid_from
                                    FROM customer_feed""")
    log = ref.change_log(rows)
    want = {}
    for k, b, change, cols in log:
        w = want.setdefault(k, [0] * 6)
        if change == "changed":
            w[0] += 1
            for i, c in enumerate(m.CHURN_COLUMNS):
                w[i + 1] += c in cols
    batches = {}
    for r in rows:
        if r[0] is not None:
            batches.setdefault(r[0], set()).add(r[1])
    got = {r.customer_id: (r.batches, [r.changes] + [r[f"{c}_changes"] for c in m.CHURN_COLUMNS])
           for r in m.attribute_churn(spark, medium_dir).collect()}
    assert got == {k: (len(batches[k]), want[k]) for k in batches}


def test_dimension_at_batch_matches_a_fold_stopped_there(spark, medium_dir):
    dim, batches = _inputs(medium_dir)
    from batchmart.plans.quality import QUALITY_GATE_SQL
    labels = [r[0] for r in duck_rows(medium_dir, LOADABLE_SQL.format(gate=QUALITY_GATE_SQL))]
    upto = [b for label, b in zip(sorted(labels), batches) if label <= m.AUDIT_BATCH]
    want = ref.fold([tuple(r) for r in dim], upto, "close_only")
    key = lambda t: tuple((v is None, str(v)) for v in t)
    got = spark_rows(m.dimension_at_batch(spark, medium_dir))
    assert sorted(got, key=key) == sorted((tuple(r) for r in want), key=key)


@pytest.mark.parametrize("mode", [mg.CLOSE_ONLY, mg.COMPLETE])
def test_every_batch_of_a_backfill_has_its_version(spark, small_dir, mode):
    dim, batches = _inputs(small_dir)
    wh = m.backfill(spark, small_dir, mode)
    labels = [r.date_str for r in wh.read_ledger().orderBy("position").collect()]
    assert len(labels) == len(batches)
    key = lambda t: tuple((v is None, str(v)) for v in t)
    for n in (1, len(labels) // 2, len(labels)):
        want = ref.fold([tuple(r) for r in dim], batches[:n], mode)
        got = spark_rows(wh.dimension_after(labels[n - 1]))
        assert sorted(got, key=key) == sorted((tuple(r) for r in want), key=key)


def test_a_faulty_merge_is_seen_as_an_anomaly(spark, monkeypatch):
    dim = spark.createDataFrame([(1, "Ann", "A St", "555", "a@x", D1, OPEN)], DIM_SCHEMA)
    inc = spark.createDataFrame([(1, "Ann B", "A St", "555", "a@x", D2, None, "b1")], DIM_SCHEMA + ", date_str string")
    assert [tuple(r) for r in mg.independent_growth(dim, inc).collect()] == [("b1", 1, 1, 1, False)]
    merge = mg.scd2_merge

    def thrice(*args, **kwargs):
        merged = merge(*args, **kwargs)
        return merged.union(merged).union(merged)

    monkeypatch.setattr(mg, "scd2_merge", thrice)
    assert [tuple(r) for r in mg.independent_growth(dim, inc).collect()] == [("b1", 1, 1, 3, True)]


def test_rebuilt_history_matches_sql(spark, medium_dir):
    assert_same_rows(m.rebuild_customer_history(spark, medium_dir), medium_dir, m.REBUILD_CUSTOMER_HISTORY_SQL)

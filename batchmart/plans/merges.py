"""Merge jobs: fact upsert, single-batch and backfilled SCD2, growth, change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators import merge as mg
from batchmart.operators.history import rebuilt
from batchmart.plans import admission
from batchmart.plans.facts import BOOKING_FACT_SQL, booking_fact
from batchmart.plans.feeds import customers, landed_files, rows_of
from batchmart.plans.quality import QUALITY_GATE_SQL, gate_verdicts
from batchmart.plans.sql_snippets import CUSTOMERS, day
from batchmart.schemas import DIMENSION, FACT_KEYS
from batchmart.session import fresh_dir
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import INITIAL_VERSION, Warehouse

SPEC = mg.Scd2Spec()
DIM_COLUMNS = [f.name for f in DIMENSION.fields]

FACT_UPSERT_SQL = f"""
WITH s AS ({BOOKING_FACT_SQL})
SELECT t.* FROM fact_prior t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.booking_type IS NOT DISTINCT FROM t.booking_type
                  AND s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.date_str = t.date_str)
UNION ALL SELECT * FROM s
"""


def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_prior upserted by key with the aggregate of every batch (no gate).

    The fact is stored partitioned by batch label; only the partitions of the
    incoming batches are read, merged and rewritten. Returns the table read back.
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, fresh_dir(spark, "fact-upsert"))
    wh.initialize(t.fact_prior, None, None)
    source = wh.stage(booking_fact(spark, tables_dir), "fact-source")
    dates = [r[0] for r in source.select("date_str").distinct().collect()]
    wh.upsert_fact(source, dates)
    return wh.read_fact()


def upsert_in_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same upsert as one lazy plan, without storage (for inspection)."""
    return mg.upsert(Tables(spark, tables_dir).fact_prior, booking_fact(spark, tables_dir), FACT_KEYS)


def incoming_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows as incoming versions: ``valid_from`` parsed, batch label kept."""
    return customers(spark, tables_dir).withColumn("valid_from", parse_day("valid_from"))


def merge_batches(dim: DataFrame, incoming: DataFrame, mode: str, order=None) -> DataFrame:
    """Fold the incoming batches into ``dim`` in ``order`` (default: batch label)."""
    order = F.col("date_str") if order is None else order
    return mg.scd2_merge(dim, incoming, order, F.col("date_str"), SPEC, mode)


SINGLE_BATCH = "2025-05-04"

_SINGLE_SQL = f"""
WITH s AS (
  SELECT customer_id, customer_name, customer_address, phone_number, email, {day('valid_from')} AS valid_from
  FROM {CUSTOMERS} c WHERE date_str = '{SINGLE_BATCH}'
), o AS (SELECT * FROM customer_dim WHERE valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL),
m AS (
  SELECT o.*, s.customer_id IS NOT NULL AS matched, s.valid_from AS new_from,
         @CHANGED@ AS changed,
         s.customer_name AS s_name, s.customer_address AS s_address, s.phone_number AS s_phone,
         s.email AS s_email
  FROM o LEFT JOIN s ON o.customer_id = s.customer_id
)
SELECT * FROM customer_dim WHERE NOT (valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL)
UNION ALL
SELECT customer_id, customer_name, customer_address, phone_number, email, valid_from,
       CASE WHEN matched AND changed THEN new_from ELSE valid_to END FROM m
UNION ALL
@INSERTED@
"""

_PLAIN = ("(COALESCE(o.customer_name <> s.customer_name, FALSE) OR COALESCE(o.customer_address <> s.customer_address, FALSE)"
          " OR COALESCE(o.phone_number <> s.phone_number, FALSE) OR COALESCE(o.email <> s.email, FALSE)"
          " OR COALESCE(o.valid_from <> s.valid_from, FALSE))")
_SAFE = ("(o.customer_name IS DISTINCT FROM s.customer_name OR o.customer_address IS DISTINCT FROM s.customer_address"
         " OR o.phone_number IS DISTINCT FROM s.phone_number OR o.email IS DISTINCT FROM s.email"
         " OR o.valid_from IS DISTINCT FROM s.valid_from)")
_UNMATCHED = ("SELECT customer_id, customer_name, customer_address, phone_number, email, valid_from, DATE '9999-12-31' "
              "FROM s WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM o)")
_CHANGED_NEW = ("SELECT DISTINCT customer_id, s_name, s_address, s_phone, s_email, new_from, DATE '9999-12-31' FROM m "
                "WHERE matched AND changed AND customer_id NOT IN (SELECT customer_id FROM m WHERE matched AND NOT changed)")

# SQL stating one batch's merge when its keys are unique (a single MERGE).
SCD2_CLOSE_ONLY_SQL = _SINGLE_SQL.replace("@CHANGED@", _PLAIN).replace("@INSERTED@", _UNMATCHED)
SCD2_COMPLETE_SQL = _SINGLE_SQL.replace("@CHANGED@", _SAFE).replace(
    "@INSERTED@", _UNMATCHED + "\nUNION ALL\n" + _CHANGED_NEW)


def written_version(spark: SparkSession, merged: DataFrame, name: str) -> DataFrame:
    """Write a merged dimension as a new snapshot and return it read back."""
    wh = Warehouse(spark, fresh_dir(spark, name))
    version = wh.write_dimension(merged, wh.new_dimension_version(1))
    return wh.read_dimension(version)


def _single_batch(spark: SparkSession, tables_dir: str, mode: str, batch: str) -> DataFrame:
    incoming = incoming_versions(spark, tables_dir).filter(F.col("date_str") == F.lit(batch))
    merged = merge_batches(Tables(spark, tables_dir).customer_dim, incoming, mode)
    return written_version(spark, merged, f"scd2-{mode}").select(*DIM_COLUMNS)


def scd2_close_only(spark: SparkSession, tables_dir: str, batch: str = SINGLE_BATCH) -> DataFrame:
    """Close-only merge of one batch: close changed versions, insert unknown keys only."""
    return _single_batch(spark, tables_dir, mg.CLOSE_ONLY, batch)


def scd2_complete(spark: SparkSession, tables_dir: str, batch: str = SINGLE_BATCH) -> DataFrame:
    """Complete SCD2 merge of one batch, comparing NULL-safely."""
    return _single_batch(spark, tables_dir, mg.COMPLETE, batch)


def backfill(spark: SparkSession, tables_dir: str, mode: str) -> Warehouse:
    """A warehouse whose dimension has every loadable batch merged, in ascending batch order.

    One fold applies all batches. The ledger gets a row per batch, so the
    version after each of them reads back with ``Warehouse.dimension_after``.
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, fresh_dir(spark, f"backfill-{mode}"))
    wh.initialize(None, t.customer_dim, None)
    applied = sorted(r[0] for r in admission.loadable(spark, tables_dir).collect())
    incoming = incoming_versions(spark, tables_dir).filter(rows_of(landed_files(t.file_arrivals, applied), applied))
    merged = merge_batches(wh.read_dimension(INITIAL_VERSION, open_only=True), incoming, mode)
    wh.commit(applied, 1, wh.write_dimension(merged, wh.new_dimension_version(1)))
    return wh


def latest_dimension(wh: Warehouse) -> DataFrame:
    return wh.read_dimension(wh.current_dimension_version())


def scd2_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete SCD2 merge applied batch after batch over the whole window."""
    return latest_dimension(backfill(spark, tables_dir, mg.COMPLETE)).select(*DIM_COLUMNS)


def scd2_backfill_close_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The close-only merge applied batch after batch, as the daily load does."""
    return latest_dimension(backfill(spark, tables_dir, mg.CLOSE_ONLY)).select(*DIM_COLUMNS)


REBUILD_CUSTOMER_HISTORY_SQL = f"""
WITH g AS ({QUALITY_GATE_SQL}),
v AS (
  SELECT customer_id, customer_name, customer_address, phone_number, email, valid_from, NULL AS date_str FROM customer_dim
  UNION ALL
  SELECT customer_id, customer_name, customer_address, phone_number, email, {day('valid_from')}, date_str
  FROM {CUSTOMERS} c WHERE date_str IN (SELECT date_str FROM g WHERE passed)
), d AS (
  SELECT customer_id, customer_name, customer_address, phone_number, email, valid_from, MAX(date_str) AS listed
  FROM v WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, customer_name, customer_address, phone_number, email, valid_from,
       COALESCE(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, listed NULLS FIRST,
                customer_name NULLS FIRST, customer_address NULLS FIRST, phone_number NULLS FIRST, email NULLS FIRST),
                DATE '9999-12-31') AS valid_to
FROM d
"""


def rebuild_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with every known version of a customer, without gaps or overlaps.

    Versions come from the stored dimension and from all customers files that
    pass the quality gate, in whatever order they were loaded.
    """
    passing = gate_verdicts(spark, tables_dir).filter(F.col("passed")).select("date_str")
    listed = incoming_versions(spark, tables_dir).join(passing, "date_str", "left_semi")
    stored = Tables(spark, tables_dir).customer_dim.withColumn("date_str", F.lit(None).cast("string"))
    columns = [SPEC.key, *SPEC.tracked]
    versions = (stored.select(*columns, "date_str").unionByName(listed.select(*columns, "date_str"))
                .filter(F.col(SPEC.key).isNotNull()).groupBy(*columns).agg(F.max("date_str").alias("last_listed")))
    ordered = ["last_listed", "customer_name", "customer_address", "phone_number", "email"]
    return written_version(spark, mg.with_lineage(rebuilt(versions, SPEC.key, "valid_from", ordered, SPEC.open_end), SPEC),
                           "rebuilt-history").select(*DIM_COLUMNS)


CHECK_ROW_GROWTH_SQL = f"""
WITH g AS ({QUALITY_GATE_SQL}),
c AS (SELECT * FROM {CUSTOMERS} x WHERE date_str IN (SELECT date_str FROM g WHERE passed)),
o AS (SELECT DISTINCT customer_id FROM customer_dim WHERE valid_to = DATE '9999-12-31' AND customer_id IS NOT NULL),
b AS (SELECT COUNT(*) AS n FROM customer_dim)
SELECT date_str, b.n AS rows_before, COUNT(*) AS incoming,
       b.n + COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM o)) AS rows_after,
       b.n + COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM o))
         > b.n + COUNT(*) AS anomaly
FROM c, b GROUP BY date_str, b.n
"""


def growth_events(growth: DataFrame, job: str = "booking_load") -> DataFrame:
    """A non-fatal ``row_count_anomaly`` event for every batch whose merge grew too much."""
    detail = F.to_json(F.struct(F.lit(job).alias("job_name"), "date_str",
                                F.col("rows_before").alias("row_count_before"),
                                F.col("rows_after").alias("row_count_after"),
                                (F.col("rows_before") + F.col("incoming")).alias("expected_max")))
    return growth.filter(F.col("anomaly")).select(
        F.lit(job).alias("job_name"), "date_str", F.lit("row_count_anomaly").alias("event_type"),
        detail.alias("detail"), F.lit(None).cast("bigint").alias("commit_seq"))


def check_row_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passing batch merged alone: rows before, incoming, after, and the warning.

    The per-batch counts are staged once; anomalies become audit events.
    """
    passing = gate_verdicts(spark, tables_dir).filter(F.col("passed")).select("date_str")
    incoming = incoming_versions(spark, tables_dir).join(passing, "date_str", "left_semi")
    wh = Warehouse(spark, fresh_dir(spark, "row-growth"))
    growth = wh.stage(mg.independent_growth(Tables(spark, tables_dir).customer_dim, incoming, "date_str", SPEC),
                      "growth")
    wh.append_events(growth_events(growth))
    return growth


def feed_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of customers derived from successive customers files."""
    return mg.change_log(customers(spark, tables_dir), "customer_id", "date_str",
                         ["customer_name", "customer_address", "phone_number", "email", "valid_from"])



def backfill_changes(spark: SparkSession, tables_dir: str, mode: str = mg.CLOSE_ONLY) -> DataFrame:
    """Per applied batch: versions inserted, versions closed and open rows after it.

    Read from the lineage columns of the backfilled dimension (``added_in``,
    ``closed_in``), so one fold yields the audit of every batch. The running
    open count is a window over one row per batch.
    """
    wh = backfill(spark, tables_dir, mode)
    merged = latest_dimension(wh)
    initial_open = merged.filter(F.col("added_in").isNull()).agg(
        F.count_if((F.col("valid_to") == F.lit(mg.OPEN_END)) | F.col("closed_in").isNotNull()).alias("n"))
    inserted = (merged.filter(F.col("added_in").isNotNull())
                .groupBy(F.col("added_in").alias("date_str")).agg(F.count(F.lit(1)).alias("inserted")))
    closed = (merged.filter(F.col("closed_in").isNotNull())
              .groupBy(F.col("closed_in").alias("date_str")).agg(F.count(F.lit(1)).alias("closed")))
    batches = wh.read_ledger().select("date_str")
    zero = F.lit(0).cast("bigint")
    per = (batches.join(inserted, "date_str", "left").join(closed, "date_str", "left")
                  .select("date_str", F.coalesce("inserted", zero).alias("inserted"),
                          F.coalesce("closed", zero).alias("closed")))
    w = Window.orderBy("date_str").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per.crossJoin(F.broadcast(initial_open))
               .select("date_str", "inserted", "closed",
                       (F.col("n") + F.sum(F.col("inserted") - F.col("closed")).over(w)).cast("bigint")
                       .alias("open_after")))


CHURN_COLUMNS = ["customer_name", "customer_address", "phone_number", "email", "valid_from"]


def attribute_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: batches listing them, changes seen, and changes per tracked column.

    Built on the change log, one row per customer; the per-column counts tell
    which attributes actually move, to choose what the history should track.
    """
    log = feed_change_log(spark, tables_dir)
    per_column = [F.count_if(F.array_contains("changed_columns", c)).alias(f"{c}_changes") for c in CHURN_COLUMNS]
    listed = (customers(spark, tables_dir).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("date_str").alias("batches")))
    changes = log.groupBy("customer_id").agg(F.count_if(F.col("change") == "changed").alias("changes"), *per_column)
    return listed.join(changes, "customer_id", "left").fillna(0)


AUDIT_BATCH = "2025-05-31"


def dimension_at_batch(spark: SparkSession, tables_dir: str, batch: str = AUDIT_BATCH,
                       mode: str = mg.CLOSE_ONLY) -> DataFrame:
    """The dimension as it stood after the load applied ``batch`` (and every earlier batch)."""
    return backfill(spark, tables_dir, mode).dimension_after(batch)

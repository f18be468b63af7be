"""The daily load: pair files, skip processed batches, gate, upsert, merge, commit.

``run_load`` takes every batch that has landed, in one run:

1. admission - pairing, ledger check and the 19-check quality gate give each
   batch a status; the statuses are written first (a small table) and read
   back, so later steps do not recompute the gate;
2. quality outputs - the report, violating rows and quarantine list are
   written per batch, and failure events are appended to the audit table;
3. fact - the loaded batches' aggregate is upserted into their partitions;
4. dimension - the loaded batches are folded into the open versions of the
   committed dimension in ascending batch order and written as a new version
   (closed history is not rewritten); a row-growth check runs for
   each batch and anomalies become events;
5. ledger - one row per loaded batch is appended, naming the new snapshot,
   and read back; a missing row raises after a ``checkpoint_failure`` event.

A run that was stopped leaves the results of its completed steps behind. The next
run over the same files goes on from them, until a ledger row ends that commit.

Only batch labels, file names and verdicts reach the driver, never data rows. Feeds are
read once per step with the loaded batches' file paths pushed to the scan.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.functions import batch_label, parse_day
from batchmart.operators import arrivals as arr
from batchmart.operators import merge as mg
from batchmart.operators import quality as q
from batchmart.operators import transforms as tr
from batchmart.operators.merge import with_lineage
from batchmart.plans import admission
from batchmart.plans.events import JOB_NAME, event_columns
from batchmart.plans.facts import booking_fact
from batchmart.plans.feeds import bookings, customers, landed_files, rows_of
from batchmart.plans.merges import growth_events
from batchmart.plans.quality import customers_checked, evaluated, quarantine
from batchmart.plans.sinks import first_dimension
from batchmart.rules import BOOKING_RULES, CUSTOMER_RULES
from batchmart.schemas import BOOKING_FEED, CUSTOMER_FEED, DIMENSION
from batchmart.session import fresh_dir, run_concurrently
from batchmart.sources.csv import read_landed
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import SPEC, Warehouse

STATUS = T.StructType([
    T.StructField("date_str", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_ordinal", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("bookings_dropped", T.LongType()),
])


class LoadFailure(RuntimeError):
    """A fatal failure of the load, raised after its audit event is written."""


def failure_events(status: DataFrame, job: str = JOB_NAME) -> DataFrame:
    """Typed events for batches that were not loaded, with a JSON detail."""
    unpaired = status.filter(F.col("status") == admission.UNPAIRED).select(
        *event_columns(job, "file_check_failure", F.concat(F.lit("Missing paired file for "), F.col("date_str"))))
    done = status.filter(F.col("status") == admission.ALREADY_PROCESSED).select(
        *event_columns(job, "checkpoint_failure",
                F.concat(F.lit("File pair for "), F.col("date_str"), F.lit(" already processed"))))
    rejected = status.filter(F.col("status") == admission.REJECTED).select(
        *event_columns(job, "data_quality_failure", F.col("message")))
    return unpaired.unionByName(done).unionByName(rejected)


def added_per_batch(new_rows: DataFrame, base_active: DataFrame, spec: mg.Scd2Spec = mg.Scd2Spec()) -> DataFrame:
    """Rows each batch added in one merge, from the version's own parts.

    Every open row of the base reappears exactly once in the new parts (still
    open, or now closed), so subtracting the base's open rows by ``added_in``
    leaves the rows this merge inserted; inherited history is not read.
    """
    plus = new_rows.select(F.col(spec.added_in).alias("date_str"), F.lit(1).alias("d"))
    minus = base_active.select(F.col(spec.added_in).alias("date_str"), F.lit(-1).alias("d"))
    return (plus.unionByName(minus).filter(F.col("date_str").isNotNull())
                .groupBy("date_str").agg(F.sum("d").cast("bigint").alias("added")))


def growth_per_batch(before_rows: int, added: DataFrame, incoming: DataFrame,
                     order: Sequence[str]) -> DataFrame:
    """Rows before and after each batch's merge, in apply order.

    ``added`` holds rows inserted per batch (``added_per_batch``) and
    ``incoming`` listing counts per (customer, batch), as from
    ``transforms.all_listings``. Each merge changes the row count by the rows
    it inserted, so the counts after every batch are a running sum over the
    batches in apply order; no intermediate version has to be materialized.
    """
    inc = incoming.groupBy("date_str").agg(F.sum("listings").alias("incoming"))
    seq = added.sparkSession.createDataFrame([(d, i) for i, d in enumerate(order)], "date_str string, pos int")
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (seq.join(inc, "date_str", "left").join(added, "date_str", "left")
              .withColumn("rows_after", F.lit(before_rows) + F.sum(F.coalesce("added", F.lit(0))).over(w))
              .withColumn("incoming", F.coalesce("incoming", F.lit(0)).cast("bigint")))
    out = out.withColumn("rows_before", F.col("rows_after") - F.coalesce("added", F.lit(0)))
    return out.select("date_str", F.col("rows_before").cast("bigint"), "incoming",
                      F.col("rows_after").cast("bigint"),
                      (F.col("rows_after") > F.col("rows_before") + F.col("incoming")).alias("anomaly"))


def run_id(t: Tables, files: dict[str, list[str]], seq: int, *settings) -> str:
    """Name of a run, the same again only for the same commit, settings, landed files and stored feeds."""
    stored = [sorted(feed.inputFiles()) for feed in (t.booking_feed, t.customer_feed)]
    if not all(stored):
        return uuid.uuid4().hex  # feeds that are not read from files cannot be told apart
    landed = F.col("object_key").isin([name for names in files.values() for name in names])
    content = sorted(tuple(r) for r in t.file_arrivals.filter(landed).select("object_key", "etag").distinct().collect())
    return hashlib.sha256(repr((seq, settings, content, stored)).encode()).hexdigest()[:32]


def run_load(spark: SparkSession, tables: str | Tables, warehouse: Warehouse,
             reprocess: Sequence[str] = (), batches: Sequence[str] | None = None, mode: str = mg.CLOSE_ONLY,
             job: str = JOB_NAME, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Run the load over every landed batch and return one status row per batch.

    ``tables`` is a folder of tables, or tables of any origin. ``batches``
    names the only batches to look at, which are applied in that order rather
    than by label; one that has not landed is unpaired. Batches in the ledger are not read again, and a warehouse
    without tables gets them: the first loaded batch becomes the dimension.
    ``reprocess`` names batches to load again although the ledger lists
    them. ``mode`` is the SCD2 merge (close-only, the load's default, or
    complete). ``on_step`` is called with the name of each step before it
    runs ('fact', 'fact:publish', 'dimension', 'growth', 'ledger',
    'ledger:verify'), for progress reporting.
    """
    step = on_step or (lambda name: None)
    t = Tables.of(spark, tables)
    stages_before = len(warehouse.stages)
    ledger = warehouse.read_ledger()
    seq = warehouse.next_commit_seq()

    # 1. admission: the 19 verdicts per batch are computed once and staged
    #    (one row per batch), then the gate, report and statuses reuse them.
    #    Only files of batches that may load are read.
    paired = arr.pair(t.file_arrivals).select("date_str", "ready")
    if batches is not None:
        named = spark.createDataFrame([(d,) for d in sorted(set(batches))], "date_str string")
        paired = named.join(paired, "date_str", "left").withColumn("ready", F.coalesce("ready", F.lit(False)))
    done = ledger.filter(~F.col("date_str").isin(list(reprocess))) if reprocess else ledger
    pending = paired.filter("ready").join(done, "date_str", "left_anti").select("date_str")
    to_check = sorted(r[0] for r in pending.collect())
    files = landed_files(t.file_arrivals, to_check)
    checked = rows_of(files, to_check)
    run = run_id(t, files, seq, list(reprocess), batches and list(batches), mode, job)
    kept = [f"{name}-{run}" for name in ("checks", "outputs", "booking-groups", "listings", "fact-rows")]
    checks_kept, outputs_kept, groups_kept, listings_kept, fact_kept = kept
    ev = warehouse.kept(evaluated(spark, t, pending, checked), checks_kept)
    gate = q.gate(ev)
    status = warehouse.stage(admission.admit(paired, ledger, gate, reprocess), "status")
    loaded = sorted(r[0] for r in status.filter(F.col("status") == admission.LOADED)
                    .select("date_str").collect())
    if batches is not None:
        loaded.sort(key=list(batches).index)

    # 2. quality outputs and failure events: independent writes, run as concurrent jobs
    rejected = gate.filter(~F.col("passed"))
    violations = (q.violations(bookings(spark, t).filter(checked), BOOKING_RULES, "booking_id")
                  .unionByName(q.violations(customers_checked(spark, t).filter(checked), CUSTOMER_RULES, "customer_id")))
    listed = quarantine(arr.feed_files(t.file_arrivals), rejected, t.booking_feed.filter(checked), t.customer_feed.filter(checked))
    events = failure_events(status, job).withColumn("commit_seq", F.lit(seq).cast("bigint"))
    warehouse.once(outputs_kept, lambda: run_concurrently(
        lambda: warehouse.write_quality("report", q.report(ev)),
        lambda: warehouse.write_quality("violations", violations),
        lambda: warehouse.write_quality("quarantine", listed),
        lambda: warehouse.append_events(events)))

    if not loaded:
        warehouse.remove_kept(kept)
        return status.withColumn("bookings_dropped", F.lit(None).cast("bigint")).select(*STATUS.names)

    rows = rows_of(files, loaded)
    b, c = bookings(spark, t).filter(rows), warehouse.without_erased(customers(spark, t).filter(rows))
    # Bookings reduced once per (batch, customer, type) and listings per
    # (customer, batch): the fact, the dropped count and the growth check
    # all read these instead of the raw feeds.
    groups, listings = run_concurrently(
        lambda: warehouse.kept(tr.booking_groups(b), groups_kept),
        lambda: warehouse.kept(tr.all_listings(c), listings_kept))

    # 3. fact
    step("fact")
    warehouse.upsert_fact(warehouse.kept(tr.fact_from_groups(groups, listings), fact_kept), loaded,
                          before_publish=lambda: step("fact:publish"))

    # 4. dimension
    step("dimension")
    try:
        current, merging = warehouse.current_dimension_version(), loaded
        if current is None:
            first = first_dimension(c, loaded[0]).withColumn(SPEC.added_in, F.lit(loaded[0]))
            active, merging = warehouse.stage(with_lineage(first, SPEC), "first-dimension"), loaded[1:]
            rows_before = active.count()
        else:
            # Only open versions with a key can change; closed history is counted, not read.
            active = warehouse.read_dimension(current, open_only=True)
            rows_before = warehouse.read_dimension(current).count()
        incoming = c.filter(F.col("date_str").isin(merging)).withColumn("valid_from", parse_day("valid_from"))
        place = F.array_position(F.lit(merging), F.col("date_str")) if merging else F.lit(0)
        merged = mg.scd2_merge(active, incoming, place, F.col("date_str"), mg.Scd2Spec(), mode)
        version = warehouse.new_dimension_version(seq, run)
        if not warehouse.has_dimension(version):
            warehouse.write_dimension(merged, version)
    except Exception as exc:  # the event carries the error text, then the run fails
        err = spark.createDataFrame([(d, str(exc)) for d in loaded], "date_str string, error string")
        warehouse.append_events(err.select(*event_columns(job, "scd_merge_failure", F.col("error")),
                                           F.lit(seq).cast("bigint").alias("commit_seq")))
        raise
    step("growth")
    added = added_per_batch(warehouse.read_dimension(version, own_only=True), active)
    growth = growth_per_batch(rows_before, added, listings, merging)
    anomalies = growth_events(growth, job).withColumn("commit_seq", F.lit(seq).cast("bigint"))
    warehouse.append_events(anomalies)
    dropped = tr.dropped_from_groups(groups, listings)
    temporary = warehouse.stages[stages_before:]
    result = warehouse.stage(
        status.join(dropped, "date_str", "left")
              .withColumn("bookings_dropped",
                          F.when(F.col("status") == admission.LOADED,
                                 F.coalesce("bookings_dropped", F.lit(0)).cast("bigint")))
              .select(*STATUS.names), "result")

    # 5. ledger, last
    step("ledger")
    missing = warehouse.commit(loaded, seq, version, before_verify=lambda: step("ledger:verify"))
    if missing:
        ev_rows = spark.createDataFrame([(d,) for d in missing], "date_str string")
        warehouse.append_events(ev_rows.select(
            *event_columns(job, "checkpoint_failure",
                    F.concat(F.lit("Ledger read-back is missing "), F.col("date_str"))),
            F.lit(seq).cast("bigint").alias("commit_seq")))
        raise LoadFailure(f"ledger read-back is missing {missing}")
    warehouse.remove_stages(temporary)
    warehouse.remove_kept(kept)
    return result


def new_warehouse(spark: SparkSession, tables_dir: str, name: str = "warehouse") -> Warehouse:
    """A fresh warehouse under the shared folder, started from the given tables."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, fresh_dir(spark, name))
    wh.initialize(t.fact_prior, t.customer_dim, t.processed_ledger)
    return wh


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load over every landed batch; one status row per batch."""
    return run_load(spark, tables_dir, new_warehouse(spark, tables_dir))


def first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the load into a warehouse without any table."""
    wh = Warehouse(spark, fresh_dir(spark, "first-load"))
    run_load(spark, tables_dir, wh)
    version = wh.current_dimension_version()
    columns = [f.name for f in DIMENSION.fields]
    return wh.read_dimension(version).select(*columns) if version else spark.createDataFrame([], DIMENSION)


NAMED_KEY = "source/customer-data/customers_2025-05-20.csv"


def load_named_batch(spark: SparkSession, tables_dir: str, object_key: str = NAMED_KEY) -> DataFrame:
    """Load the batch that a file belongs to, alone; one row of what was read and changed."""
    label = spark.createDataFrame([(object_key,)], "object_key string").select(batch_label("object_key")).first()[0]
    wh = new_warehouse(spark, tables_dir)

    def sizes() -> list[int]:
        is_open = F.count_if(F.col("valid_to") == F.lit(SPEC.open_end))
        return list(wh.read_dimension(wh.current_dimension_version()).agg(F.count("*"), is_open).first())

    of_batch = F.col("date_str") == label
    before = sizes()
    status = run_load(spark, tables_dir, wh, batches=[label]).first()["status"]
    fact = booking_fact(spark, tables_dir).filter(of_batch).count() if status == admission.LOADED else 0
    feeds = [feed(spark, tables_dir).filter(of_batch).count() for feed in (bookings, customers)]
    return spark.createDataFrame([(label, status, *feeds, fact, *before, *sizes())], NAMED_LOAD)


NAMED_LOAD = """date_str string, status string, booking_rows bigint, customer_rows bigint, fact_rows bigint,
    dimension_rows_before bigint, open_rows_before bigint, dimension_rows_after bigint, open_rows_after bigint"""


def daily_load_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after the daily load, read back from storage."""
    wh = new_warehouse(spark, tables_dir)
    run_load(spark, tables_dir, wh)
    return wh.read_fact()


def ledger_after_load(wh: Warehouse) -> DataFrame:
    return wh.read_ledger().select("date_str", F.col("commit_seq").isNotNull().alias("is_new"))


def ledger_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after the load: prior rows plus one new row per loaded batch."""
    wh = new_warehouse(spark, tables_dir)
    run_load(spark, tables_dir, wh)
    return ledger_after_load(wh)


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events raised by one run of the load, read back from the audit table."""
    wh = new_warehouse(spark, tables_dir)
    run_load(spark, tables_dir, wh)
    return wh.read_events().select("job_name", "date_str", "event_type", "detail")


REPROCESS = ("2025-05-02", "2025-05-03")


def reprocess_batch(spark: SparkSession, tables_dir: str, reprocess: Sequence[str] = REPROCESS) -> DataFrame:
    """Reload batches already in the ledger; return their fact rows afterwards."""
    wh = new_warehouse(spark, tables_dir)
    run_load(spark, tables_dir, wh, reprocess=reprocess)
    return wh.read_fact(list(reprocess))


FACT_STATE_BATCH = "2025-05-31"


def fact_at_batch(spark: SparkSession, tables_dir: str, batch: str = FACT_STATE_BATCH) -> DataFrame:
    """The fact table as it stood after ``batch`` was loaded, although an older one was reloaded since."""
    wh = new_warehouse(spark, tables_dir)
    run_load(spark, tables_dir, wh)
    run_load(spark, tables_dir, wh, reprocess=REPROCESS[:1], batches=REPROCESS[:1])
    return wh.read_fact(after_batch=batch)


def load_launched_batches(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per feed-file notification whether its batch has both files, after loading those that do."""
    wh = warehouse or new_warehouse(spark, tables_dir)
    decisions = arr.launches(Tables(spark, tables_dir).file_arrivals)
    run_load(spark, tables_dir, wh, batches=arr.launch_order(decisions))
    return decisions


def load_files(spark: SparkSession, landing: str, tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Run the load from CSV files under ``landing``, whose keys ``tables.file_arrivals`` lists.

    Files of batches that the ledger lists are not opened. The parsed rows are
    staged, as files whose values span lines are slow to parse again.
    """
    files = arr.feed_files(tables.file_arrivals).join(warehouse.read_ledger(), "date_str", "left_anti").collect()

    def parsed(name: str, kind: str, schema: T.StructType) -> DataFrame:
        return warehouse.stage(read_landed(spark, landing, [f["object_key"] for f in files if f["feed"] == kind], schema), name)

    booking_feed, customer_feed = run_concurrently(
        lambda: parsed("booking_feed", arr.FEEDS[0], BOOKING_FEED),
        lambda: parsed("customer_feed", arr.FEEDS[1], CUSTOMER_FEED))
    return run_load(spark, Tables(spark, tables.root, {"booking_feed": booking_feed, "customer_feed": customer_feed}), warehouse)


def resubmit(spark: SparkSession, tables: Tables, warehouse: Warehouse, batches: Sequence[str]) -> DataFrame:
    """Load the corrected files of rejected ``batches``; a status row per batch with its fact rows."""
    status = run_load(spark, tables, warehouse, batches=sorted(batches))
    added = booking_fact(spark, tables).groupBy("date_str").agg(F.count("*").alias("rows"))
    put = F.when(F.col("status") == admission.LOADED, F.col("rows"))
    return status.join(added, "date_str", "left").select(
        "date_str", "status", "failed_ordinal", "message", F.coalesce(put, F.lit(0)).cast("bigint").alias("fact_rows"))


# SQL stating the load's outputs over the input tables.
_STATUS_CORE_SQL = """
WITH g AS ({gate}), p AS ({paired}), d AS ({summary}),
s AS (
  SELECT p.date_str,
         CASE WHEN NOT p.ready THEN 'unpaired'
              WHEN p.date_str IN (SELECT date_str FROM processed_ledger) THEN 'already_processed'
              WHEN NOT g.passed THEN 'rejected' ELSE 'loaded' END AS status,
         g.failed_ordinal, g.message
  FROM p LEFT JOIN g ON p.date_str = g.date_str
)
SELECT s.date_str, s.status,
       CAST(CASE WHEN s.status = 'rejected' THEN s.failed_ordinal END AS INTEGER) AS failed_ordinal,
       CASE WHEN s.status = 'rejected' THEN s.message END AS message,
       CAST(CASE WHEN s.status = 'loaded' THEN COALESCE(d.dropped_bookings, 0) END AS BIGINT) AS bookings_dropped
FROM s LEFT JOIN d ON s.date_str = d.date_str
"""


def _status_sql() -> str:
    from batchmart.plans.batches import PAIRED_BATCHES_SQL
    from batchmart.plans.feed_stats import BATCH_SUMMARY_SQL
    from batchmart.plans.quality import QUALITY_GATE_SQL
    return _STATUS_CORE_SQL.format(gate=QUALITY_GATE_SQL, paired=PAIRED_BATCHES_SQL, summary=BATCH_SUMMARY_SQL)


DAILY_LOAD_SQL = _status_sql()


def _fact_after_sql(loaded_filter: str) -> str:
    from batchmart.plans.facts import BOOKING_FACT_SQL
    return f"""
WITH st AS ({DAILY_LOAD_SQL}), s AS (SELECT * FROM ({BOOKING_FACT_SQL}) f WHERE {loaded_filter})
SELECT t.* FROM fact_prior t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.booking_type IS NOT DISTINCT FROM t.booking_type
                  AND s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.date_str = t.date_str)
UNION ALL SELECT * FROM s
"""


DAILY_LOAD_FACT_TABLE_SQL = _fact_after_sql("date_str IN (SELECT date_str FROM st WHERE status = 'loaded')")

LEDGER_COMMIT_SQL = f"""
WITH st AS ({DAILY_LOAD_SQL})
SELECT date_str, FALSE AS is_new FROM processed_ledger
UNION ALL SELECT date_str, TRUE FROM st WHERE status = 'loaded'
"""

AUDIT_EVENTS_SQL = f"""
WITH st AS ({DAILY_LOAD_SQL})
SELECT 'booking_load' AS job_name, date_str,
       CASE status WHEN 'unpaired' THEN 'file_check_failure' WHEN 'already_processed' THEN 'checkpoint_failure'
                   ELSE 'data_quality_failure' END AS event_type,
       to_json(struct_pack(job_name := 'booking_load', date_str := date_str,
               error := CASE status WHEN 'unpaired' THEN 'Missing paired file for ' || date_str
                                    WHEN 'already_processed' THEN 'File pair for ' || date_str || ' already processed'
                                    ELSE message END))::VARCHAR AS detail
FROM st WHERE status <> 'loaded'
"""

FACT_AT_BATCH_SQL = _fact_after_sql(
    f"date_str IN (SELECT date_str FROM st WHERE status = 'loaded' AND date_str <= '{FACT_STATE_BATCH}')")

_REPROCESS_SQL_CORE = """
WITH g AS ({gate}), p AS ({paired}),
ok AS (SELECT p.date_str FROM p JOIN g ON p.date_str = g.date_str
       WHERE p.ready AND g.passed AND p.date_str IN ('2025-05-02', '2025-05-03')),
s AS (SELECT * FROM ({fact}) f WHERE date_str IN (SELECT date_str FROM ok)),
t AS (SELECT * FROM fact_prior WHERE date_str IN ('2025-05-02', '2025-05-03'))
SELECT t.* FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.booking_type IS NOT DISTINCT FROM t.booking_type
                  AND s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.date_str = t.date_str)
UNION ALL SELECT * FROM s
"""


def _reprocess_sql() -> str:
    from batchmart.plans.batches import PAIRED_BATCHES_SQL
    from batchmart.plans.facts import BOOKING_FACT_SQL
    from batchmart.plans.quality import QUALITY_GATE_SQL
    return _REPROCESS_SQL_CORE.format(gate=QUALITY_GATE_SQL, paired=PAIRED_BATCHES_SQL, fact=BOOKING_FACT_SQL)


REPROCESS_BATCH_SQL = _reprocess_sql()

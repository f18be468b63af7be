"""The load's tables in plain Parquet under one root folder.

Layout::

    <root>/fact/write=<n>/step=<i>/date_str=<label>/...   booking fact: the batches that each write replaced
    <root>/dimension/erasure=<n>/version=<name>/open=<bool>/...   customer history: the rows each load wrote
    <root>/erased/...                     ids of customers whose personal data must not be stored
    <root>/ledger/...                     append-only ledger of loaded batches
    <root>/audit/...                      append-only audit events
    <root>/quality/{report,violations,quarantine}/date_str=<label>/...
    <root>/staging/<name>/...             intermediate results of one run

Every table only grows. What is current, and what was current earlier, are
filters on the columns in these paths. Writes are ordered so that a run can
stop anywhere and be started again:

* a write to the fact or dimension goes to a hidden folder, which then gets its name;
* a dimension version only becomes current when a ledger row names it;
* ledger rows are appended last, in one file per commit, and read back;
* steps that a stopped run completed are not repeated for the same input (``once``, ``kept``).

The design assumes one writer per warehouse at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmart.operators.merge import Scd2Spec, upsert, version_after, with_lineage
from batchmart.schemas import DIMENSION, FACT, FACT_KEYS
from batchmart.session import run_concurrently

LEDGER = T.StructType([
    T.StructField("date_str", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("commit_seq", T.LongType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

AUDIT = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("commit_seq", T.LongType()),
])

SPEC = Scd2Spec()
INITIAL_VERSION = "v000000-initial"
PERSONAL = ["customer_name", "customer_address", "phone_number", "email"]
DIMENSION_STORED = T.StructType(DIMENSION.fields + [
    T.StructField(SPEC.added_in, T.StringType()),
    T.StructField(SPEC.closed_in, T.StringType()),
])
FACT_STORED = T.StructType(FACT.fields + [T.StructField("write", T.IntegerType()), T.StructField("step", T.IntegerType())])



def _label() -> Column:
    """A row's batch; an empty label is stored like a missing one."""
    return F.coalesce("date_str", F.lit("")).alias("date_str")


def for_partitioned_write(df: DataFrame, column: str = "date_str") -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The ``rebalance`` hint hash-partitions by ``column`` and lets AQE split a
    hot partition value over several tasks and merge small ones, so each
    batch label is written as few files without one task taking a hot batch.
    """
    return df.hint("rebalance", column)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Warehouse:
    """The fact, dimension, ledger and audit tables of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stages: list[str] = []

    # paths -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def fact_path(self) -> str:
        return self.path("fact")

    @property
    def ledger_path(self) -> str:
        return self.path("ledger")

    @property
    def audit_path(self) -> str:
        return self.path("audit")

    def staging(self, name: str) -> str:
        path = self.path("staging", f"{name}-{uuid.uuid4().hex[:12]}")
        self.stages.append(path)
        return path

    def once(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless it was completed under this name before."""
        path = self.path("staging", f"{name}-done")
        if not _exists(self.spark, path):
            action()
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
            self.stages.append(path)

    def kept(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stage``, but a result that was completed under this name before is read instead."""
        path = self.path("staging", name)
        if not _exists(self.spark, path):
            self._publish(df, [], path)
            self.stages.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove_stages(self, stages: Sequence[str]) -> None:
        """Delete intermediate results that this object wrote and nobody reads any more."""
        for path in set(stages) & set(self.stages):
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            self.stages.remove(path)

    def remove_kept(self, names: Sequence[str]) -> None:
        """Delete what this object stored under ``names`` with ``kept`` and ``once``."""
        self.remove_stages([self.path("staging", f"{name}{end}") for name in names for end in ("", "-done")])

    # set-up ----------------------------------------------------------------
    def initialize(self, fact: DataFrame | None, dimension: DataFrame | None,
                   ledger: DataFrame | None) -> None:
        """Write the starting tables of a new deployment (skips existing ones).

        The three tables are independent, so they are written as concurrent jobs.
        """
        actions = []
        if fact is not None and not _exists(self.spark, self.fact_path):
            actions.append(lambda: self.create_fact(fact))
        if dimension is not None and self.current_dimension_version() is None:
            self.stages.append(self.dimension_path)
            actions.append(lambda: self.write_dimension(with_lineage(dimension, SPEC), INITIAL_VERSION))
        if ledger is not None and not _exists(self.spark, self.ledger_path):
            actions.append(lambda: (ledger.select("date_str", "recorded_at",
                                                  F.lit(None).cast("bigint").alias("commit_seq"),
                                                  F.lit(None).cast("string").alias("dimension"),
                                                  F.lit(None).cast("int").alias("position"))
                                    .coalesce(1).write.mode("append").parquet(self.ledger_path)))
        run_concurrently(*actions)

    # fact ------------------------------------------------------------------
    #
    # A write replaces whole batches by adding their new rows; a batch's latest
    # write counts. ``step`` is the batch's place among those of its write, so
    # (write, step) orders all changes that the table ever saw.

    def create_fact(self, fact: DataFrame) -> None:
        """Write the first rows of a fact table, partitioned by batch label."""
        self._add_fact(fact, 0, F.lit(0))

    def replace_fact(self, rows: DataFrame, dates: Sequence[str], before_publish=None) -> None:
        """Replace the batches ``dates``, applied in that order, with ``rows``, in one step.

        A batch without any of the rows stays as it is.
        """
        step = F.array_position(F.lit(list(dates)), _label())
        self._add_fact(rows, max(self.fact_writes(), default=0) + 1, step, before_publish)

    def _add_fact(self, rows: DataFrame, write: int, step: Column, before_publish=None) -> None:
        rows = for_partitioned_write(rows.select(*FACT.names, step.cast("int").alias("step")))
        self._publish(rows, ["step", "date_str"], os.path.join(self.fact_path, f"write={write}"), before_publish)

    def _publish(self, rows: DataFrame, partitions: list[str], folder: str, before_publish=None) -> None:
        """Write a new folder that appears at once with all of its rows."""
        hidden = os.path.join(os.path.dirname(folder), f".{uuid.uuid4().hex}")
        rows.write.partitionBy(*partitions).parquet(hidden)
        if before_publish is not None:
            before_publish()
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(hidden).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path(folder)) or not fs.rename(path(hidden), path(folder)):
            raise OSError(f"{folder} could not be written")

    def _numbers(self, parent: str, column: str) -> list[int]:
        """The numbers of the folders ``<column>=<number>`` in ``parent``, in order."""
        if not _exists(self.spark, parent):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName().split("=") for f in found]
        return sorted(int(name[1]) for name in names if name[0] == column)

    def fact_writes(self) -> list[int]:
        """Numbers of all writes to the fact, in order."""
        return self._numbers(self.fact_path, "write")

    def read_fact(self, dates: Sequence[str] | None = None, after_batch: str | None = None) -> DataFrame:
        """The fact table; with ``dates`` only those partitions are listed and read.

        ``after_batch`` gives the table as it stood when that batch had just
        been loaded for the first time. If it never was, the last batch loaded
        before it (by label) counts, or else the table as it was created.
        """
        changes = self._fact_changes(dates if after_batch is None else None)
        if after_batch is not None:
            loaded = [c for c in changes if c[0] > 0 and c[2] <= after_batch]
            reached = max((c[2] for c in loaded), default=None)
            last = min((c for c in loaded if c[2] == reached), default=(0, 0, ""))
            changes = [c for c in changes if c[:2] <= last[:2]]
        return self._fact_after(changes, dates)

    def fact_before_and_after(self, write: int) -> tuple[DataFrame, DataFrame]:
        """The batches that one write replaced, as they were before it and after it."""
        changes = self._fact_changes()
        dates = [date for number, _, date in changes if number == write]
        before, after = ([c for c in changes if c[0] < end] for end in (write, write + 1))
        return self._fact_after(before, dates), self._fact_after(after, dates)

    def upsert_fact(self, source: DataFrame, dates: Sequence[str],
                    before_publish=None) -> None:
        """Upsert ``source`` (rows of ``dates`` only) into the fact by key.

        Only the partitions of ``dates`` are read and written, once.
        """
        if dates:
            self.replace_fact(upsert(self.read_fact(dates), source, FACT_KEYS), dates, before_publish)

    def _fact_rows(self, dates: Sequence[str] | None) -> DataFrame:
        if not self.fact_writes():
            return self.spark.createDataFrame([], FACT_STORED)
        rows = self.spark.read.schema(FACT_STORED).parquet(self.fact_path)
        return rows if dates is None else rows.filter(_label().isin(list(dates)))

    def _fact_changes(self, dates: Sequence[str] | None = None) -> list[tuple[int, int, str]]:
        """(write, step, batch) of every batch that a write replaced, in order."""
        return sorted(tuple(r) for r in self._fact_rows(dates).select("write", "step", _label()).distinct().collect())

    def _fact_after(self, changes: list[tuple[int, int, str]], dates: Sequence[str] | None) -> DataFrame:
        latest = {date: f"{write}/{step}/{date}" for write, step, date in changes}
        current = F.concat_ws("/", "write", "step", _label()).isin(list(latest.values()))
        return self._fact_rows(dates).filter(current).select(*FACT.names)

    # dimension -------------------------------------------------------------
    #
    # Closed versions and rows with a NULL key can never change again, so a load
    # writes each of them once. It writes the open versions anew. A dimension
    # version is its own open rows and the closed rows of all loads up to it, so
    # the cost of a load follows the open rows and the batch, not the history.

    def write_dimension(self, dim: DataFrame, version: str) -> str:
        """Write what a load leaves open and what it closed; ``version`` is a new name."""
        is_open = F.coalesce((F.col("valid_to") == F.lit(SPEC.open_end)) & F.col(SPEC.key).isNotNull(), F.lit(False))
        self._publish(dim.select(*DIMENSION_STORED.names, is_open.alias("open")), ["open"],
                      os.path.join(self.dimension_path, f"version={version}"))
        return version

    def has_dimension(self, version: str) -> bool:
        """Whether the rows of ``version`` were written, all of which appear at once."""
        return _exists(self.spark, os.path.join(self.dimension_path, f"version={version}"))

    def new_dimension_version(self, seq: int, run: str | None = None) -> str:
        return f"v{seq:06d}-{run or uuid.uuid4().hex[:8]}"

    def read_dimension(self, version: str, open_only: bool = False, own_only: bool = False) -> DataFrame:
        """A dimension version: all rows, only its open versions with a key
        (``open_only``), or only the rows that this version's load wrote (``own_only``).
        """
        rows = self._dimension_rows()
        own = F.col("version") == version
        if open_only:
            own = own & F.col("open")
        elif not own_only:
            own = own | (F.col("version").isin(self._versions_before(version)) & ~F.col("open"))
        return rows.filter(own).select(*DIMENSION_STORED.names)

    def _dimension_rows(self) -> DataFrame:
        path_columns = [T.StructField("version", T.StringType()), T.StructField("open", T.BooleanType())]
        return self.spark.read.schema(T.StructType(DIMENSION_STORED.fields + path_columns)).parquet(self.dimension_path)

    @property
    def dimension_path(self) -> str:
        return self.path("dimension", f"erasure={max(self._numbers(self.path('dimension'), 'erasure'), default=0)}")

    def _versions_before(self, version: str) -> list[str]:
        """The initial version and those that the ledger names before ``version``."""
        if version == INITIAL_VERSION:
            return []
        named = self.read_ledger().filter("dimension IS NOT NULL").groupBy("dimension").agg(F.min("commit_seq").alias("seq")).collect()
        end = next((r.seq for r in named if r.dimension == version), None)
        return [INITIAL_VERSION, *(r.dimension for r in named if end is None or r.seq < end)]

    def current_dimension_version(self) -> str | None:
        """The version named by the latest committed ledger row, else the initial one."""
        row = (self.read_ledger().filter(F.col("dimension").isNotNull())
               .orderBy(F.col("commit_seq").desc()).select("dimension").first())
        if row is not None:
            return row[0]
        return INITIAL_VERSION if _exists(self.spark, os.path.join(self.dimension_path, f"version={INITIAL_VERSION}")) else None

    def dimension_after(self, batch: str) -> DataFrame:
        """The dimension as it stood when ``batch`` had just been applied for the first time.

        Each ledger row of a batch names a version and the batch's place
        in it; what later batches of that version did is undone from the rows'
        lineage. If the batch was never applied, the last one before it (by
        label) counts, or else the initial version.
        """
        rows = self.read_ledger().filter(F.col("dimension").isNotNull()).collect()
        steps = sorted(rows, key=lambda r: (r["commit_seq"], r["position"]))
        reached = max((r["date_str"] for r in steps if r["date_str"] <= batch), default=None)
        if reached is None:
            return self.read_dimension(INITIAL_VERSION).select(*SPEC.columns)
        labels = [r["date_str"] for r in steps]
        last = labels.index(reached)
        return version_after(self.read_dimension(steps[last]["dimension"]), labels[:last + 1], SPEC)

    def erase(self, customers: DataFrame) -> str:
        """Write the history of all versions anew without the personal data of ``customers`` (customer_id).

        Their ids are kept first, so that every later load leaves the data out
        too, even if this run stops. Returns the folder of the history before. It is
        deleted if this object made it; otherwise that is left to its owner.
        """
        customers.select(SPEC.key).distinct().write.mode("append").parquet(self.path("erased"))
        before = self.dimension_path
        if _exists(self.spark, before):
            number = int(before.rsplit("=", 1)[1]) + 1
            self._publish(self.without_erased(self._dimension_rows()), ["version", "open"], self.path("dimension", f"erasure={number}"))
            self.stages += [self.dimension_path] if before in self.stages else []
            self.remove_stages([before])
        return before

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Customer rows with NULL for the personal data of erased customers."""
        if not _exists(self.spark, self.path("erased")):
            return rows
        ids = self.spark.read.schema(f"{SPEC.key} bigint").parquet(self.path("erased")).distinct()
        marked = rows.join(ids.withColumn("erased", F.lit(True)), SPEC.key, "left")
        kept = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]
        return marked.select(*kept)

    # ledger ----------------------------------------------------------------
    def read_ledger(self) -> DataFrame:
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path)

    def next_commit_seq(self) -> int:
        row = self.read_ledger().agg(F.max("commit_seq")).first()
        return (row[0] or 0) + 1

    def commit(self, dates: Sequence[str], seq: int, dimension: str | None,
               before_verify=None) -> list[str]:
        """Append one ledger row per loaded batch, then read the ledger back.

        ``dates`` are in the order in which they were applied. Returns the
        loaded batches missing from the read-back ledger (empty when the
        commit is durable).
        """
        if not dates:
            return []
        rows = self.spark.createDataFrame([(d, i) for i, d in enumerate(dates)], "date_str string, position int")
        (rows.select("date_str", F.current_timestamp().alias("recorded_at"),
                     F.lit(seq).cast("bigint").alias("commit_seq"),
                     F.lit(dimension).cast("string").alias("dimension"), "position")
             .coalesce(1).write.mode("append").parquet(self.ledger_path))
        if before_verify is not None:
            before_verify()
        found = {r[0] for r in self.read_ledger().filter(F.col("commit_seq") == seq)
                 .select("date_str").distinct().collect()}
        return [d for d in dates if d not in found]

    # audit and quality -----------------------------------------------------
    def append_events(self, events: DataFrame) -> None:
        events.select(*[f.name for f in AUDIT.fields]).coalesce(1).write.mode("append").parquet(self.audit_path)

    def read_events(self) -> DataFrame:
        if not _exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], AUDIT)
        # A run that was stopped and started again repeats its events under the same commit.
        return self.spark.read.schema(AUDIT).parquet(self.audit_path).distinct()

    def write_quality(self, name: str, df: DataFrame) -> None:
        """Write a per-batch quality output, replacing only its batches' partitions."""
        (for_partitioned_write(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("date_str").parquet(self.path("quality", name)))

    def read_quality(self, name: str, schema: T.StructType | str) -> DataFrame:
        """A quality output read back with its declared schema (batch labels stay text)."""
        return self.spark.read.schema(schema).parquet(self.path("quality", name))

    def read_quarantine(self, schema: T.StructType | str) -> DataFrame:
        """Files of batches that failed the quality gate when last checked."""
        report = self.spark.read.schema("date_str string, passed boolean").parquet(self.path("quality", "report"))
        return self.read_quality("quarantine", schema).join(report.filter(~F.col("passed")), "date_str", "left_semi")

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result and read it back, cutting its lineage.

        Later steps reuse the written rows instead of recomputing them, and a
        lost executor only loses work since the stage was written.
        """
        path = self.staging(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

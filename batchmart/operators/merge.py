"""Merges: key upsert of the fact and type 2 history of the dimension.

Both are pure functions from the current table and incoming rows to the next
table; persistence is the caller's business (see ``batchmart.sources.warehouse``).

SCD2 merges are computed as a fold per key. Incoming rows carry an apply
order (one value per batch); open versions and incoming rows of a key are
brought together by one shuffle on the key, grouped into ordered steps, and
folded with Spark's ``aggregate`` higher-order function, all in the JVM. A
key's group holds its open versions and at most the rows of the batches being
applied, so groups stay small however skewed the bookings are. Closed
versions never change and bypass the shuffle entirely.

Within one step (one batch) incoming rows apply as a set, as in a MERGE:

* no open version for the key: every incoming row is inserted open;
* ``close_only`` (the daily load's merge): an open version that differs from an
  incoming row by plain inequality (a comparison with NULL is no difference)
  is closed at that row's ``valid_from``; nothing is inserted for the key;
* ``complete``: an open version identical (NULL-safe) to some incoming row
  stays open; the others are closed at the incoming ``valid_from``; each
  distinct incoming row without an identical open version is inserted open.

Rows with a NULL key never match and are always inserted open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.functions import OPEN_END

CLOSE_ONLY = "close_only"
COMPLETE = "complete"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest.

    Every non-key column is taken from the source (NULL included), so the
    result is ``target`` minus matched keys plus ``source``. Keys compare
    NULL-safely, which makes the upsert idempotent. ``source`` keys must be
    unique, as a grouped aggregate's are.
    """
    src_keys = source.select(*[F.col(k).alias("_k_" + k) for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(src_keys["_k_" + k])
        cond = c if cond is None else cond & c
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))


@dataclass(frozen=True)
class Scd2Spec:
    """Names of a versioned table: key, tracked columns, validity columns."""

    key: str = "customer_id"
    tracked: tuple[str, ...] = ("customer_name", "customer_address", "phone_number", "email", "valid_from")
    carried: tuple[str, ...] = ()
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    added_in: str = "added_in"
    closed_in: str = "closed_in"
    open_end: object = field(default=OPEN_END)

    @property
    def columns(self) -> list[str]:
        cols = [self.key]
        for c in (*self.tracked, *self.carried, self.valid_from, self.valid_to):
            if c not in cols:
                cols.append(c)
        return cols

    @property
    def stored(self) -> list[str]:
        return self.columns + [self.added_in, self.closed_in]


def with_lineage(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add empty ``added_in`` / ``closed_in`` columns to a plain dimension."""
    extra = {c: F.lit(None).cast("string") for c in (spec.added_in, spec.closed_in) if c not in dim.columns}
    return dim.withColumns(extra) if extra else dim


def _differs(o, x, spec: Scd2Spec, null_safe: bool) -> Column:
    out = F.lit(False)
    for c in spec.tracked:
        if null_safe:
            out = out | ~o[c].eqNullSafe(x[c])
        else:
            out = out | F.coalesce(o[c] != x[c], F.lit(False))
    return out


def _close(o, x, label, spec: Scd2Spec) -> Column:
    return o.withField(spec.valid_to, x[spec.valid_from]).withField(spec.closed_in, label)


def _step(acc, step, spec: Scd2Spec, mode: str) -> Column:
    """Apply one batch (``step.xs`` rows, label ``step.label``) to a key's state."""
    opened, out, xs, label = acc["open"], acc["out"], step["xs"], step["label"]
    if mode == CLOSE_ONLY:
        hit = lambda o: F.exists(xs, lambda x: _differs(o, x, spec, False))
        first_hit = lambda o: F.get(F.filter(xs, lambda x: _differs(o, x, spec, False)), 0)
        closed = F.transform(F.filter(opened, hit), lambda o: _close(o, first_hit(o), label, spec))
        kept = F.filter(opened, lambda o: ~hit(o))
        new_open = F.when(F.size(opened) == 0, xs).otherwise(kept)
        new_out = F.when(F.size(opened) == 0, out).otherwise(F.concat(out, closed))
    elif mode == COMPLETE:
        same = lambda o: F.exists(xs, lambda x: ~_differs(o, x, spec, True))
        kept = F.filter(opened, same)
        closed = F.transform(F.filter(opened, lambda o: ~same(o)),
                             lambda o: _close(o, F.get(xs, 0), label, spec))
        inserted = F.filter(F.array_distinct(xs),
                            lambda x: ~F.exists(kept, lambda o: ~_differs(o, x, spec, True)))
        new_open = F.when(F.size(opened) == 0, xs).otherwise(F.concat(kept, inserted))
        new_out = F.when(F.size(opened) == 0, out).otherwise(F.concat(out, closed))
    else:
        raise ValueError(f"unknown SCD2 mode {mode}")
    return F.struct(new_open.alias("open"), new_out.alias("out"))


def scd2_merge(dim: DataFrame, updates: DataFrame, order: Column, label: Column,
               spec: Scd2Spec = Scd2Spec(), mode: str = COMPLETE) -> DataFrame:
    """Apply incoming rows to a versioned dimension, batch after batch.

    ``updates`` hold the dimension's columns; ``valid_to`` is ignored and set
    open. ``order`` orders the batches (rows with equal order form one step)
    and ``label`` names the batch in the ``added_in`` / ``closed_in``
    lineage columns, from which every intermediate version can be read back
    (see ``version_after``). Returns the dimension with lineage columns.
    """
    dim = with_lineage(dim, spec).select(*spec.stored)
    key = F.col(spec.key)
    is_open = F.col(spec.valid_to) == F.lit(spec.open_end)
    passthrough = dim.filter(~F.coalesce(is_open, F.lit(False)) | key.isNull())

    incoming = updates.select(
        *[F.col(c) for c in spec.columns if c != spec.valid_to],
        F.lit(spec.open_end).alias(spec.valid_to),
        label.cast("string").alias(spec.added_in),
        F.lit(None).cast("string").alias(spec.closed_in),
        order.alias("_order"))
    null_key_inserts = incoming.filter(key.isNull()).select(*spec.stored)

    row = F.struct(*[F.col(c) for c in spec.stored])
    base = (dim.filter(is_open & key.isNotNull())
               .select(*spec.stored, F.lit(None).cast(incoming.schema["_order"].dataType).alias("_order")))
    keyed = base.unionByName(incoming.filter(key.isNotNull()))
    # One shuffle by key serves both groupings below: hash partitioning on the
    # key satisfies the (key, order) grouping and the key grouping alike.
    steps = (keyed.repartition(spec.key)
                  .groupBy(spec.key, "_order")
                  .agg(F.array_sort(F.collect_list(row)).alias("xs"),
                       F.first(spec.added_in).alias("label"))
                  .groupBy(spec.key)
                  .agg(F.collect_list(F.struct("_order", "label", "xs")).alias("steps")))
    base_rows = F.flatten(F.transform(F.filter("steps", lambda s: s["_order"].isNull()), lambda s: s["xs"]))
    ordered = F.array_sort(F.filter("steps", lambda s: s["_order"].isNotNull()))
    init = F.struct(base_rows.alias("open"), F.filter(base_rows, lambda r: F.lit(False)).alias("out"))
    final = F.aggregate(ordered, init, lambda acc, s: _step(acc, s, spec, mode),
                        lambda acc: F.concat(acc["out"], acc["open"]))
    merged = steps.select(F.explode(final).alias("r")).select("r.*")
    return passthrough.unionByName(null_key_inserts).unionByName(merged)


def version_after(merged: DataFrame, applied: Sequence[str] | None, spec: Scd2Spec = Scd2Spec()) -> DataFrame:
    """The dimension as it stood after the batches ``applied`` (labels).

    Rows added by a later batch are dropped and closures made by a later
    batch are undone, reopening the version. ``None`` means every batch.
    """
    cols = spec.columns
    if applied is None:
        return merged.select(*cols)
    labels = list(applied)
    added = F.col(spec.added_in)
    closed = F.col(spec.closed_in)
    keep = added.isNull() | added.isin(labels)
    undo = closed.isNotNull() & ~closed.isin(labels)
    return (merged.filter(keep)
                  .withColumn(spec.valid_to, F.when(undo, F.lit(spec.open_end)).otherwise(F.col(spec.valid_to)))
                  .select(*cols))


def independent_growth(dim: DataFrame, updates: DataFrame, by: str = "date_str",
                       spec: Scd2Spec = Scd2Spec()) -> DataFrame:
    """Row counts of merging each batch alone into ``dim`` by the close-only rule.

    Every batch meets its own copy of the open versions that it lists, and all
    batches are merged at once, keyed by batch and key. The dimension's other
    rows take no part in a batch's merge and are only counted.
    """
    key = F.col(spec.key)
    own_key = F.when(key.isNotNull(), F.struct(by, spec.key))
    listed = updates.filter(key.isNotNull()).select(by, spec.key).distinct()
    met = (dim.filter((F.col(spec.valid_to) == F.lit(spec.open_end)) & key.isNotNull())
              .join(listed, spec.key).withColumn("own_key", own_key))
    merged = scd2_merge(met, updates.withColumn("own_key", own_key), F.lit(0), F.col(by),
                        replace(spec, key="own_key"), CLOSE_ONLY)
    batch = F.coalesce(F.col("own_key")[by], F.col(spec.added_in)).alias(by)
    counts = (updates.select(by, F.lit(1).alias("incoming"), F.lit(0).alias("growth"))
              .unionByName(met.select(by, F.lit(0).alias("incoming"), F.lit(-1).alias("growth")))
              .unionByName(merged.select(batch, F.lit(0).alias("incoming"), F.lit(1).alias("growth")))
              .groupBy(by).agg(F.sum("incoming").alias("incoming"), F.sum("growth").alias("growth")))
    before = dim.agg(F.count(F.lit(1)).alias("rows_before"))
    out = counts.crossJoin(F.broadcast(before)).select(
        by, "rows_before", "incoming", (F.col("rows_before") + F.col("growth")).alias("rows_after"))
    return out.withColumn("anomaly", F.col("rows_after") > F.col("rows_before") + F.col("incoming"))


def change_log(listings: DataFrame, key: str, batch: str, compared: Sequence[str]) -> DataFrame:
    """Change log of successive listings of each key, batch by batch.

    The first batch listing a key gives 'first' rows. A later listing that
    differs (NULL-safely) from every listing of the key's previous batch gives
    a 'changed' row naming the columns in which it differs from at least one
    previous listing. Listings are grouped per (key, batch) and compared with
    the previous batch through ``lag``; a key's window holds one row per batch.
    """
    row = F.struct(*[F.col(c) for c in compared])
    per_batch = (listings.filter(F.col(key).isNotNull())
                 .groupBy(key, batch).agg(F.collect_list(row).alias("ls")))
    w = Window.partitionBy(key).orderBy(batch)
    with_prev = per_batch.withColumn("prev", F.lag("ls").over(w))
    exploded = with_prev.select(key, batch, "prev", F.explode("ls").alias("x"))
    x = F.col("x")
    identical = F.exists("prev", lambda p: _all_equal(p, x, compared))
    cols = F.array_compact(F.array(*[
        F.when(F.exists("prev", _differs_in(c, x)), F.lit(c)) for c in compared]))
    change = F.when(F.col("prev").isNull(), F.lit("first")).when(~identical, F.lit("changed"))
    empty = F.array().cast("array<string>")
    return (exploded.select(key, batch, change.alias("change"),
                            F.when(F.col("prev").isNull(), empty).otherwise(cols).alias("changed_columns"))
                    .filter(F.col("change").isNotNull()))


def _differs_in(c: str, x: Column):
    return lambda p: ~p[c].eqNullSafe(x[c])


def _all_equal(p, x, compared) -> Column:
    out = F.lit(True)
    for c in compared:
        out = out & p[c].eqNullSafe(x[c])
    return out

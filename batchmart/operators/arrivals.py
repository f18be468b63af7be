"""Batch control over landed-file notifications: labels, pairing, readiness.

Notifications are few (one per landed file), but every operator here is still
a grouped aggregate or a window partitioned by batch, so nothing depends on
the whole notification list fitting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.functions import batch_label, feed_file_kind, landing_feed, parse_day

FEEDS = ("bookings", "customers")


def label_objects(arrivals: DataFrame) -> DataFrame:
    """Batch label and landing feed of every distinct landed key."""
    keys = arrivals.select("object_key").distinct()
    return keys.select("object_key", batch_label("object_key").alias("date_str"),
                       landing_feed("object_key").alias("feed"))


def feed_notifications(arrivals: DataFrame) -> DataFrame:
    """Notifications of feed files only, with batch label and feed.

    A redelivered notification repeats the whole row, so rows are made
    distinct by ``event_id``; re-uploads of a key keep their own events.
    """
    kind = feed_file_kind("object_key")
    return (arrivals.filter(kind.isNotNull())
                    .dropDuplicates(["event_id"])
                    .withColumns({"feed": kind, "date_str": batch_label("object_key")}))


def feed_files(arrivals: DataFrame) -> DataFrame:
    """Distinct feed-file keys with batch label and feed."""
    kind = feed_file_kind("object_key")
    return (arrivals.filter(kind.isNotNull()).select("object_key").distinct()
                    .select("object_key", batch_label("object_key").alias("date_str"),
                            feed_file_kind("object_key").alias("feed")))


def _missing(booking_files, customer_files):
    return F.array_compact(F.array(
        F.when(booking_files == 0, F.lit(FEEDS[0])),
        F.when(customer_files == 0, F.lit(FEEDS[1]))))


def pair(arrivals: DataFrame) -> DataFrame:
    """One row per batch of feed files: file counts per feed, ready, missing feeds."""
    files = feed_files(arrivals)
    out = files.groupBy("date_str").agg(
        F.count_if(F.col("feed") == FEEDS[0]).alias("booking_files"),
        F.count_if(F.col("feed") == FEEDS[1]).alias("customer_files"))
    ready = (F.col("booking_files") > 0) & (F.col("customer_files") > 0)
    return out.select("date_str", "booking_files", "customer_files", ready.alias("ready"),
                      _missing(F.col("booking_files"), F.col("customer_files")).alias("missing"))


def readiness(arrivals: DataFrame) -> DataFrame:
    """Per batch: distinct files per feed, ready flag and the time it became ready.

    ``ready_at`` is the earliest moment both feeds had a notification: the
    later of the two feeds' first notification times.
    """
    notes = feed_notifications(arrivals)
    out = notes.groupBy("date_str").agg(
        F.count_distinct(F.when(F.col("feed") == FEEDS[0], F.col("object_key"))).alias("booking_files"),
        F.count_distinct(F.when(F.col("feed") == FEEDS[1], F.col("object_key"))).alias("customer_files"),
        F.min(F.when(F.col("feed") == FEEDS[0], F.col("event_time"))).alias("_b"),
        F.min(F.when(F.col("feed") == FEEDS[1], F.col("event_time"))).alias("_c"))
    ready = (F.col("booking_files") > 0) & (F.col("customer_files") > 0)
    return out.select("date_str", "booking_files", "customer_files", ready.alias("ready"),
                      F.when(ready, F.greatest("_b", "_c")).alias("ready_at"))


def pending(paired: DataFrame, ledger: DataFrame | None, reprocess: Sequence[str] = ()) -> DataFrame:
    """Ready batches not yet in the ledger, plus ready batches forced back.

    A date recorded twice in the ledger excludes its batch once; a missing
    ledger (``None``) is empty.
    """
    ready = paired.filter(F.col("ready")).select("date_str")
    if ledger is None:
        return ready
    done = ledger.select("date_str").distinct()
    if reprocess:
        done = done.filter(~F.col("date_str").isin(list(reprocess)))
    return ready.join(done, "date_str", "left_anti")


def launches(arrivals: DataFrame) -> DataFrame:
    """Per feed-file notification: whether its batch now has both feeds.

    The decision only looks at notifications at or before the event's time,
    as an arrival handler would see them. The batch's first time per feed is
    a window aggregate over the batch's own notifications.
    """
    notes = feed_notifications(arrivals)
    per_batch = Window.partitionBy("date_str")
    first_b = F.min(F.when(F.col("feed") == FEEDS[0], F.col("event_time"))).over(per_batch)
    first_c = F.min(F.when(F.col("feed") == FEEDS[1], F.col("event_time"))).over(per_batch)
    t = F.col("event_time")
    launch = F.coalesce((first_b <= t) & (first_c <= t), F.lit(False))
    return notes.select("event_id", "event_time", "object_key", "date_str", "feed", launch.alias("launch"))


def launch_order(decisions: DataFrame) -> list[str]:
    """Batches in the order of their first launch, from the rows of ``launches``."""
    first = decisions.filter(F.col("launch")).groupBy("date_str").agg(F.min(F.struct("event_time", "event_id")).alias("first"))
    return [r[0] for r in first.orderBy("first").select("date_str").collect()]


def out_of_order(ready: DataFrame) -> DataFrame:
    """Ready batches that became ready after some newer batch did.

    One row per batch (a calendar-sized table). Batches are ordered by
    ``ready_at``; each row collects the labels of batches ready strictly
    earlier and counts those with a greater label.
    """
    r = ready.filter(F.col("ready")).select("date_str", "ready_at")
    w = (Window.orderBy(F.unix_micros(F.col("ready_at")))
               .rangeBetween(Window.unboundedPreceding, -1))
    earlier = F.collect_list("date_str").over(w)
    counted = r.withColumn("newer_ready_before",
                           F.size(F.filter(earlier, lambda x: x > F.col("date_str"))).cast("bigint"))
    return counted.filter(F.col("newer_ready_before") > 0)


def repeated_notifications(arrivals: DataFrame) -> DataFrame:
    """Notifications delivered more than once, with the number of deliveries."""
    return (arrivals.groupBy("event_id")
                    .agg(F.first("object_key").alias("object_key"), F.count(F.lit(1)).alias("deliveries"))
                    .filter(F.col("deliveries") > 1))


def reuploads(arrivals: DataFrame) -> DataFrame:
    """Keys uploaded more than once with different content (distinct etags)."""
    latest = F.max_by(F.col("etag"), F.struct(F.col("event_time"), F.col("etag")))
    return (arrivals.groupBy("object_key")
                    .agg(F.count_distinct("etag").alias("uploads"),
                         F.min("event_time").alias("first_event_time"),
                         F.max("event_time").alias("last_event_time"),
                         latest.alias("last_etag"))
                    .filter(F.col("uploads") > 1))


def lateness(arrivals: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """How long after its batch day each feed file first landed.

    The batch day ends at midnight after ``date_str``; ``hours_late`` counts
    hours from then to the file's first notification. A file is late when
    that exceeds ``grace_hours``. Labels that are not dates give NULLs.
    """
    notes = feed_notifications(arrivals)
    first = notes.groupBy("object_key", "date_str", "feed").agg(F.min("event_time").alias("first_event_time"))
    # Midnight after the batch day, in UTC microseconds (independent of the session time zone).
    day_end = (F.unix_date(parse_day("date_str")) + 1).cast("bigint") * F.lit(86_400_000_000)
    hours = (F.unix_micros("first_event_time") - day_end) / F.lit(3_600_000_000)
    return first.select("object_key", "date_str", "feed", "first_event_time",
                        hours.cast("double").alias("hours_late"),
                        (hours > F.lit(grace_hours)).alias("late"))

"""Row-level transforms, the enrichment join and the booking fact aggregate."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.functions import OPEN_END, batch_label, parse_day
from batchmart.operators.joins import salted_join
from batchmart.schemas import BOOKING_COLUMNS, FACT_KEYS


def with_batch(df: DataFrame, path_col: str = "source_file", name: str = "date_str") -> DataFrame:
    """Add the batch label derived from each row's file path."""
    return df.withColumn(name, batch_label(path_col))


def parse_dates(df: DataFrame, cols: Sequence[str], suffix: str | None = None) -> DataFrame:
    """Parse ``yyyy-MM-dd`` text columns as dates; bad text gives NULL.

    With ``suffix`` the parsed values are added beside the text columns,
    otherwise the text columns are replaced.
    """
    return df.withColumns({(c + suffix if suffix else c): parse_day(c) for c in cols})


def stamp(df: DataFrame, path_col: str = "source_file",
          at: datetime.datetime | None = None) -> DataFrame:
    """Stamp rows with the load time and their batch label.

    Without ``at`` every row of the run gets the same ``current_timestamp()``,
    which Spark evaluates once per query.
    """
    when = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"ingestion_time": when, "date_str": batch_label(path_col)})


def with_net_cost(df: DataFrame, amount: str = "amount", discount: str = "discount",
                  name: str = "total_cost") -> DataFrame:
    """Net cost = amount - discount; NULL when either is NULL, may be negative."""
    return df.withColumn(name, F.col(amount) - F.col(discount))


def keep_positive(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep rows whose ``col`` is above zero; zero, negative and NULL go."""
    return df.filter(F.col(col) > 0)


def segment(df: DataFrame, type_col: str = "booking_type",
            details: dict[str, str] | None = None) -> DataFrame:
    """Rows of the exactly spelled segments with their type-specific column.

    ``details`` maps a segment value to the column describing it; matching is
    case- and space-sensitive, as the quality rules inspect it.
    """
    details = details or {"Hotel": "hotel_name", "Flight": "flight_number"}
    detail = None
    for value, column in details.items():
        cond = F.col(type_col) == F.lit(value)
        detail = F.when(cond, F.col(column)) if detail is None else detail.when(cond, F.col(column))
    return (df.filter(F.col(type_col).isin(list(details)))
              .withColumn("detail", detail))


def customer_listings(customers: DataFrame, keys: Sequence[str] = ("customer_id", "date_str")) -> DataFrame:
    """Number of customer rows per (customer, batch); NULL keys are dropped.

    A customer listed twice in a batch pairs twice with each booking, so the
    count is the multiplicity of the inner join.
    """
    return (customers.filter(F.col(keys[0]).isNotNull())
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("listings")))


def booking_fact(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Net cost and quantity per (booking_type, customer_id, date_str).

    Both inputs carry ``date_str``. The result equals aggregating the inner
    join of bookings with the same batch's customer rows, kept where
    ``quantity > 0``: ``SUM(amount - discount)`` as decimal(18,2) (NULL terms
    skipped, NULL if all are) and ``SUM(quantity)``.

    Bookings are aggregated before the join. A hot customer with a large share
    of the rows then collapses to one row per type and batch in the map-side
    partial aggregate, and the join shuffles only aggregated rows. Each group
    is scaled by the number of matching customer rows, which is what the
    row-level join would have produced.
    """
    per_group = (keep_positive(bookings)
                 .filter(F.col("customer_id").isNotNull())
                 .groupBy(*FACT_KEYS)
                 .agg(F.sum(F.col("amount").cast("bigint") - F.col("discount")).alias("net"),
                      F.sum(F.col("quantity").cast("bigint")).alias("qty")))
    joined = per_group.join(customer_listings(customers), ["customer_id", "date_str"], "inner")
    return joined.select(
        "booking_type", "customer_id", "date_str",
        (F.col("net") * F.col("listings")).cast("decimal(18,2)").alias("total_amount_sum"),
        (F.col("qty") * F.col("listings")).cast("bigint").alias("total_quantity_sum"),
    )


def booking_groups(bookings: DataFrame) -> DataFrame:
    """Bookings reduced to one row per (batch, customer, type).

    Carries what the fact, the dropped-booking count and the batch summary
    need: all rows (``n``), rows with a positive quantity (``positive``), and
    the net cost and quantity sums over those rows. A hot customer collapses
    to one row per type and batch in the map-side partial aggregate.
    """
    pos = F.col("quantity") > 0
    return bookings.groupBy("date_str", "customer_id", "booking_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("positive"),
        F.sum(F.when(pos, F.col("amount").cast("bigint") - F.col("discount"))).alias("net"),
        F.sum(F.when(pos, F.col("quantity").cast("bigint"))).alias("qty"))


def all_listings(customers: DataFrame) -> DataFrame:
    """Customer rows per (customer, batch), the NULL customer included."""
    return customers.groupBy("customer_id", "date_str").agg(F.count(F.lit(1)).alias("listings"))


def fact_from_groups(groups: DataFrame, listings: DataFrame) -> DataFrame:
    """Fact rows from booking groups and listing counts (see ``booking_fact``)."""
    g = groups.filter((F.col("positive") > 0) & F.col("customer_id").isNotNull())
    lst = listings.filter(F.col("customer_id").isNotNull())
    return (g.join(lst, ["customer_id", "date_str"], "inner")
             .select("booking_type", "customer_id", "date_str",
                     (F.col("net") * F.col("listings")).cast("decimal(18,2)").alias("total_amount_sum"),
                     (F.col("qty") * F.col("listings")).cast("bigint").alias("total_quantity_sum")))


def dropped_from_groups(groups: DataFrame, listings: DataFrame) -> DataFrame:
    """Booking rows per batch whose customer is NULL or not listed in the batch."""
    keys = listings.filter(F.col("customer_id").isNotNull()).select("customer_id", "date_str")
    lost = groups.join(keys, ["customer_id", "date_str"], "left_anti")
    return lost.groupBy("date_str").agg(F.sum("n").cast("bigint").alias("bookings_dropped"))


def enrich(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair each booking with every customer row of the same id and batch.

    Bookings without a customer row in their batch (or with a NULL id) are
    dropped. One customer may hold a large share of the bookings, so the join
    is salted on hot (customer, batch) keys (see ``joins.salted_join``).
    """
    cust = customers.select(
        "customer_id", "date_str", "customer_name", "customer_address", "phone_number", "email",
        parse_day("valid_from").alias("valid_from"), parse_day("valid_to").alias("valid_to"))
    return (salted_join(bookings.select(*BOOKING_COLUMNS, "date_str"), cust, ["customer_id", "date_str"])
            .select(*BOOKING_COLUMNS, "date_str", "customer_name", "customer_address",
                    "phone_number", "email", "valid_from", "valid_to"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in ascending key order, NULLs last (a top-k sort, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def open_versions(customers: DataFrame) -> DataFrame:
    """Incoming customers as open dimension versions.

    ``valid_from`` is parsed (NULL if unparseable) and ``valid_to`` is forced
    to the open sentinel whatever the feed says.
    """
    return customers.withColumns({
        "valid_from": parse_day("valid_from"),
        "valid_to": F.lit(OPEN_END),
    })

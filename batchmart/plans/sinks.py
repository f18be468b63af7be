"""Creating the fact and dimension tables when none exists yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.functions import parse_day
from batchmart.operators.merge import with_lineage
from batchmart.plans.facts import BOOKING_FACT_SQL, booking_fact
from batchmart.plans.feeds import customers
from batchmart.plans.sql_snippets import CUSTOMERS, day
from batchmart.schemas import DIMENSION
from batchmart.session import fresh_dir
from batchmart.sources.warehouse import SPEC, Warehouse

FACT_CREATE_SQL = BOOKING_FACT_SQL


def fact_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the aggregate of all batches as a new fact table; return it read back.

    The table is partitioned by ``date_str``, which reads back as the
    original text because the declared schema types it as a string.
    """
    wh = Warehouse(spark, fresh_dir(spark, "fact-create"))
    wh.create_fact(booking_fact(spark, tables_dir))
    return wh.read_fact()


DIMENSION_CREATE_SQL = f"""
SELECT customer_id, customer_name, customer_address, phone_number, email,
       {day('valid_from')} AS valid_from, {day('valid_to')} AS valid_to
FROM {CUSTOMERS} c WHERE date_str = (SELECT MIN(date_str) FROM {CUSTOMERS} m)
"""


def first_dimension(feed: DataFrame, first_batch: str) -> DataFrame:
    """The first batch's customers as the initial dimension, ``valid_to`` as given."""
    return (feed.filter(F.col("date_str") == F.lit(first_batch))
                .select("customer_id", "customer_name", "customer_address", "phone_number", "email",
                        parse_day("valid_from").alias("valid_from"), parse_day("valid_to").alias("valid_to")))


def dimension_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first batch's customers as a new dimension; return it read back."""
    feed = customers(spark, tables_dir)
    first = feed.agg(F.min("date_str")).first()[0]
    wh = Warehouse(spark, fresh_dir(spark, "dimension-create"))
    version = wh.write_dimension(with_lineage(first_dimension(feed, first), SPEC), "v000000-initial")
    return wh.read_dimension(version).select(*[f.name for f in DIMENSION.fields])

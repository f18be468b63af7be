"""A salted join gives the plain join's rows, with and without hot keys."""

import pytest
from pyspark.sql import functions as F

from batchmart.operators.joins import hot_keys, salted_join
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up rows: key 1 is hot (half of all rows), key 3 has no partner, one key is NULL.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 7 == 0, F.lit(None))
         .otherwise(F.col("id") % 5).cast("long").alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "n")], "k long, w string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(spark, sides, how):
    big, small = sides
    plain = big.join(small, "k", how)
    if how in ("inner", "left"):
        plain = plain.select("k", "v", "w")
    got = salted_join(big, small, ["k"], how, tasks=8)
    assert spark_rows(got) == spark_rows(plain)


def test_hot_key_is_split(spark, sides):
    big, _ = sides
    hot = {r.k: r._salts for r in hot_keys(big, ["k"], tasks=8).collect()}
    assert set(hot) == {1} and hot[1] >= 4


def test_jobs_with_hot_customer_split(spark, medium_dir):
    """With many tasks the heavy customer is salted; results do not change."""
    from batchmart.plans.feeds import bookings
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert hot_keys(bookings(spark, medium_dir), ["customer_id", "date_str"], 1000).count() > 0
        _check_jobs(spark, medium_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _check_jobs(spark, medium_dir):
    from batchmart.plans import dimension, facts, feed_stats
    from tests.conftest import assert_same_rows
    assert_same_rows(facts.enrich_bookings(spark, medium_dir), medium_dir, facts.ENRICH_BOOKINGS_SQL)
    assert_same_rows(feed_stats.orphan_bookings(spark, medium_dir), medium_dir, feed_stats.ORPHAN_BOOKINGS_SQL)
    assert_same_rows(dimension.booking_customer_as_of(spark, medium_dir), medium_dir,
                     dimension.BOOKING_CUSTOMER_AS_OF_SQL)

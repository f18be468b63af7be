"""Created tables read back with the rows and types they were written with."""

from pyspark.sql import types as T

from batchmart.plans import sinks
from tests.conftest import assert_same_rows


def test_fact_create(spark, medium_dir):
    df = sinks.fact_create(spark, medium_dir)
    assert df.schema["date_str"].dataType == T.StringType()
    assert_same_rows(df, medium_dir, sinks.FACT_CREATE_SQL)


def test_dimension_create(spark, medium_dir):
    assert_same_rows(sinks.dimension_create(spark, medium_dir), medium_dir, sinks.DIMENSION_CREATE_SQL)


def test_upsert_rewrites_only_affected_partitions(spark, small_dir, tmp_path):
    import os
    from pyspark.sql import functions as F
    from batchmart.plans.facts import booking_fact
    from batchmart.sources.tables import Tables
    from batchmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.initialize(Tables(spark, small_dir).fact_prior, None, None)

    def files(label):
        return {r[0] for r in wh.read_fact([label]).select(F.input_file_name()).distinct().collect()}

    untouched = files("2025-04-01")
    assert untouched
    source = booking_fact(spark, small_dir).filter(F.col("date_str") == "2025-05-05")
    wh.upsert_fact(source, ["2025-05-05"])
    assert files("2025-04-01") == untouched
    assert wh.read_fact(["2025-05-05"]).count() == source.count()

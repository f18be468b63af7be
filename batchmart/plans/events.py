"""Audit events of the load: typed rows with a JSON detail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JOB_NAME = "booking_load"


def event_columns(job: str, event_type: str, error: Column) -> list[Column]:
    """The columns of an event about each row's batch."""
    detail = F.to_json(F.struct(F.lit(job).alias("job_name"), F.col("date_str"), error.alias("error")))
    return [F.lit(job).alias("job_name"), F.col("date_str"), F.lit(event_type).alias("event_type"), detail.alias("detail")]

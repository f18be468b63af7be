"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed into one row per group before it is stored: inserts add, deletes take
away, and revised counts add the difference. Totals are sums over the stored rows, so no document is
ever counted again. The table only grows. Each stored row names its batch, the attempt that wrote it
and how many rows that attempt has. Readers use the first complete attempt of a batch, so a commit
that was cut off or made twice counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string, rows long"


class TokenCounts:
    """Totals stored as Parquet in ``path``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Store a batch once; returns whether it was new.

        ``changes`` has source, lang, tokenizer, old_tokens and new_tokens: the count before and
        after, null where the document was or will not be there. Rows with neither change nothing.
        Nulls in source, lang or tokenizer form groups of their own.
        """
        if self._valid().where(F.col("batch") == batch).take(1):
            return False
        there = lambda column: F.col(column).isNotNull().cast("long")
        sums = changes.groupBy(*GROUP).agg(
            F.sum(there("new_tokens") - there("old_tokens")).alias("documents"),
            F.sum(F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))).cast("long").alias("tokens"))
        # A row that adds nothing, so that a batch without changes is known too.
        nothing = self.spark.createDataFrame([(None, None, None, 0, 0)], SCHEMA.split(", batch")[0])
        sums = sums.unionByName(nothing).persist()
        try:
            stamped = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "rows": F.lit(sums.count())})
            stamped.write.mode("append").parquet(self.path)
        finally:
            sums.unpersist()
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of all groups that hold a document."""
        return self._valid().groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")

    def _valid(self) -> DataFrame:
        stored = self.spark.read.schema(SCHEMA).parquet(self.path)
        complete = stored.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.first("rows").alias("rows")).where("n = rows")
        return stored.join(complete.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"], "left_semi")

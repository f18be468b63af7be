"""From raw documents to token ids of a training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; all but the last return the
columns of ``docs``. ``run`` writes every stage's result to the shared folder and reads it again, so
work that is done stays done when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.llm import jobs, language, quality, simhash
from batchmart.llm.tables import read
from batchmart.session import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier finds good enough."""
    model = jobs.quality_model(docs, read(spark, tables_dir, "labels"))
    return docs.where(quality.score(model, "text") >= jobs.GOOD_ENOUGH)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents without a text in any known language; if no language is known, those without a letter."""
    model = jobs.language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predict(model, "text")["lang"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents by the target mixture, each at most once."""
    return jobs.mixed(docs, max_epochs=1).drop("epoch")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    words = jobs.tokenizer(spark)
    return docs.select("doc_id", "lang", "source", words.encode("text").alias("token_ids")).withColumn(
        "n_tokens", F.size("token_ids")).withColumn("decoded", words.decode("token_ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The operators of this package with production parameters, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.llm import bpe, byte_bpe, clustering, language, licenses, mixing, nearest, quality, simhash, urls, vector_dedup
from batchmart.llm.tables import checkpointed, read
from batchmart.llm.token_counts import TokenCounts
from batchmart.session import fresh_dir

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Documents of at least this quality score are kept.
GOOD_ENOUGH = 0.3


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return token_digests(read(spark, tables_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    words = tokenizer(docs.sparkSession)
    decoded = docs.select("doc_id", words.encode("text").alias("ids")).withColumn("decoded", words.decode("ids"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level token ids and of the bytes decoded from them."""
    tokens = byte_bpe.ByteTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    docs = read(spark, tables_dir, "documents").select("doc_id", tokens.encode("text").alias("ids"))
    return docs.withColumn("decoded", tokens.decode("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


# What counts as a page worth reading, by host and beginning of the path.
LISTED_URLS = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]

# A mixture with long texts ahead of short ones and English ahead of other languages. Any further language,
# and text without a language, gets a little.
LONG_TEXT = 2000
WEIGHTS = {"form": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.02}, "source": {}}


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return urls.judge_urls(pages, listed).drop("url")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and repetitions that make up the target mixture, at four fifths of the corpus's tokens."""
    return mixed(read(spark, tables_dir, "documents"), max_epochs=4).drop("text")


def mixed(docs: DataFrame, max_epochs: int) -> DataFrame:
    form = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return mixing.mix(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS, budget_share=0.8,
                      max_epochs=max_epochs, seed=7)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, headers and full texts found in every document."""
    templates = spark.createDataFrame(licenses.templates(), "license string, notice string")
    return licenses.find_licenses(read(spark, tables_dir, "documents"), templates)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    found = language.predict(language_model(docs), "text")
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    score = quality.score(quality_model(docs, read(spark, tables_dir, "labels")), "text")
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def fold(row_id: str, folds: int) -> Column:
    return F.crc32(F.col(row_id).cast("string")) % folds


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train(docs.where(fold("doc_id", 4) != 2))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel | None:
    return quality.train(docs, labels.where(fold("doc_id", 5) != 0))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every complete vector after five rounds around 40 centroids."""
    return clustering.cluster(read(spark, tables_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and survivor of every vector among those of its label."""
    return vector_dedup.near_duplicates(read(spark, tables_dir, "embeddings"), threshold=0.98)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents by source and language, after four batches of changes.

    Documents enter with an estimate from their length and the tokenizer's exact counts revise it.
    Toxic documents are taken down for review and then return, so the totals cover them too.
    """
    docs = read(spark, tables_dir, "documents")
    toxic = read(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")
    counted = checkpointed(docs.select("doc_id", "source", "lang", F.lit(VOCABULARY).alias("tokenizer"),
                                       mixing.estimated_tokens().alias("estimate"), F.size(tokenizer(spark).encode("text")).cast("long").alias("exact")))
    changes = lambda rows, old, new: rows.select("source", "lang", "tokenizer", old.cast("long").alias("old_tokens"), new.cast("long").alias("new_tokens"))
    counts = TokenCounts(spark, fresh_dir(spark, "token-counts"))
    counts.commit("arrival", changes(counted, F.lit(None), F.col("estimate")))
    counts.commit("exact counts", changes(counted, F.col("estimate"), F.col("exact")))
    taken = F.col("exact"), F.lit(None)
    reviewed = counted.join(toxic, "doc_id", "left_semi")
    counts.commit("takedown", changes(reviewed, *taken))
    counts.commit("return", changes(reviewed, *reversed(taken)))
    return counts.totals()


def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

"""Judging URLs by a list of canonical URL prefixes: a blocked Bloom filter, then an exact join.

A listed entry is a host and the beginning of a path. It fits the host and all its subdomains. Each
URL yields the keys that an entry fitting it could have: every suffix of its host with every listed
length of path. The Bloom filter lets through listed keys and a few others; an exact hash join drops
the others, so false positives never reach a verdict.

A block of the filter is one 64-bit word in which a key sets up to four bits. The filter has at most
``MAX_BLOCKS`` words (16 MB with their numbers), whatever the list's length, and may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``listed`` has the columns host, path and verdict. The longest fitting entry gives rule (host and
    path) and verdict; URLs that no entry fits get a null rule and ``unlisted``. Null URLs and those
    without ``://`` have an empty host and path. Columns of ``pages`` with the added names are
    replaced. Entries with a null part are ignored; of equal entries the smallest verdict counts.
    """
    kept = pages.drop("host", "path", "rule", "verdict")
    pages = kept.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    entries = listed.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").groupBy(
        F.concat("host", "path").alias("key"), F.length("path").alias("path_length")).agg(F.min("verdict").alias("verdict"))
    n, lengths = entries.agg(F.count("*"), F.collect_set("path_length")).first()

    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sizes = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda size: size <= F.length("path"))
    keys = urls.withColumn("host_key", F.explode(hosts)).withColumn("path_length", F.explode(sizes)).withColumn(
        "key", F.concat("host_key", F.expr("left(path, path_length)")))

    blocks = min(MAX_BLOCKS, max(1, n * BITS_PER_KEY // 64))
    bloom = entries.groupBy(block_of("key", blocks).alias("block")).agg(F.bit_or(bits_of("key")).alias("word"))
    possible = keys.withColumns({"block": block_of("key", blocks), "bits": bits_of("key")}).join(F.broadcast(bloom), "block").where(
        F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    hits = possible.join(entries, ["key", "path_length"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), F.struct(F.length("key"), "path_length")).alias("hit"))
    return pages.join(hits, ["host", "path"], "left").select(
        *kept.columns, "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(unlisted)).alias("verdict"))


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks).cast("long"))


def bits_of(key: str) -> Column:
    """The word with the four bits that a key sets in its block."""
    bits = [F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64('bits', `{key}`), {6 * i}) & 63 AS INT))") for i in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])

"""Finding licence notices in texts: MinHash bands retrieve templates, exact containment verifies.

Texts and templates are lower-cased words of letters and digits in shingles of ``WORDS``. Texts are
cut into overlapping windows twice as long as a template, each starting half a window after the last,
so some window holds any copy of the template whole. A window that holds one, with a fifth of its
shingles changed, shares at least 0.8 of 2.2 template lengths of shingles with it (similarity 0.36).
``BANDS`` bands of one minimum each then collide with a probability of 1 - (1 - 0.36) ** 24, over
0.9999. Retrieved pairs are verified by the share of the template's shingles that the window holds.

Before windows are cut, texts are dropped that cannot match. A match lacks at most a fifth of the
template's shingles. Each template is represented by a few long words that occur in more of its shingles
than that, and a text in which none of these words occurs is no match. The same holds for each window. This
never drops a match. Everything is DataFrame functions.

Templates are the one-sentence notices below, and the full texts and file headers in ``license_texts``.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
BANDS = 24
CONTAINMENT = 0.8

# Notices by which texts say under which licence they stand, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def templates() -> list[tuple[str, str]]:
    """(license, notice) of every notice, file header and full text known."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*NOTICES.items(), *((f.stem.removesuffix(".header"), f.read_text("utf-8")) for f in files)]


def words_of(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column | str) -> Column:
    """Shingles of a word array; one shorter than a shingle is a shingle itself, an empty one has none."""
    words = F.col(words) if isinstance(words, str) else words
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
    return F.when(F.size(words) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(starts, lambda i: F.array_join(F.slice(words, i, WORDS), " ")))


def minima(shingles: str) -> Column:
    """The smallest hash of the shingles in each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s))))


def anchors_of() -> Column:
    """Words of which every match of a template has at least one: long ones that occur in many of its shingles."""
    found = lambda word: F.size(F.filter("shingles", lambda s: F.contains(s, word)))
    worth = F.transform(F.array_distinct("words"), lambda w: F.struct((found(w) * F.pow(F.length(w), F.lit(3))).alias("worth"), w.alias("word")))
    start = F.struct(F.col("shingles").alias("without"), F.array().cast("array<string>").alias("anchors"))
    # Anchors are added until fewer shingles are without one than a match must have.
    more = lambda state, w: F.when(F.size(state["without"]) >= F.ceil(F.size("shingles") * CONTAINMENT), F.struct(
        F.filter(state["without"], lambda s: ~F.contains(s, w["word"])).alias("without"), F.array_append(state["anchors"], w["word"]).alias("anchors"))).otherwise(state)
    return F.aggregate(F.sort_array(worth, asc=False), start, more, lambda state: state["anchors"])


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence whose notice it holds.

    ``templates`` has the columns license and notice; it is small enough to broadcast, as its notices
    are read by people. Returns ``id_col``, license, containment (share of the notice's shingles, 0.8
    or more) and first_word (where the best window begins, from 0). A notice of several templates'
    shingles gives a row for each. Null and empty texts and notices hold nothing.
    """
    known = templates.where("license IS NOT NULL").select("license", words_of("notice").alias("words")).where("size(words) > 0").withColumn(
        "shingles", F.array_distinct(shingles_of("words")))
    known = known.withColumn("length", F.greatest(F.size("shingles"), F.lit(1)))
    anchors = [r[0] for r in known.select(F.explode(anchors_of())).distinct().collect()]
    lengths = [r[0] for r in known.select("length").distinct().collect()]

    def may_match(text: Column) -> Column:
        return reduce(Column.__or__, [F.contains(text, F.lit(a)) for a in anchors], F.lit(False))

    # As the element of an array, the lower-cased text is made once for all words.
    texts = docs.where(F.exists(F.array(F.lower(text_col)), may_match)).select(F.col(id_col).alias("id"), words_of(text_col).alias("words"))
    sized = texts.select("id", shingles_of("words").alias("all")).withColumn(
        "length", F.explode(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"))).where(F.size("all") >= F.floor(F.col("length") * CONTAINMENT))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.col("length"))
    cut = F.transform(starts, lambda start: F.struct((start - 1).alias("first_word"), F.slice("all", start, F.col("length") * 2).alias("window")))
    windows = sized.select("id", "length", F.explode(cut).alias("w")).select("id", "length", "w.*").where(F.exists("window", may_match))
    banded = windows.select("*", F.posexplode(minima("window")).alias("band", "least"))
    bands = known.select("license", "length", "shingles", F.posexplode(minima("shingles")).alias("band", "least"))
    retrieved = banded.join(F.broadcast(bands), ["length", "band", "least"])
    share = F.size(F.array_intersect("shingles", "window")) / F.size("shingles")
    return retrieved.withColumn("containment", share).where(F.col("containment") >= CONTAINMENT).groupBy("id", "license").agg(
        F.max("containment").alias("containment"), F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias("first_word")).select(
        F.col("id").alias(id_col), "license", "containment", "first_word")

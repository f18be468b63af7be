"""Language identification that sees a text as a mixture of languages.

Every language is a distribution over hashed three-letter sequences, counted from all labelled texts.
For each text, expectation-maximisation finds the proportions of languages that make its sequences
likeliest. The languages are then added in order of their proportions, and the set with the best
likelihood, less a penalty per language, is selected. A model holds 4096 numbers per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
PIECE = 1 << 20         # characters counted at once
BATCH = 64              # texts whose mixtures are found at once
STEPS = 12
UNDETERMINED = "und"


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of three-letter sequences occurs in the whole text.

    Letters are lower-cased; everything else counts as one kind of gap. A text without letters has
    no sequences.
    """
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text or ''} ".lower()
    for at in range(0, len(text) - 2, PIECE):
        codes = np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le", "replace"), np.uint32)
        known = letters()[codes]
        codes = np.where(known, codes, np.uint32(32))
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
        mixed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        counts += np.bincount(mixed[known[:-2] | known[1:-1] | known[2:]], minlength=BUCKETS)
    return counts


class LanguageModel:
    """Languages and the probability of every bucket in each."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.likelihoods = (smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def _fit(self, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the allowed languages and the log likelihood, for a batch of texts."""
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        total = counts.sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            shares = shares * ((counts / (shares @ self.likelihoods)) @ self.likelihoods.T) / total
        return shares, (counts * np.log(shares @ self.likelihoods)).sum(axis=1, dtype=np.float64)

    def mixtures(self, counts: np.ndarray) -> np.ndarray:
        """Proportions of the selected languages; each row of ``counts`` has at least one sequence."""
        counts = counts.astype(np.float32)
        everywhere = np.ones((len(counts), len(self.languages)), np.float32)
        rank = np.argsort(np.argsort(-self._fit(counts, everywhere)[0], axis=1, kind="stable"), axis=1, kind="stable")
        best, best_value = np.zeros_like(everywhere), np.full(len(counts), -np.inf)
        penalty = np.log(counts.sum(axis=1) + 1)
        open_rows = np.arange(len(counts))
        for size in range(1, len(self.languages) + 1):
            shares, value = self._fit(counts[open_rows], (rank[open_rows] < size).astype(np.float32))
            value -= size * penalty[open_rows]
            better = value > best_value[open_rows]
            open_rows = open_rows[better]
            best[open_rows], best_value[open_rows] = shares[better], value[better]
            if not len(open_rows):
                break
        return best


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the sequences of all labelled texts; rows without text or label teach nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                found[lang] = found.get(lang, 0) + gram_counts(text)
        for lang, counts in found.items():
            yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sums = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"]) if languages else [], sums["bucket"]] = sums["n"]
    return LanguageModel(languages, counts)


def predict(model: LanguageModel, text: Column | str) -> Column:
    """A struct of lang, the largest language of each whole text, and score, its proportion.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if the model
    knows no language. Equal proportions go to the alphabetically first language.
    """

    @F.arrow_udf("lang string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for at in range(0, len(texts), BATCH):
                counts = np.stack([gram_counts(t.as_py()) for t in texts[at:at + BATCH]])
                known = (counts.sum(axis=1) > 0) & bool(model.languages)
                shares = np.zeros((len(counts), max(1, len(model.languages))))
                if known.any():
                    shares[known] = model.mixtures(counts[known])
                names += [model.languages[i] if k else UNDETERMINED for i, k in zip(shares.argmax(axis=1), known)]
                scores += np.clip(shares.max(axis=1), 0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return language(text)

"""A text quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and each bin adds a number to the log odds. The
numbers are learnt by boosting shallow trees on one feature after the other, again and again, so that
no feature takes credit for another's effect. Pairs of features that explain what is left over get
tables of their own. Scoring is a sum of table entries.

The model is fitted on at most ``MAX_LABELLED`` labelled texts, drawn by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 200, 100, 0.1
SMOOTHING = 1.0

FEATURES = ["words", "word_length", "distinct_words", "distinct_word_pairs", "repeated_next", "without_letters",
            "distinct_lines", "upper", "digits", "punctuation", "symbols", "other_letters"]
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "punctuation": b".,;:?!'\"()-", "space": b" \t\n\r"}


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, 4)  # symbols
    kinds[list(b"abcdefghijklmnopqrstuvwxyz")] = 5
    kinds[128:] = 6
    for i, found in enumerate(KINDS.values()):
        kinds[list(found)] = i
    return kinds.astype(np.uint8)


BYTE_KINDS = byte_kinds()


def features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of FEATURES; null counts as empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)
    size = max(1, int(kinds.sum()))
    upper, digits, punctuation, _, symbols, _, other = (kinds / size).tolist()
    return [np.log1p(len(words)), len(text) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
            sum(map(str.__eq__, words, words[1:])) / n, sum(not any(map(str.isalpha, w)) for w in words if len(w) < 4) / n,
            len(set(lines)) / len(lines), upper, digits, punctuation, symbols, other]


class AdditiveModel:
    """Tables of log odds per bin of a feature and per bins of a pair of features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        inner = lambda bins: np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, inner(BINS))) for c in x.T]
        self.pair_edges = [np.unique(np.quantile(c, inner(PAIR_BINS))) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self._boost(x, y)

    def _boost(self, x: np.ndarray, y: np.ndarray) -> None:
        odds = np.full(len(y), self.base)
        bins = [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)]
        for _ in range(ROUNDS):
            for table, b in zip(self.tables, bins):
                step = RATE * tree(*sums(b, len(table), y, odds))
                table += step
                odds += step[b]
        coarse = [np.searchsorted(e, c, side="right") for e, c in zip(self.pair_edges, x.T)]
        shape = lambda i, j: (len(self.pair_edges[i]) + 1, len(self.pair_edges[j]) + 1)
        cells = lambda i, j: coarse[i] * shape(i, j)[1] + coarse[j]

        def gain(pair: tuple[int, int]) -> float:
            g, h = sums(cells(*pair), int(np.prod(shape(*pair))), y, odds)
            step = pair_tree(g.reshape(shape(*pair)), h.reshape(shape(*pair))).ravel()
            return float((step * g - step * step * h / 2).sum())

        every = [(i, j) for i in range(x.shape[1]) for j in range(i)]
        self.pairs = sorted(every, key=gain, reverse=True)[:PAIRS]
        self.pair_tables = [np.zeros(shape(*p)) for p in self.pairs]
        where = [cells(*p) for p in self.pairs]
        for _ in range(PAIR_ROUNDS):
            for table, b in zip(self.pair_tables, where):
                g, h = sums(b, table.size, y, odds)
                step = RATE * pair_tree(g.reshape(table.shape), h.reshape(table.shape))
                table += step
                odds += step.ravel()[b]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds = np.full(len(x), self.base)
        for edges, table, column in zip(self.edges, self.tables, x.T):
            odds += table[np.searchsorted(edges, column, side="right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            odds += table[np.searchsorted(self.pair_edges[i], x[:, i], side="right"), np.searchsorted(self.pair_edges[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-odds))


def sums(bins: np.ndarray, n: int, y: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the labels exceed the current scores by, and the scores' variance, summed per bin."""
    p = 1 / (1 + np.exp(-odds))
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


def cut(g: np.ndarray, h: np.ndarray) -> int:
    """Where to split a row of bins in two so that the sides explain most."""
    if len(g) < 2:
        return 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    return int(np.argmax(left_g ** 2 / (left_h + SMOOTHING) + right_g ** 2 / (right_h + SMOOTHING))) + 1


def tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree of up to four leaves over the bins of one feature."""
    at = cut(g, h) if depth else 0
    if not at:
        return np.full(len(g), g.sum() / (h.sum() + SMOOTHING))
    return np.concatenate([tree(g[:at], h[:at], depth - 1), tree(g[at:], h[at:], depth - 1)])


def pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps of a tree that splits one feature of a pair, then the other on either side."""
    best, best_gain = np.zeros_like(g), -np.inf
    for turn in (lambda m: m, np.transpose):
        a, b = turn(g), turn(h)
        for at in range(1, max(2, len(a))):
            step = np.concatenate([np.tile(tree(a[s].sum(axis=0), b[s].sum(axis=0), 1), (len(a[s]), 1)) for s in (slice(0, at), slice(at, None))])
            gain = (step * a - step * step * b / 2).sum()
            if gain > best_gain:
                best, best_gain = turn(step), gain
    return best


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AdditiveModel | None:
    """Fit on the texts of ``labels``: up to MAX_LABELLED of them, the first by a hash of their ids.

    Rows with a null id or label teach nothing. Without any labelled text there is no model.
    """
    drawn = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(drawn), "id").select("id", feature_column("text").alias("x"), "label").toPandas().sort_values("id")
    if not len(rows):
        return None
    return AdditiveModel(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy())


def feature_column(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def text_features(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return text_features(text)


def score(model: AdditiveModel | None, text: Column | str) -> Column:
    """Probability from 0 to 1 that each whole text has label 1; null counts as empty text.

    Without a model every text scores 0.5.
    """

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([features(t.as_py()) for t in texts], np.float64).reshape(-1, len(FEATURES))
            yield pa.array(model.scores(x) if model else np.full(len(x), 0.5), pa.float64())

    return quality(text)

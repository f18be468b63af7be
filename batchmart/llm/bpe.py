"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Every word is merged on a contiguous array: part boundaries and the rank of each adjacent pair lie
side by side, the lowest rank is looked for again and again, its inner boundary is deleted and the
two ranks beside it are refreshed. Words over ``LONG_WORD`` parts use a heap over the same ranks,
as the repeated scan would take quadratic time there.

The vocabulary file is read on the driver and broadcast; its size is fixed by the vocabulary.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LONG_WORD = 200
CACHED_WORDS = 300_000
PART_ROWS = 256
NO_RANK = 1 << 60
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + i) for i, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class WordCache(dict):
    """Token ids of the words met so far, as int32 bytes."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.bpe.word_ids(word), np.int32).tobytes()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids


class WordBpe:
    """Encoder and decoder of one vocabulary file whose words end in a suffix.

    ``ids(text)`` gives int32 token ids as bytes, ``text(ids)`` the token strings joined by spaces,
    which is what a vocabulary file without a decoder prescribes.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        # A pair's rank and the id it merges to share one number, so that the lowest rank also names the result.
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocab[left], self.vocab[right]] = rank << ID_BITS | self.vocab[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        letters = byte_letters()
        self.inner_ids = [self.vocab[x] for x in letters]
        self.last_ids = [self.vocab[x + self.suffix] for x in letters]
        self.cache = WordCache(self)

    def word_ids(self, word: str) -> list[int]:
        parts = word.encode("utf-8", "replace")
        ids = [self.inner_ids[b] for b in parts]
        ids[-1] = self.last_ids[parts[-1]]
        return self._merge_long(ids) if len(ids) > LONG_WORD else self._merge(ids)

    def _merge(self, ids: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            ids[i] = lowest & ID_MASK
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_RANK)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := self.ranks.get((a, b)))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= end or ids[i] != left or ids[j] != right:
                continue  # one of the two parts has been merged meanwhile
            ids[i], ids[j], after[i] = rank & ID_MASK, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (r := self.ranks.get((ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return [x for x in ids if x >= 0]

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Letters are lower-cased one by one: a capital sigma at a word's end has no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        cache = self.cache
        return b"".join([cache[w] for w in self.words.findall(text.lower())])

    def ids(self, text: str) -> bytes:
        if self.special_pattern is None or not (parts := self.special_pattern.split(text))[1:]:
            return self._plain(text)
        return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def text(self, ids: list[int]) -> str:
        return " ".join([self.tokens[i] for i in ids])


_LOADED: dict[int, WordBpe] = {}


class Tokenizer:
    """A vocabulary file, ready to encode and decode columns on the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids of each whole text as array<int>; a null text has none, like an empty one."""
        shared = self.content

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared)
            for texts in parts(batches):
                ids = [bpe.ids(t) if t else b"" for t in texts.to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return token_ids(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of each array of token ids; special tokens are kept, a null array gives empty text."""
        shared = self.content

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared)
            for arrays in parts(batches):
                yield pa.array([bpe.text(x.values.to_numpy().tolist()) if x.is_valid else "" for x in arrays], pa.string())

        return decoded(ids)


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches cut to PART_ROWS, so that few texts and their tokens are in memory at once."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def loaded(shared) -> WordBpe:
    """The tokenizer of this Python worker, built once and kept with its word cache."""
    key = hash(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(shared.value)
    return _LOADED[key]

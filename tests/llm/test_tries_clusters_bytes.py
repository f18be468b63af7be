"""Byte-level encoding, clusters and the conversation trie against plain computations, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from batchmart.llm import byte_bpe, clustering, conversation_trie, jobs
from tests.llm.test_text_operators import ODD, odd_docs

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def bytes_bpe():
    with open(VOCABULARY, "rb") as file:
        return byte_bpe.ByteBpe(file.read())


@pytest.fixture(scope="module")
def known(bytes_bpe):
    return tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=bytes_bpe.transducer.ranks, special_tokens={})


def made_up_texts(count):
    letters, draw = "aabcdeé'st ll\n\t1ΣßİÁ$.日本語한🎉", random.Random(4)
    return [*ODD, *("".join(draw.choices(draw.choice([letters, "theransio "]), k=draw.randint(0, 200))) for _ in range(count))]


def test_byte_encoding_equals_the_tiktoken_library(spark, known):
    texts = made_up_texts(300)
    tokens = byte_bpe.ByteTokenizer(spark, VOCABULARY)
    rows = odd_docs(spark, texts).select("doc_id", tokens.encode("text").alias("ids"))
    for row in rows.select("*", tokens.decode("ids").alias("decoded")).collect():
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "") and row.decoded == (texts[row.doc_id] or "")


def test_byte_encoding_after_forgetting_states_and_pieces(monkeypatch, bytes_bpe, known):
    monkeypatch.setattr(byte_bpe, "STATES", 50)
    monkeypatch.setattr(byte_bpe, "PIECES", 20)
    for text in made_up_texts(300)[1:]:
        assert np.frombuffer(bytes_bpe.ids(text), np.int32).tolist() == known.encode_ordinary(text)


def test_output_lags_behind_by_few_tokens(bytes_bpe):
    bytes_bpe.transducer.restart()
    for text in ("ab" * 5000, "a" * 5000, " the" * 2000, "日" * 2000):
        bytes_bpe.transducer.encode(text.encode())
    assert max(len(path) for _, _, positions in bytes_bpe.transducer.states.values() for _, path in positions) < 12


def test_written_tokens_make_no_further_states(bytes_bpe):
    bytes_bpe.transducer.restart()
    draw = random.Random(4)
    for _ in range(3000):
        bytes_bpe.transducer.encode("".join(draw.choices("theransio", k=12)).encode())
    assert len(bytes_bpe.transducer.states) < 17_000  # 18,849 if states also differ in the tokens written before them


def test_states_take_little_memory(bytes_bpe):
    draw, transducer = random.Random(4), bytes_bpe.transducer
    pieces = ["".join(draw.choices("theransio", k=12)).encode() for _ in range(20_000)]
    transducer.restart()
    tracemalloc.start()
    try:
        for piece in pieces:
            transducer.encode(piece)
        assert tracemalloc.get_traced_memory()[0] / len(transducer.packed) < 540  # 596 with written tokens kept for each move
    finally:
        tracemalloc.stop()


def test_ascii_texts_are_split_like_others(bytes_bpe):
    for text in map("".join, itertools.product("a1'sl_ \n\x1c", repeat=5)):
        assert bytes_bpe.split_ascii.findall(text) == bytes_bpe.split.findall(text)


def test_decoding_across_blocks_and_cut_characters(monkeypatch, bytes_bpe):
    monkeypatch.setattr(byte_bpe, "DECODED", 1)
    ids = np.frombuffer(bytes_bpe.ids("日本🎉ñ"), np.int32)
    assert bytes_bpe.text(ids) == "日本🎉ñ"
    half = np.array([bytes_bpe.transducer.ranks[b] for b in (b"\xf0", b"\x9f")])
    assert bytes_bpe.text(half) == "�"


def test_byte_digests(spark, small_dir, known):
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, small_dir, "documents").collect()}
    for row in jobs.byte_encode_documents(spark, small_dir).collect():
        ids = known.encode_ordinary(texts[row.doc_id])
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(texts[row.doc_id]))


def plain_clusters(rows, clusters, rounds, size, seed):
    """(id, cluster, distance) by comparing every vector with every centroid."""
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    hashed = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in hashed[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))

    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        points = [[sum(x) // len(own[c]) for x in zip(*own[c])] if own[c] else p for c, p in enumerate(points)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    return found, [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]


def as_text(rows):
    return sorted(map(str, rows))


def test_clusters_equal_comparing_with_every_centroid(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v) for i, v in enumerate(draw.normal(draw.integers(0, 3, (300, 1)), 0.4, (300, 4)).round(2).tolist())]
    vectors += [(7, vectors[7][1]), (8, vectors[9][1]), (None, [0.0] * 4), (400, None), (401, [1.0] * 3), (402, [1.0, None, 0.0, 0.0]), (403, [1.0, float("nan"), 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, cluster int")
    for clusters in (1, 12, 1000):
        found = clustering.cluster(table, clusters, 3, 4, seed=1).collect()
        expected, digests = plain_clusters(vectors, clusters, 3, 4, 1)
        assert as_text((r.vec_id, r.cluster, r.distance) for r in found) == as_text(expected)
        assert all(r.centroid_sha256 == digests[r.cluster] and r.inertia == sum(x[2] for x in expected) for r in found)
        assert all(r.cluster_inertia == sum(x[2] for x in expected if x[1] == r.cluster) for r in found)
    assert clustering.cluster(table.limit(0), 5, 2, 4).count() == 0


def test_search_passes_over_most_centroids_and_keeps_ties():
    grid = np.stack(np.meshgrid(range(0, 40, 4), range(0, 40, 4)), axis=-1).reshape(-1, 2).astype(np.int64)
    vectors = np.random.default_rng(6).integers(0, 40, (500, 2))
    apart = ((vectors[:, None] - grid) ** 2).sum(axis=2)
    cluster, distance = clustering.Centroids(grid).nearest(vectors)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    leaves, saved = {}, {}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) if children[p] else 1
        saved[p] = sum(saved[k] for k in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    ends = {p: ",".join(str(c) for c in m if len(conversations[c]) == len(p)) for p, m in members.items()}
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()]


@pytest.mark.parametrize("subtree", [8192, 5])
def test_trie_equals_plain_prefixes(spark, monkeypatch, subtree):
    monkeypatch.setattr(conversation_trie, "SUBTREE", subtree)
    monkeypatch.setattr(conversation_trie, "BLOCK", 4)
    monkeypatch.setattr(conversation_trie, "JOINED_IDS", 3)
    draw = random.Random(7)
    talks = {c: [(draw.choice("ua"), draw.choice(["é", "b", ""])) for _ in range(draw.randint(1, 6))] for c in range(60)}
    talks |= {c: talks[3] for c in range(60, 90)} | {90: [("u", "b")] * 40, 91: [("u", "b")] * 33}
    rows = [(c, i, r or None, t or None, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows += [(92, None, "u", "first"), (92, 5, "a", "b"), (92, 5, "a", "a"), (92, 5, "a", "a"), (None, 1, "u", "x")]
    talks |= {92: [("u", "first"), ("a", "a"), ("a", "a"), ("a", "b")], 95: []}
    draw.shuffle(rows)
    turns = spark.createDataFrame([(*r[:4], "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    found = conversation_trie.prefix_trie(turns, spark.createDataFrame([(95,), (3,)], "conv_id long"))
    assert as_text(tuple(r) for r in found.collect()) == as_text(plain_trie(talks))
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    draw = np.random.default_rng(8)
    a, b = draw.integers(-2 ** 62, 2 ** 62, (2, 5000))
    a[:100] = a[0]  # digests that differ in their second half alone
    table = conversation_trie.SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(b, a) == -1).all()

"""Encoding, SimHash, language, quality, licences and token totals on small texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import regex
import xxhash
from tokenizers import Tokenizer

from batchmart.llm import bpe, jobs, language, licenses, quality, simhash
from batchmart.llm.token_counts import TokenCounts
from batchmart.session import fresh_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
ODD = [None, "", " \n\t", "a", "Ünï ΑΣ <|endoftext|> it's 42!", "the " * 5000, "ab" * 3000, "same text here twice", "same text here twice"]


def odd_docs(spark, texts=ODD):
    """Rows with odd texts, and columns named like those that the operators add."""
    rows = [(i, t, None if i % 4 == 0 else "en", f"s{i % 2}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, epoch int")


def test_encoding_equals_the_tokenizers_library(spark):
    known = Tokenizer.from_file(VOCABULARY)
    words = bpe.Tokenizer(spark, VOCABULARY)
    letters, draw = "aabcdeé'st ll\n1ΣßİÁ$.", random.Random(1)
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(0, 60))) + draw.choice(["", "<|endoftext|>x"]) for _ in range(200)]
    docs = odd_docs(spark, texts).select("doc_id", words.encode("text").alias("ids"))
    found = {r.doc_id: r for r in docs.select("*", words.decode("ids").alias("decoded")).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_long_words_merge_alike_by_scan_and_by_heap():
    words = bpe.WordBpe(open(VOCABULARY, encoding="utf-8").read())
    draw = random.Random(2)
    for _ in range(100):
        ids = [words.inner_ids[b] for b in "".join(draw.choices("theransio", k=300)).encode()]
        assert words._merge(list(ids)) == words._merge_long(list(ids))


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(ids, linked):
    found = np.array(ids)
    while True:
        lower = np.where(linked, found[None], np.iinfo(np.int64).max).min(axis=1)
        if (lower == found).all():
            return dict(zip(ids, found.tolist()))
        found = lower


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    long = [" ".join(draw.choices("one two three four five six seven eight".split(), k=300)) for _ in range(20)]
    texts = ODD + long + [t + " end" for t in long] + long
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs(spark, texts)).collect()}
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [np.int64(found[i].fingerprint).view(np.uint64) for i in range(len(texts))] == prints.tolist()
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    assert {i: r.component_id for i, r in found.items()} == smallest_linked(list(range(len(texts))), near)
    assert simhash.near_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_trie_walk_links_like_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    draw = np.random.default_rng(0)
    base = draw.integers(0, 1 << 63, 100, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (100, 6, 3)).astype(np.uint64)
    found = np.unique(np.concatenate([base, (base[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))
    near = np.bitwise_count(found[:, None] ^ found[None]) <= 4
    roots = simhash.forest(found, np.zeros(len(found), bool), True, 4)
    assert dict(enumerate(roots.tolist())) == smallest_linked(list(range(len(found))), near)


def test_languages_learnt_from_labels(spark):
    texts = ["the cat and the dog are in the house with her"] * 6 + ["der hund und die katze sind nicht in dem haus"] * 6 + ODD[:3] + ["123 !!"]
    docs = spark.createDataFrame([(i, t, ["en", "de"][i // 6] if i < 12 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train(docs)
    found = [r[0] for r in docs.orderBy("doc_id").select(language.predict(model, "text")).collect()]
    assert [f.lang for f in found] == ["en"] * 6 + ["de"] * 6 + ["und"] * 4
    assert all(0 <= f.score <= 1 for f in found)
    nothing = docs.select(language.predict(language.train(docs.limit(0)), "text")["lang"]).distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_mixed_text_is_a_mixture():
    counts = np.stack([language.gram_counts(t * 50) for t in ("the cat and the dog ", "der hund und die katze ")])
    model = language.LanguageModel(["en", "de"], counts)
    both = language.gram_counts("the cat and the dog " * 30 + "der hund und die katze " * 30)
    assert (model.mixtures(np.stack([both, counts[0]])) > 0.3).tolist() == [[True, True], [True, False]]


def test_held_out_accuracy_of_languages_and_quality(spark, medium_dir):
    docs, labels = jobs.read(spark, medium_dir, "documents"), jobs.read(spark, medium_dir, "labels")
    found = jobs.document_languages(spark, medium_dir).where("held_out").join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred AS int))").first()[0]
    assert found >= 0.95
    scored = jobs.document_quality(spark, medium_dir).where("held_out").join(labels, "doc_id")
    assert scored.selectExpr("avg(cast(quality = predicted AS int))").first()[0] >= 0.95


def test_quality_of_odd_texts(spark):
    docs = odd_docs(spark)
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(9)] + [(None, 1), (3, None)], "doc_id long, quality int"))
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.score(model, "text")).collect())
    assert quality.train(docs, spark.createDataFrame([], "doc_id long, quality int")) is None


def test_pair_tables_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.AdditiveModel(x, y).scores(x) > 0.5) == y).mean() > 0.9


def test_licenses_are_found_wherever_they_stand(spark):
    templates = spark.createDataFrame(list(licenses.NOTICES.items()) + [("none", None), ("empty", "")], "license string, notice string")
    filler = "word " * 37
    texts = [f"{filler * (i % 3)}{n} {filler}" for i, n in enumerate(licenses.NOTICES.values())] + ODD + ["licensed under other terms", None]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(odd_docs(spark, texts), templates).collect()}
    assert {(i, name) for i, name in enumerate(licenses.NOTICES)} <= found
    assert all(i < len(licenses.NOTICES) for i, _ in found)


def plain_containments(text, known):
    """Licences of which one stretch of the text, twice the template's length, holds 0.8 of the shingles."""
    cut = lambda t: regex.findall(r"[\p{L}\p{N}]+", (t or "").lower())
    shingles = lambda words: [" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []
    found, mine = set(), shingles(cut(text))
    for name, notice in known:
        theirs = set(shingles(cut(notice)))
        windows = (set(mine[i:i + 2 * len(theirs)]) for i in range(0, max(1, len(mine)), max(1, len(theirs))))
        if theirs and any(len(theirs & w) >= 0.8 * len(theirs) for w in windows):
            found.add(name)
    return found


def test_full_texts_headers_and_changed_copies_are_found(spark):
    known = licenses.templates()
    draw, filler = random.Random(9), "some other words of a longer document "
    texts = []
    for _, notice in known:
        words = notice.split()
        changed = [w if i % 60 or len(words) < 100 else "altered" for i, w in enumerate(words)]
        broken = [w if draw.random() > 0.3 else "altered" for w in words]
        texts += [filler * 9 + notice + filler * 3, " ".join(changed) + filler, " ".join(broken)]
    found = licenses.find_licenses(odd_docs(spark, texts), spark.createDataFrame(known, "license string, notice string")).collect()
    got = {i: {r.license for r in found if r.doc_id == i} for i in range(len(texts))}
    assert got == {i: plain_containments(t, known) for i, t in enumerate(texts)}
    assert all(name in got[3 * i] and name in got[3 * i + 1] for i, (name, _) in enumerate(known))


def test_token_totals_follow_signed_changes_once(spark):
    counts = TokenCounts(spark, fresh_dir(spark, "test-tokens"))
    rows = lambda *r: spark.createDataFrame([(s, "en", "v1", a, b) for s, a, b in r], "source string, lang string, tokenizer string, old_tokens long, new_tokens long")
    assert counts.totals().count() == 0
    assert counts.commit("0", rows(("a", None, 1)).limit(0)) and not counts.commit("0", rows(("a", None, 1)))
    assert counts.totals().count() == 0
    assert counts.commit("1", rows(("a", None, 10), ("a", None, 5), (None, None, 7)))
    assert not counts.commit("1", rows(("a", None, 10)))
    assert counts.commit("2", rows(("a", 10, 12), ("a", 5, None), (None, 7, None)))
    assert [tuple(r) for r in counts.totals().collect()] == [("a", "en", "v1", 1, 12)]


@pytest.mark.parametrize("job", [jobs.token_totals])
def test_token_totals_equal_a_fresh_count(spark, small_dir, job):
    assert jobs.read(spark, small_dir, "labels").where("toxic = 1").count()
    fresh = jobs.token_digests(jobs.read(spark, small_dir, "documents")).selectExpr("count(*)", "sum(n_tokens)").first()
    assert job(spark, small_dir).selectExpr("sum(documents)", "sum(tokens)").first() == fresh

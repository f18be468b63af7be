"""Vector search and dedup, URL rules and mixing against plain computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from batchmart.llm import mixing, nearest, urls, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string, score string"
ODD = [(9001, None, 1), (9002, [0.0] * 8, 1), (9003, [1.0] * 7 + [None], 1), (9004, [float("nan")] * 8, 1), (9005, [1.0] * 8, None)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)


def near_groups(n=300):
    draw = np.random.default_rng(0)
    base = np.repeat(draw.standard_normal((n // 3, 8)), 3, axis=0) + draw.standard_normal((n, 8)) * 0.05
    base[:60] = base[0] + draw.standard_normal((60, 8)) * 0.02
    base[60:70] = base[60]
    return [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(base)]


def test_nearest_equals_brute_force(spark):
    rows = near_groups()
    df = vectors(spark, rows + ODD)
    found = nearest.nearest(df, df.where("vec_id % 20 = 0"), k=20).collect()
    matrix = np.array([v for _, v, _ in rows] + [ODD[-1][1]], np.float64)
    ids = np.array([i for i, _, _ in rows] + [9005])
    for query in range(0, 300, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        others = ids != query
        best = np.lexsort((ids[others], -scores[others]))[:20]
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert mine == list(enumerate(ids[others][best].tolist(), 1))
    assert nearest.nearest(df.limit(0), df).count() == 0


def test_forest_recall_when_it_stops_early(monkeypatch):
    draw = np.random.default_rng(1)
    matrix, ids = draw.standard_normal((4000, 32)), np.arange(4000)
    monkeypatch.setattr(nearest, "CANDIDATES", 2000)
    found = nearest.best(nearest.Forest(matrix), matrix, ids, matrix[:50], ids[:50], 20)
    hits = [len({*near} & {*np.argsort(-np.where(ids == q, -np.inf, matrix @ matrix[q]))[:20]}) for q, near, _ in found]
    assert np.mean(hits) / 20 >= 0.9


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)  # so that the large group is split
    rows = near_groups()
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(vectors(spark, rows + ODD)).collect()}
    matrix, labels = np.array([v for _, v, _ in rows], np.float64), np.array([x for *_, x in rows])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    while ((lower := np.where(linked, component, len(rows)).min(axis=1)) != component).any():
        component = lower
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, component[i], component[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in ODD)


def test_rare_vector_pairs_are_searched_for_until_found(spark, monkeypatch):
    for name, value in {"ORDERS": 1, "ROUNDS": 0, "CHUNK": 64, "AUDITED": 1}.items():
        monkeypatch.setattr(vector_dedup, name, value)  # so that one search misses many pairs
    draw = np.random.default_rng(2)
    base = draw.standard_normal((3000, 32))
    base[:60] = base[60:120] + draw.standard_normal((60, 32)) * 0.16
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    pairs = [i for i in range(60) if unit[i] @ unit[i + 60] >= 0.981]
    found = vector_dedup.near_duplicates(vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(base)])).where("n_links > 0")
    ids = {r.vec_id for r in found.collect()}
    assert len(pairs) >= 40 and len(ids & {*pairs}) >= 0.95 * len(pairs) and max(ids) < 120


def test_url_rules(spark):
    pages = [None, "no scheme", "http://A.Example.COM/en/1?x", "http://www.example.com/en/", "https://example.com", "http://x.net/es/#a",
             "http://x.net/ES/", "http://notexample.com/en/a", "http://e.org/?u=http://x.net/es/", "http://example.com/english"]
    listed = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                    ("net", "/es/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(pages)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(df, listed).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 4: ("example.com", "", None, "allow"),
        5: ("x.net", "/es/", "net/es/", "block"), 6: ("x.net", "/ES/", None, "allow"), 7: ("notexample.com", "/en/a", "com/", "allow"),
        8: ("e.org", "/", None, "allow"), 9: ("example.com", "/english", "com/", "allow")}
    assert urls.judge_urls(df, listed.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(pages)


def mix(docs, share, epochs=1):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, {"lang": {"en": 3.0, "de": 1.0}}, share, tokens=F.col("n"), max_epochs=epochs, seed=1)


def test_shortages_go_to_siblings_before_other_families(spark):
    # Of 4000 tokens en may have 1500, split between a, which has 300, and b; de gets 500.
    rows = [(i, lang, source, 1, "x") for i, (lang, source) in enumerate([("en", "a")] * 300 + [("en", "b")] * 1700 + [("de", "a")] * 1000 + [("de", None)] * 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n long, epoch string")
    found = {(r.lang, r.source): r.n for r in mix(docs, 0.5).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    assert found == {("en", "a"): 300, ("en", "b"): 1200, ("de", "a"): 250, ("de", None): 250}


def test_values_without_a_weight_share_the_weight_of_others(spark):
    rows = [(i, lang, 1) for i, lang in enumerate(["en", "xx", None] * 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n long")
    chosen = mixing.mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 0.8, None: 0.1}}, 0.3, tokens=F.col("n"))
    assert {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()} == {"en": 720, "xx": 90, None: 90}


def test_epochs_repeat_whole_and_then_in_part(spark):
    docs = spark.createDataFrame([(i, "en", "a", 1) for i in range(100)], "doc_id long, lang string, source string, n long")
    chosen = mix(docs, 2.5, epochs=3)
    assert [(r.epoch, r["count"]) for r in chosen.groupBy("epoch").count().orderBy("epoch").collect()] == [(0, 100), (1, 100), (2, 50)]
    assert mix(docs, 9.0, epochs=3).count() == 300
    assert mix(docs.limit(0), 0.5).count() == 0


def test_long_documents_do_not_shut_out_others(spark):
    # In en, long documents stand among short ones; those of de are longer than the whole budget.
    rows = [(i, "en", "a", 900 if i % 10 == 0 else 1) for i in range(100)] + [(i, "en", "b", 1) for i in range(100, 9000)] + [(i, "de", "a", 40_000) for i in range(9000, 9002)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n long")
    budget = sum(n for *_, n in rows) * 0.1
    chosen = mix(docs, 0.1).agg(F.sum("n"), F.count_distinct("doc_id"), F.count("*")).first()
    assert 0.999 * budget - 1 <= chosen[0] <= budget and chosen[1] == chosen[2]

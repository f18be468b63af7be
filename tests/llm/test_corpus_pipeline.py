"""The corpus pipeline's stages on small tables made up for the tests, with nulls and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from batchmart.llm import simhash
from tests.llm.test_text_operators import plain_fingerprint, smallest_linked

GOOD = "The river rises in the hills and runs past {} old villages before it meets the sea near the harbour of {}."
SCHEMA = "doc_id long, text string, lang string, source string, score string, component_id long, row string"


def documents(spark, rows):
    """Documents with further columns named like those that the stages work with."""
    return spark.createDataFrame([(i, t, lang, s, "x", 1, "y") for i, t, lang, s in rows], SCHEMA)


def odd_rows():
    texts = [GOOD.format(i, " ".join(f"port{i}{j}" for j in range(40))) for i in range(12)]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], "en", "s0"), (None, "a text that only this row without an id has", None, None),
                   (None, "a text that only this row without an id has", None, None), (5, "another text under a number used before", "en", "s1"),
                   (20, None, "en", None), (21, "", None, "s1"), (22, " \n", "en", "s1"), (23, "word " * 20000, "en", "s1"), (24, "12 34", "en", "s1")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, odd_rows()).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 12), 0) for i in [*range(12), 20, 21, 22, 23, 24]] + [(None, 1, None), (3, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_row_of_each_group_stays(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    prints = np.array([plain_fingerprint(text) for _, text, *_ in rows], np.uint64)
    group = smallest_linked(list(range(len(rows))), np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    number = lambda doc_id: float("inf") if doc_id is None else doc_id
    smallest = {}
    for i, (doc_id, *_) in enumerate(rows):
        smallest[group[i]] = min(smallest.get(group[i], float("inf")), number(doc_id))
    place = {(doc_id, text): group[i] for i, (doc_id, text, *_) in enumerate(rows)}
    found = sorted((place[r.doc_id, r.text], number(r.doc_id)) for r in kept.collect())
    assert found == sorted(smallest.items())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_and_empty_tables(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for given in (docs, docs.limit(0)):
        found = stage(spark, given, tables)
        assert found.count() <= given.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert found.columns == docs.columns


def test_the_whole_pipeline_ends_in_tokens_of_kept_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and all(r.n_tokens == len(r.token_ids) > 0 for r in found)
    ids = [r.doc_id for r in found if r.doc_id is not None and r.doc_id != 5]
    assert len(ids) == len(set(ids))


def test_without_any_language_label_all_texts_with_letters_stay(spark, tables):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 34", None), (3, None, None), (4, "ein Text", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, tables).collect()) == [1, 4]

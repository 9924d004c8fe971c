"""The corpus pipeline: what each stage drops and keeps."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_drop_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = corpus_pipeline.documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_a_document_stored_twice_is_kept_once(spark, data_root, corpus):
    folder = os.path.join(data_root, "sf0.001")
    text = " ".join(f"word{i * i}" for i in range(60))
    docs = corpus([(1, text), (1, text), (2, "something else altogether"), (1, "a second text of the first document")])
    kept = corpus_pipeline.stored(corpus_pipeline.drop_near_duplicates(spark, docs, folder), "test")
    assert kept.columns == docs.columns
    left = corpus_pipeline.cut_repeats(spark, kept, folder)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "a second text of the first document"), (1, text), (2, "something else altogether")]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_empty_and_odd_tables(spark, data_root, stage):
    folder = os.path.join(data_root, "sf0.001")
    odd = spark.createDataFrame([(1, None, None, "a"), (2, "", "x", "b"), (3, "two words", None, None)], "doc_id long, text string, row string, spans string")
    assert stage(spark, odd.limit(0), folder).count() == 0
    assert {r.doc_id for r in stage(spark, odd, folder).select("doc_id").collect()} >= {3}

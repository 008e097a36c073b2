"""The corpus pipeline's stages on the odd rows: what goes, and that the rest keeps its columns."""

from __future__ import annotations

import corpus_pipeline as pipeline
from rows import SCHEMA, prose

from edulake.llm.common import documents, kept_by_worker, lean, stored


def test_stages_keep_columns_and_drop_only_their_own(spark, odd_dir):
    docs = documents(spark, odd_dir)
    for name, stage in pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, odd_dir), "test-stage")
        assert kept.columns == docs.columns
        assert 0.75 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_language_identification_sends_each_text_once(spark, monkeypatch):
    docs, seen = spark.createDataFrame([(k, prose(k, 60), "en", None, None, "x") for k in range(9)], SCHEMA), []
    predict = pipeline.language.predict_languages
    monkeypatch.setattr(pipeline.language, "predict_languages", lambda rows, model: seen.append(rows) or predict(rows, model))
    kept = pipeline.identify_language(spark, docs, "")
    assert "text" not in seen[0].schema["row"].dataType.fieldNames()
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    # Made-up rows: two texts share an id, and copies of one text have none.
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(0, a), (1, a), (1, b), (None, c), (None, c), (None, c.upper()), (2, ""), (2, ""), (7, b), (None, a)]
    docs = spark.createDataFrame([(k, t, None, None, None, "x") for k, t in rows], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text.lower()) for r in kept.collect())
    assert got == [(False, 0, a), (False, 1, b), (False, 2, ""), (False, 2, ""), (True, 0, c)]


def test_a_stage_drops_what_earlier_tasks_left_in_their_process():
    made = kept_by_worker(2)(lambda key: object())
    tokenizer = made("a")
    assert made("a") is tokenizer
    assert list(lean(lambda batches: (made("a") is tokenizer for _ in batches))(iter([1]))) == [False]
    assert made.cache_info().currsize == 0

"""Quality, language and language-model scores, and benchmark overlaps."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents, prose

from edulake.llm import decontaminate, language, lattice, quality


@pytest.fixture(scope="module")
def input_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quality_of_held_out_documents(spark, input_dir):
    got = quality.document_quality(spark, input_dir).where("held_out")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").where("quality is not null")
    right = got.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    score = quality.learn_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))
    docs = quality.with_statistics(documents(spark, [None, "", "a b"]))
    assert [r[0] for r in docs.select(score).collect()] == [0.5] * 3
    assert quality.with_statistics(empty).count() == 0


def test_language_of_held_out_documents(spark, input_dir):
    got = language.document_languages(spark, input_dir).where("held_out and lang_pred != 'und'")
    known = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    assert got.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 20)
    monkeypatch.setattr(language.LanguageModel, "fit", lambda x, names: Counter(names))
    rows = [(prose(k % 3, 9), "fr") for k in range(600)] + [(prose(k, 9), "en") for k in range(100, 200)]
    assert language.fit_languages(spark.createDataFrame(rows, "text string, lang string")) == {"fr": 3, "en": 10}


def test_language_of_texts_without_letters(spark):
    odd = documents(spark, [None, "", "12 !?", "été"])
    model = language.fit_languages(odd.withColumn("lang", F.lit("fr")))
    got = language.predict_languages(odd.withColumn("lang_pred", F.lit("old")), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "fr"] and got[3].extra == "x"
    assert {r.lang_pred for r in language.predict_languages(odd, None).collect()} == {"und"}


def test_masks_hit_any_two_replaced_words():
    for gone in itertools.combinations(range(decontaminate.STRETCH), 2):
        assert any(not any(mask[k] == "1" and start + k in gone for k in range(len(mask)))
                   for mask in decontaminate.MASKS for start in range(decontaminate.STRETCH - len(mask) + 1))


@pytest.mark.parametrize("size", range(8, 13))
def test_short_items_are_found_with_any_allowed_replacement(size):
    item = np.arange(1, size + 1, dtype=np.uint64)
    index = decontaminate.SeedIndex([(1, item)])
    agree = math.ceil(decontaminate.AGREEMENT * size)
    for gone in itertools.combinations(range(size), size - agree):
        words = np.concatenate((np.arange(100, 120, dtype=np.uint64), item))
        words[[20 + k for k in gone]] = 99
        assert index.overlaps(words) == [(0, 20, size, agree)]


@pytest.mark.parametrize("size", range(1, 8))
def test_shorter_items_are_found_as_exact_copies(size):
    item, other = np.arange(1, size + 1, dtype=np.uint64), np.arange(100, 120, dtype=np.uint64)
    index = decontaminate.SeedIndex([(1, item)])
    assert index.overlaps(np.concatenate((other, item, other))) == [(0, 20, size, size)]
    assert not index.overlaps(np.concatenate((other, item[1:], other)))


def test_benchmark_overlaps(spark):
    item, other = prose(1, 30), prose(2, 20)
    words = item.split()
    replaced = " ".join(w if k % 9 else "changed" for k, w in enumerate(words))
    texts = [None, "", f"{prose(3, 50)} {item.upper()} {prose(4, 5)}", f"{prose(5, 9)} {replaced}", prose(6, 500),
             " ".join(words[:6]), " ".join(words[8:24])]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    assert sorted(got) == [2, 3, 6]
    assert (got[2].start, got[2].n_words, got[2].n_equal) == (50, 30, 30) and got[3].start == 9
    assert decontaminate.benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_lattice_sums_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    weights, model = lattice.initial_weights(path), lattice.SentencePieceProcessor(model_file=path)
    numbers = {model.id_to_piece(k): k for k in range(len(model)) if not model.is_byte(k)}

    def total(text):
        return 1.0 if not text else sum(
            math.exp(weights[numbers.get(text[:k], len(model))]) * total(text[k:])
            for k in range(1, len(text) + 1) if k == 1 or text[:k] in numbers)

    words = ["the", "thinking", "ä漢x", "a"]
    assert lattice.word_scores(words, weights, path) == pytest.approx([math.log10(total("▁" + w)) for w in words])


def test_text_scores_match_word_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", "The cat the\ncat", "a dog", "unseen words the"]
    learn = F.col("doc_id") < 4
    got = {r.doc_id: r for r in lattice.score_texts(documents(spark, texts), learn, path).collect()}
    counts = Counter(w for t in texts[:4] for w in (t or "").lower().split())
    tokens, kinds = sum(counts.values()) + 4, len(counts) + 1
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        want = sum(math.log10((c + 1) / (tokens + kinds + 1)) for c in [*(counts[w] for w in words), 4])
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (
            len(words) + 1, 1 + sum(counts[w] > 0 for w in words), tokens)
        assert got[k].base_score == pytest.approx(want) and got[k].score < 0
    assert lattice.score_texts(spark.createDataFrame([], SCHEMA), learn, path).count() == 0

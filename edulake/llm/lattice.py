"""Language-model scoring over subword lattices.

A given subword vocabulary with scores spans a lattice over every word: each
way to cut the word into pieces is a path.  A log-space forward recursion adds
up all paths, so a text's score is its marginal probability and not that of one
segmentation.  The vocabulary's scores rank its pieces; one pass of expectation
maximisation over the word counts of the training documents turns them into
probabilities.

Words are counted and scored once each.  Documents are then joined with the
word table in packed ranges of word hashes, and only sums per document return.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edulake.llm.common import documents, fold, kept_by_worker, rows_by_size, stored, word_hashes

WORD_START = "▁"
LONGEST_PIECE = 16
# Distinct words of all documents that one task joins at a time, and documents' words that travel together.
WORDS_PER_RANGE = 4_000_000
WORDS_PER_BLOCK = 1_000_000
_NEVER = -1e30


# Code points that a character outside the vocabulary can be.
_CHARACTERS = 0x110000


def _grown(value: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of some pieces after one more character."""
    value = (value ^ codes) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return value ^ value >> np.uint64(29)


@kept_by_worker(maxsize=2)
def vocabulary(path: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted piece hashes, each one's piece number, and the number of pieces of a vocabulary file."""
    model = SentencePieceProcessor(model_file=path)
    numbers, hashes = [], []
    for k in range(len(model)):
        piece = model.id_to_piece(k)
        if len(piece) <= LONGEST_PIECE and not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            value = np.zeros(1, np.uint64)
            for character in piece:
                value = _grown(value, np.uint64(ord(character)))
            numbers.append(k)
            hashes.append(value[0])
    order = np.argsort(hashes)
    return np.array(hashes)[order], np.array(numbers)[order], len(model)


def log_weights(used: np.ndarray) -> np.ndarray:
    """Natural log-probabilities from the use of each piece, of characters outside the vocabulary and of text ends."""
    weights = np.log(used / used.sum())
    weights[-2] -= np.log(_CHARACTERS)
    return weights


def initial_weights(path: str) -> np.ndarray:
    """Weights by the rank of the vocabulary's scores, as word frequencies fall with their rank."""
    model = SentencePieceProcessor(model_file=path)
    scores = np.array([model.get_score(k) for k in range(len(model))])
    used = 1 / (np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 10.0)
    return log_weights(np.concatenate((used, [used.min(), used.max()])))


def _edges(codes: np.ndarray, path: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, stop, rows, pieces): the pieces of some words of one length, in order of their end.

    A single character always has an edge; outside the vocabulary it counts as the unknown one.
    """
    hashes, numbers, size = vocabulary(path)
    values: dict[int, np.ndarray] = {}
    for stop in range(1, codes.shape[1] + 1):
        values.pop(stop - 1 - LONGEST_PIECE, None)
        values[stop - 1] = np.zeros(len(codes), np.uint64)
        for start in values:
            values[start] = value = _grown(values[start], codes[:, stop - 1])
            at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            known = hashes[at] == value
            if start == stop - 1:
                yield start, stop, np.arange(len(codes)), np.where(known, numbers[at], size)
            elif known.any():
                rows = np.flatnonzero(known)
                yield start, stop, rows, numbers[at[rows]]


def forward(codes: np.ndarray, weights: np.ndarray, path: str) -> tuple[np.ndarray, list]:
    """Log-probability of every prefix of some words of one length, summed over all segmentations, and the lattice."""
    reached = np.full((codes.shape[1] + 1, len(codes)), _NEVER)
    reached[0] = 0
    lattice = []
    for start, stop, rows, pieces in _edges(codes, path):
        reached[stop, rows] = np.logaddexp(reached[stop, rows], reached[start, rows] + weights[pieces])
        lattice.append((start, stop, rows, pieces))
    return reached, lattice


def expected_pieces(codes: np.ndarray, counts: np.ndarray, weights: np.ndarray, path: str) -> np.ndarray:
    """How often each piece is used in some words of one length, over all segmentations, times the words' counts."""
    reached, lattice = forward(codes, weights, path)
    rest = np.full_like(reached, _NEVER)
    rest[-1] = 0
    used = np.zeros(len(weights))
    for start, stop, rows, pieces in reversed(lattice):
        onward = rest[stop, rows] + weights[pieces]
        rest[start, rows] = np.logaddexp(rest[start, rows], onward)
        share = np.exp(reached[start, rows] + onward - reached[-1, rows])
        used += np.bincount(pieces, share * counts[rows], len(weights))
    return used


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and those words with their start mark as rows of code points."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        text = "".join(WORD_START + words[k] for k in part)
        yield part, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), -1).astype(np.uint64)


def word_scores(words: list[str], weights: np.ndarray, path: str) -> np.ndarray:
    """Base-10 log-probability of each word, summed over all its segmentations."""
    scores = np.zeros(len(words))
    for part, codes in _by_length(words) if words else ():
        scores[part] = forward(codes, weights, path)[0][-1] / np.log(10)
    return scores


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """(word, count): every distinct lower-cased word, and how often the documents to learn from hold it."""
    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            for wanted in (True, False):
                text = batch.filter(pc.equal(batch["learn"], wanted))["text"]
                words = pc.list_flatten(pc.ascii_split_whitespace(pc.ascii_lower(text))).value_counts()
                counts = words.field("counts") if wanted else pa.array(np.zeros(len(words), np.int64))
                yield pa.record_batch([words.field("values"), counts], ["word", "count"])

    rows = docs.select(learn.alias("learn"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (rows.mapInArrow(count, "word string, count long").where("word != ''")
            .groupBy("word").agg(F.sum("count").alias("count")))


def fit_weights(words: DataFrame, texts: int, path: str) -> np.ndarray:
    """One step of expectation maximisation over a (word, count) table of ``texts`` texts."""
    start = initial_weights(path)

    def expect(batches: Iterator) -> Iterator:
        used = np.zeros(len(start))
        for batch in batches:
            counts = batch["count"].to_numpy()
            for part, codes in _by_length(batch["word"].to_pylist()) if len(counts) else ():
                used += expected_pieces(codes, counts[part], start, path)
        pieces = np.flatnonzero(used)
        yield pa.record_batch([pa.array(pieces), pa.array(used[pieces])], ["piece", "used"])

    found = words.where("count > 0").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used")).collect()
    used = np.ones(len(start))
    for piece, amount in found:
        used[piece] += amount
    used[-1] += texts
    return log_weights(used)


def score_texts(docs: DataFrame, learn: Column, path: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``score`` is the log10 probability of the lower-cased text under the
    subword lattice; ``base_score`` is that of an add-one unigram model of
    words.  Both learn from the documents that ``learn`` marks.  Every text
    ends with an end token, so a null or empty text has one token.  Repeated
    rows are counted and scored each; an empty table gives an empty table.
    """
    learn = F.coalesce(learn, F.lit(False))
    words = stored(count_words(docs, learn), "words")
    texts = docs.where(learn).count()
    total, distinct, all_words = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.count("*")).first()
    tokens, distinct = total + texts, distinct + (texts > 0)
    weights = fit_weights(words, texts, path)
    length = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    ranges = 1 + max(all_words, length // 8) // WORDS_PER_RANGE

    def rate(batches: Iterator) -> Iterator:
        for batch in batches:
            found = batch["word"].to_pylist()
            keys = np.array([h[0] for h in word_hashes(found)], np.uint64)
            yield pa.record_batch([pa.array((keys % np.uint64(ranges)).astype(np.int64)), pa.array(keys.view(np.int64)),
                                   batch["count"], pa.array(word_scores(found, weights, path))],
                                  ["range", "word", "count", "score"])

    def deal(batches: Iterator) -> Iterator:
        task, number = TaskContext.get().partitionId() << 32, 0
        held, size = [], 0
        for rows in rows_by_size(batches):
            for row, words in zip(rows, word_hashes([r[1] for r in rows])):
                held.append((row[0], len(words), *np.unique(words, return_counts=True)))
                size += len(held[-1][2])
            if size >= WORDS_PER_BLOCK:
                yield pa.RecordBatch.from_pandas(_block(task + number, held, ranges), preserve_index=False)
                held, size, number = [], 0, number + 1
        if held:
            yield pa.RecordBatch.from_pandas(_block(task + number, held, ranges), preserve_index=False)

    def join(blocks: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("word")
        keys = table["word"].to_numpy()
        values = np.column_stack((np.log10(table["count"] + 1.0), table["count"] > 0, table["score"]))
        out = []
        for row in blocks.itertuples(index=False):
            text, words, counts = (np.frombuffer(v, t) for v, t in
                                   ((row.text, np.int32), (row.words, np.int64), (row.counts, np.int32)))
            found = values[np.searchsorted(keys, words)] * counts[:, None] if len(words) else np.zeros((0, 3))
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            sums = np.add.reduceat(found, starts) if len(starts) else found
            out.append((row.block, row.docs, text[starts].tobytes(), sums.tobytes()))
        return pd.DataFrame(out, columns=["block", "docs", "text", "sums"])

    base_end, end = np.log10(texts + 1), weights[-1] / np.log(10)
    scale = np.log10(tokens + distinct + 1)

    def gather(parts: pd.DataFrame) -> pd.DataFrame:
        docs = pa.ipc.open_stream(next(d for d in parts["docs"] if d is not None)).read_all()
        sums = np.zeros((len(docs), 3))
        for text, part in zip(parts["text"], parts["sums"]):
            sums[np.frombuffer(text, np.int32)] += np.frombuffer(part).reshape(-1, 3)
        n = docs["n_words"].to_numpy() + 1
        return pd.DataFrame({
            "doc_id": docs["doc_id"].to_pandas(integer_object_nulls=True), "n_tokens": n,
            "n_known": sums[:, 1].round().astype(np.int64) + (texts > 0), "train_tokens": tokens,
            "base_score": sums[:, 0] + base_end - n * scale, "score": sums[:, 2] + end})

    rated = words.mapInArrow(rate, "range long, word long, count long, score double")
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        deal, "range long, block long, docs binary, text binary, words binary, counts binary")
    return (dealt.groupBy("range").cogroup(rated.groupBy("range"))
            .applyInPandas(join, "block long, docs binary, text binary, sums binary")
            .groupBy("block").applyInPandas(gather, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                                    "base_score double, score double"))


def _block(number: int, held: list[tuple], ranges: int) -> pd.DataFrame:
    """The words of some documents by range; the first range also carries the documents' ids and lengths."""
    docs = pa.record_batch([pa.array([h[0] for h in held], pa.int64()), pa.array([h[1] for h in held])], ["doc_id", "n_words"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as out:
        out.write_batch(docs)
    text = np.repeat(np.arange(len(held), dtype=np.int32), [len(h[2]) for h in held])
    words = np.concatenate([h[2] for h in held])
    counts = np.concatenate([h[3] for h in held]).astype(np.int32)
    where = (words % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(where, kind="stable")
    stops = np.searchsorted(where[order], np.arange(ranges + 1))
    parts = [order[a:b] for a, b in zip(stops, stops[1:])]
    return pd.DataFrame([(r, number, sink.getvalue().to_pybytes() if r == 0 else None, text[p].tobytes(),
                          words[p].tobytes(), counts[p].tobytes()) for r, p in enumerate(parts)],
                        columns=["range", "block", "docs", "text", "words", "counts"])


def document_scores(spark: SparkSession, input_dir: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Language-model scores of all documents; fold 2 of 7 is held out."""
    held_out = fold(F.col("doc_id"), 7) == 2
    path = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(documents(spark, input_dir), ~held_out, path).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

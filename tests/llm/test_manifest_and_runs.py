"""Hash-tree manifest, periodic runs and piece encoding against plain versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edulake.llm.merkle import FAN_OUT, manifest
from edulake.llm.periodic_runs import find_runs, periodic_runs, run_report, split_words
from edulake.llm.pieces import PieceCodec, decode_pieces, decoded_texts, encode_pieces
from rows import SCHEMA


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each node's siblings (before, after), bottom up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
    top, above = _tree([_hash("".join(run)) for run in runs])
    return top, [[("".join(run[:k]), "".join(run[k + 1:])), *up] for run, up in zip(runs, above) for k in range(len(run))]


def test_manifest_equals_a_plain_hash_tree(spark):
    rng = random.Random(5)
    sizes = {None: 3, "": 1, "b": 16, "a": 17, "é": 300, "z": 33} | {f"s{k}": 1 for k in range(20)}
    docs = [(s, f"Text {rng.random()} ü" if rng.random() < .9 else None) for s, n in sizes.items() for _ in range(n)]
    rng.shuffle(docs)
    rows = [(k, text, "en" if k % 3 else None, source, k * 7, "x") for k, (source, text) in enumerate(docs)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in manifest(df.withColumn("arrived", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(
        F.col("text"))), "arrived").collect()}
    assert len(got) == len(rows)

    def fields(r, text):
        return r[0], r[3], r[2], r[4], text

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [r for r in rows if r[3] == s] for s in sources}
    built = {s: _tree([_leaf(fields(r, r[1])) for r in trees[s]]) for s in sources}
    root, above = _tree([built[s][0] for s in sources])
    for s, up in zip(sources, above):
        for r, path in zip(trees[s], built[s][1]):
            node = _leaf(fields(r, r[1].lower() if r[1] and r[0] % 5 == 0 else r[1]))
            for left, right in path + up:
                node = _hash(left + node + right)
            row = got[r[0]]
            assert (row.leaf, row.subroot, row.root) == (_leaf(fields(r, r[1])), built[s][0], root)
            assert row.proof_sha256 == _hash("".join(a + b for a, b in path + up))
            assert (row.folded_root, row.verified) == (node, node == root)
            assert row.verified == (r[1] is None or r[0] % 5 != 0)


def test_manifest_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest(empty).count() == 0
    one = manifest(spark.createDataFrame([(None,) * 6], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == _hash("-----") and one.verified and one.proof_sha256 == _hash("")
    same = manifest(spark.createDataFrame([(1, "t", None, "s", 1, "x")] * 40 + [(None, "t", None, "s", 1, "x")] * 2, SCHEMA))
    assert same.where("verified").count() == 42


def _plain_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All lags, word by word; the smallest period of each stretch stays."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start - q, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_the_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        at, period = rng.randint(0, len(words)), rng.randint(1, 12)
        words += [words[at + k % period] if at + k % period < len(words) else 9 for k in range(rng.randint(0, 50))]
        got = sorted(tuple(map(int, r)) for r in find_runs(np.array(words, np.int64)))
        assert got == _plain_runs(words), words


def test_run_report(spark):
    texts = ["x a b a b\ta b a b y", " ".join("ab" * 4) + " " + " ".join("c" * 8), "", None, "A a " * 2, "one two three", "w " * 50_000]
    rows = [(k, t, None, None, None, "x") for k, t in enumerate(texts)] * 2
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 14
    text = {r.doc_id: r.collapsed for r in found.collect()}
    assert text == {0: "x a b y", 1: "a b c", 2: "", 3: "", 4: "A a A a", 5: "one two three", 6: "w"}
    got = {r.doc_id: tuple(r)[1:6] for r in run_report(found).collect()}
    none = (0, None, None, None, None)
    assert got == {0: (1, 1, 8, 2, 4000), 1: (2, 8, 8, 1, 8000), 2: none, 3: none, 4: none, 5: none, 6: (1, 0, 50_000, 1, 50_000_000)}
    assert {r.runs_sha256 for r in run_report(found).where("doc_id = 1").collect()} == {_hash("0,8,2\n8,8,1\n")}
    assert split_words("a\xa0b\x0bc") == ["a\xa0b", "c"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(vocabulary):
    codec, library, rng = PieceCodec(vocabulary), SentencePieceProcessor(model_file=vocabulary), random.Random(3)
    letters, pieces = " ▁abehtinsrow中é\n\t<>0xA1.,\x00😀", list(codec.ids)
    texts = ["", "  ", " " * 500, "a" * 3000, "<s></s>", "<0x0A>"]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(5000)]
    for text in texts:
        want = library.encode(text, add_eos=True)
        got = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert got == want, text
        assert codec.decode(got) == library.decode(want)


def test_documents_come_back_from_their_pieces(spark, vocabulary):
    texts = ["Hello  world\n\n", None, "", " x", "日本語   text", "word " * 20_000]
    df = spark.createDataFrame([(k, t, None, None, None, "x") for k, t in enumerate(texts)] * 2, SCHEMA)
    rows = decode_pieces(encode_pieces(df, vocabulary), vocabulary).collect()
    assert len(rows) == 12 and all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert decode_pieces(encode_pieces(df.limit(0), vocabulary), vocabulary).count() == 0


def test_decoding_holds_the_numbers_of_one_document_at_a_time(vocabulary):
    codec = PieceCodec(vocabulary)
    ids = pa.array([np.full(1000, codec.ids["a"], np.int32)] * 1000)
    tracemalloc.start()
    texts = decoded_texts(codec, ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts == ["a" * 1000] * 1000
    assert peak < 4_000_000  # a list of all ids takes at least 8 MB

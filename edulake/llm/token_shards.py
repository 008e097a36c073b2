"""Token-id output: documents as shards of token ids, each a wavelet matrix in one compressed file."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.common import documents, file_rows, output_folder, rows_by_size, stored, write_file
from edulake.llm.tokens import END_ID, tokenizer_file, word_encoder
from edulake.llm.wavelet import WaveletMatrix

_DOCS = struct.Struct("<Q")


def shard_bytes(ids: list[int | None], tokens: list[bytes]) -> bytes:
    """One shard file: the documents' ids and lengths as Arrow data, then the wavelet matrix of all their tokens."""
    table = pa.record_batch([pa.array(ids, pa.int64()), pa.array([len(t) // 4 for t in tokens], pa.int64())],
                            ["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_batch(table)
    head = sink.getvalue().to_pybytes()
    return _DOCS.pack(len(head)) + head + WaveletMatrix.build(np.frombuffer(b"".join(tokens), "<u4")).to_bytes()


def read_shard(raw: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The documents' ids and lengths and the token index of one shard file."""
    size = _DOCS.unpack_from(raw)[0] + _DOCS.size
    docs = pa.ipc.open_stream(raw[_DOCS.size:size]).read_all()
    return docs["doc_id"].to_pylist(), docs["n_tokens"].to_numpy(), WaveletMatrix.from_bytes(raw[size:])


def write_shards(docs: DataFrame, folder: str, tokenizer: str, keeps_spaces: bool = True,
                 shard_tokens: int = 2_000_000) -> DataFrame:
    """Encode documents in ascending doc_id order into shard files; return (name, n_docs, n_tokens) per shard.

    Each document ends with id 0.  File names sort in document order.  A null
    text is an empty one, rows with a null doc_id come first, repeated rows
    are all written, and an empty table writes nothing.  A document is never
    cut: a very long one makes a large shard.
    """
    def write(batches: Iterator) -> Iterator:
        encoder, part = word_encoder(tokenizer, keeps_spaces), TaskContext.get().partitionId()
        ids, tokens, size, done = [], [], 0, []

        def flush():
            name = f"tokens-{part:06d}-{len(done):06d}.wvm"
            write_file(folder, name, shard_bytes(ids, tokens))
            done.append((name, len(ids), size))

        for rows in rows_by_size(batches, 1 << 23):
            for (doc_id, _), raw in zip(rows, encoder.encode([r[1] for r in rows])):
                ids.append(doc_id)
                tokens.append(raw + END_ID)
                size += len(raw) // 4 + 1
                if size >= shard_tokens:
                    flush()
                    ids, tokens, size = [], [], 0
        if ids:
            flush()
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["name", "n_docs", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                  .mapInArrow(write, "name string, n_docs long, n_tokens long"), "token-shards")


def read_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the shard files.

    ``start`` counts the tokens of all documents before it.
    """
    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                ids, lengths, index = read_shard(content.as_py())
                stops = np.cumsum(lengths)
                raw = memoryview(index.values().astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())]
                yield pa.record_batch([pa.array([path.rsplit("/", 1)[1]] * len(ids)), pa.array(ids, pa.int64()),
                                       pa.array(stops - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                                      ["name", "doc_id", "place", "n_tokens", "ids_crc32"])

    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    docs = file_rows(spark, folder).mapInArrow(
        read, "name string, doc_id long, place long, n_tokens long, ids_crc32 long")
    return docs.join(starts, "name").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens",
                                            "ids_crc32")


def document_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token shards and read each one's place, length and checksum back."""
    folder = output_folder(spark, "tokens")
    shards = write_shards(documents(spark, input_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, folder, shards)

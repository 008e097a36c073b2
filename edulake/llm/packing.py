"""Pattern packing: fill fixed-length training sequences with whole documents.

Only the histogram of piece lengths decides the packing, so its cost does not
grow with the number of documents.  Patterns of two or three lengths that fill
a sequence exactly are repeated as often as non-negative least squares fits
them to the histogram; what rounding leaves over is packed best-fit, longest
first.  Spark then deals the pieces out to the places of each length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.common import documents, return_memory, rows_by_size, stored
from edulake.llm.tokens import END_ID, tokenizer_file, word_encoder

# Pieces of one length are numbered in so many shares, so that no task numbers them all.
SHARES = 64


def token_pieces(docs: DataFrame, tokenizer: str, size: int, keeps_spaces: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token ids with a final 0, cut only beyond ``size``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator) -> Iterator:
        encoder = word_encoder(tokenizer, keeps_spaces)
        for rows in rows_by_size(batches, 1 << 23):
            pieces = []
            for (doc_id, _), raw in zip(rows, encoder.encode([r[1] for r in rows])):
                raw += END_ID
                for piece, start in enumerate(range(0, len(raw), 4 * size)):
                    ids = raw[start:start + 4 * size]
                    pieces.append((doc_id, piece, start // 4, len(ids) // 4, zlib.crc32(ids)))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)
            return_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def full_patterns(lengths: np.ndarray, size: int, most: int = 20_000) -> list[tuple[int, ...]]:
    """Two or three of the given lengths that add up to ``size``, longest first; thinned evenly beyond ``most``."""
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    pairs = [(size - a, a) for a in range(1, size // 2 + 1) if there[a] and there[size - a]]
    small = np.flatnonzero(there[:size // 3 + 1])
    step = max(1, len(small) * size // (3 * most))
    triples = [(size - a - b, b, a) for k, a in enumerate(small.tolist())
               for b in range(a + k % step, (size - a) // 2 + 1, step) if there[b] and there[size - a - b]]
    return pairs + triples


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 30) -> np.ndarray:
    """Non-negative least squares: how often each pattern is repeated to come closest to the histogram."""
    left, repeats = histogram.astype(float), np.zeros(len(patterns))
    norms = [sum(p.count(x) ** 2 for x in set(p)) for p in patterns]
    rows = left.tolist()
    for _ in range(sweeps):
        moved = 0.0
        for k, pattern in enumerate(patterns):
            step = max(-repeats[k], sum(rows[x] for x in pattern) / norms[k])
            repeats[k] += step
            moved = max(moved, abs(step))
            for x in pattern:
                rows[x] -= step
        if moved < 0.5:
            break
    return repeats


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each; every counted piece has a place."""
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = full_patterns(np.flatnonzero(left), size)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        pattern = patterns[k]
        times = min(int(repeats[k]), *(int(left[x]) // pattern.count(x) for x in pattern))
        if times > 0:
            plan.append((pattern, times))
            for x in pattern:
                left[x] -= times
    # Open sequences by free space; those of one kind are handled together.
    free: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = min((s for s, kinds in free.items() if s >= length and kinds), default=size)
            if free[space]:
                pattern, there = free[space].popitem()
                times = min(count, there)
                if there > times:
                    free[space][pattern] = there - times
            else:
                pattern, times = (), -(-count // (size // length))
            each = min((space if pattern else size) // length, count // times) or 1
            grown = pattern + (length,) * each
            rest = size - sum(grown)
            free[rest][grown] = free[rest].get(grown, 0) + times
            count -= times * each
            if not pattern and count < 0:
                raise AssertionError("more places than pieces")
    return plan + [(p, n) for kinds in free.values() for p, n in kinds.items()]


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column of 1 to ``size``.

    The pieces of a sequence lie without gaps from offset 0.  Pieces of equal
    length are interchangeable, so ties and repeated rows need no rule; an
    empty table stays empty.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    share = F.pmod(F.xxhash64(*[F.col(c) for c in own]), F.lit(SHARES)).cast("int")
    pieces = stored(pieces.select(*own, share.alias("_share")), "pieces")
    counts = stored(pieces.groupBy("length", "_share").count(), "piece-counts")
    histogram = {int(r[0]): int(r[1]) for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    # Places of each length in a fixed order: the first piece number, sequence and offset of each run of places.
    runs, sequence, taken = [], 0, defaultdict(int)
    for pattern, times in pack_histogram(histogram, size):
        at = 0
        for length in pattern:
            runs.append((length, taken[length], sequence, at))
            taken[length] += times
            at += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] << 44 | runs[:, 1]

    def place(batches: Iterator) -> Iterator:
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "_number"))
            run = runs[np.searchsorted(keys, length << 44 | number, "right") - 1]
            yield pa.record_batch([*(batch[c] for c in own), pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])],
                                  [*own, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select("length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")),
                    "piece-numbers")
    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*own))
    numbered = (pieces.withColumn("_within", within).join(firsts, ["length", "_share"])
                .select(*own, (F.col("_first") + F.col("_within") - 1).cast("long").alias("_number")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*own).schema)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(documents(spark, input_dir))


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack documents; a null text is an empty one and still has its end token."""
    return pack(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), size), size)

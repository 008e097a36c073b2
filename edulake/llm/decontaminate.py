"""Benchmark decontamination: find documents that hold passages of test items, also with words replaced.

Spaced seeds hash some positions of a short word window and ignore the others,
so a replaced word at an ignored position changes nothing.  Hashes of documents
are joined with those of the benchmark; around each hit the two texts are laid
side by side and compared word by word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.common import BENCHMARK, documents, lean, rows_by_size, shingle_hashes, word_hashes
from edulake.sources.tables import read_table

# Together these masks hit every stretch of 13 words with at most two replaced ones.
MASKS = ["11101011", "11001111"]
STRETCH = 13
# These hit every item of 8 to 12 words of which 80 % agree.
SHORT_MASKS = ["11111", "110111", "11001011"]
AGREEMENT = 0.8
# Items of fewer words are found as exact copies only.
INEXACT = 8
# Benchmark text that tasks hold at a time; a larger benchmark is searched for in several passes.
BENCHMARK_BYTES = 32_000_000


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the mask's chosen words at every position where the mask fits."""
    last = len(words) - len(mask) + 1
    if last < 1:
        return np.zeros(0, np.uint64)
    chosen = np.stack([words[k:k + last] for k, c in enumerate(mask) if c == "1"])
    weights = shingle_hashes(np.arange(1, len(chosen) + 1, dtype=np.uint64), 1) | np.uint64(1)
    return (chosen * weights[:, None]).sum(0, dtype=np.uint64)


class SeedIndex:
    """The seeds of some benchmark items, sorted for look-up."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.seeds = []
        sizes = [(mask, range(STRETCH, sys.maxsize)) for mask in MASKS]
        sizes += [(mask, range(INEXACT, STRETCH)) for mask in SHORT_MASKS]
        sizes += [("1" * size, range(size, size + 1)) for size in range(1, INEXACT)]
        for mask, fitting in sizes:
            found = [seed_hashes(words, mask) if len(words) in fitting else np.zeros(0, np.uint64) for _, words in items]
            seeds = np.concatenate([*found, np.zeros(0, np.uint64)])
            if not len(seeds):
                continue
            where = np.concatenate([np.column_stack((np.full(len(f), k), np.arange(len(f)))) for k, f in enumerate(found)]
                                   + [np.zeros((0, 2), int)])
            order = np.argsort(seeds, kind="stable")
            common = np.zeros(1 << 20, bool)
            common[seeds & np.uint64(0xFFFFF)] = True
            self.seeds.append((mask, seeds[order], where[order], common))

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item number, start in the text, words laid side by side, words that agree) of each leaked item, best place only."""
        places = set()
        for mask, seeds, where, common in self.seeds:
            own = seed_hashes(words, mask)
            at = np.flatnonzero(common[own & np.uint64(0xFFFFF)])
            first, stop = np.searchsorted(seeds, own[at]), np.searchsorted(seeds, own[at], "right")
            for place, a, b in zip(at[first < stop].tolist(), first[first < stop].tolist(), stop[first < stop].tolist()):
                places.update((item, place - inner) for item, inner in where[a:b].tolist())
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in sorted(places):
            other = self.items[item][1]
            start, stop = max(0, shift), min(len(words), shift + len(other))
            same = words[start:stop] == other[start - shift:stop - shift]
            need = min(STRETCH, len(other))
            sums = np.cumsum(np.append(0, same))
            enough = AGREEMENT * need if need >= INEXACT else need
            if len(same) >= need and (sums[need:] - sums[:-need]).max() >= enough:
                best[item] = max(best.get(item, (-1, 0, 0)), (int(sums[-1]), -start, len(same)))
        return [(item, -start, size, agree) for item, (agree, start, size) in best.items()]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_equal): the documents that leak a benchmark item, with the place of the best overlap.

    A leak is a stretch of 13 words, or a whole shorter item, of which 80 %
    agree; an item of fewer than 8 words must agree in all.  ``start`` is the
    word of the document where the item begins.  Null or blank texts match nothing; repeated documents each give
    their rows, repeated items count once; empty tables give an empty table.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BENCHMARK_BYTES
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = ["doc_id", "item_id", "start", "n_words", "n_equal"]
    found = None
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        index = SeedIndex([(r[0], words) for r, words in zip(block, word_hashes([r[1] for r in block]))])

        def search(batches: Iterator, index: SeedIndex = index) -> Iterator:
            for part in rows_by_size(batches):
                leaks = [(row[0], index.items[item][0], *place) for row, words in zip(part, word_hashes([r[1] for r in part]))
                         for item, *place in index.overlaps(words)]
                if leaks:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*leaks)], names)

        one = rows.mapInArrow(lean(search), ", ".join(f"{n} long" for n in names))
        found = one if found is None else found.unionByName(one)
    return found


def leaked_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items they leak."""
    return benchmark_overlaps(documents(spark, input_dir), read_table(spark, input_dir, BENCHMARK))

"""Shared helpers: input tables, data folds, stored intermediates and 64-bit hashes of words and shingles."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.session import scratch_dir
from edulake.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
LABELS = "labels"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"

# White space between words: space and the control characters tab to carriage return.
SPACE_BYTES = [0x20, *range(0x09, 0x0E)]

_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[SPACE_BYTES] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWERS = np.cumprod(np.full(1 << 16, 0x5851F42D4C957F2D, np.uint64), dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """For each text one 64-bit hash per word, in text order; A-Z count as a-z."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    joined = np.frombuffer(b" ".join([*raw, b""]).lower(), np.uint8)
    space = _IS_SPACE[joined]
    # Every word ends before a space, as each text is followed by one.
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(joined) and not space[0]:
        edges = np.concatenate(([0], edges))
    starts, stops = edges[::2], edges[1::2]
    if not starts.size:
        return [np.zeros(0, np.uint64)] * len(texts)
    codes = _BYTE_CODES[joined]
    place = np.arange(len(joined)) - np.repeat(np.append(0, starts), np.diff(starts, prepend=0, append=len(joined)))
    codes *= _POWERS[place & 0xFFFF]
    sums = np.add.reduceat(codes, np.column_stack((starts, stops)).ravel())[::2]
    return np.split(_mix(sums), np.searchsorted(starts, ends[:-1]))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """One hash per run of ``width`` words, in order; fewer words give one hash of them all."""
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total = total + words[k:n - width + 1 + k] * _POWERS[2 * k + 1]
    return _mix(total)


def fold(id_column: Column, n: int) -> Column:
    """The row's data fold, 0 to n-1, from the CRC-32 of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % n, F.lit(-1))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This ends its lineage: a lost executor costs the readers nothing, and
    the planner sees the table's true size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, DOCUMENTS)


def rows_by_size(batches: Iterator, size: int = 1 << 16) -> Iterator[list[tuple]]:
    """The rows of Arrow batches in lists of about ``size`` characters; the text is the last column."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
            rows.append(row)
            held += len(row[-1] or "")
            if held >= size:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


# What worker processes keep from task to task, such as tokenizers and the words they know.
_KEPT: list = []


def kept_by_worker(maxsize: int) -> Callable:
    """``lru_cache`` for what a worker process keeps for later tasks of the same operator; `lean` tasks of others drop it."""
    def wrap(make: Callable) -> Callable:
        _KEPT.append(lru_cache(maxsize)(make))
        return _KEPT[-1]
    return wrap


def return_memory() -> None:
    """Give freed memory back to the system; the allocators of a worker process would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def _drop_kept() -> None:
    for cache in _KEPT:
        cache.cache_clear()
    gc.collect()
    return_memory()


def lean(work: Callable) -> Callable:
    """A function for ``mapInArrow`` that starts and ends with no more memory than a new worker process has.

    Spark gives the same worker processes to all operators in turn.
    """
    def run(batches: Iterator) -> Iterator:
        _drop_kept()
        yield from work(batches)
        _drop_kept()

    return run


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write one file from a task into a shared folder; a repeated task replaces its own file with the same content."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(content)
    files.move(part, f"{path}/{name}")


def file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of the files that tasks wrote into a folder; no rows if there are none."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "[!.]*").load(folder).select("path", "content")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new, existing folder for files that tasks write."""
    folder = scratch_dir(spark, name)
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    return folder

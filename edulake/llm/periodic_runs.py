"""Periodic runs: stretches of a text that repeat the same few words over and over.

A word that equals the one q words before it continues a match on the diagonal
of lag q.  A diagonal that has matched long enough when it ends is a run.

Visiting every earlier occurrence of a frequent word would take quadratic time.
A run of period q repeats each of its phrases of 2q or more words first after
exactly q words, so only a phrase's latest earlier occurrence can be on its
diagonal.  Phrase lengths grow by half, which covers every lag once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.llm.common import rows_by_size

_TO_SPACE = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))

MIN_WORDS = 6
MIN_REPEATS = 4

RUN = "array<struct<start: long, length: long, period: long>>"


def split_words(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(_TO_SPACE).split(" ") if w]


def _repeated(pairs: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """For each of n places the number of its phrase; -1 where a phrase occurs once, as it can't be in a run."""
    _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
    names = np.full(n, -1)
    again = count[number] > 1
    names[places[again]] = number[again]
    return names


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    A run has at least `MIN_WORDS` words and `MIN_REPEATS` periods, and no
    neighbouring word continues it.
    """
    n, found = len(words), [np.zeros((0, 3), np.int64)]
    # Numbers of the phrases of ``size`` words, a power of two, that start at each place.
    names, size, low = _repeated(words, np.arange(n), n), 1, 1

    def pairs(step: int) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero((names[:n - step] >= 0) & (names[step:] >= 0))
        return names[places] * n + names[places + step], places

    while low * MIN_REPEATS <= n:
        width, high = 3 * low, 3 * low // 2
        while 2 * size <= width:
            names, size = _repeated(*pairs(size), n), 2 * size
        phrases, places = pairs(width - size)
        if not places.size:
            break
        order = np.argsort(phrases, kind="stable")
        same = np.diff(phrases[order]) == 0
        lag = np.zeros(n, np.int64)
        lag[places[order[1:]][same]] = np.diff(places[order])[same]
        lag[(lag < low) | (lag > high)] = 0
        # A diagonal is active while the lag stays the same.
        edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        begin, end = edges[:-1], edges[1:]
        period = lag[begin]
        length = period + width + end - begin - 1
        long_enough = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
        found.append(np.column_stack((begin - period, length, period))[long_enough])
        low = high + 1
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batch_runs(texts: list[list[str]]) -> list[np.ndarray]:
    """Runs of several texts found at once; a word never equals one of another text."""
    numbers, flat = {}, []
    for k, words in enumerate(texts):
        flat += [numbers.setdefault((k, w), len(numbers)) for w in words]
    runs = find_runs(np.array(flat, np.int64))
    starts = np.cumsum([0, *map(len, texts)])
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [s, 0, 0] for a, b, s in zip(cuts, cuts[1:], starts)]


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words joined by a space, with each run cut to its first period."""
    if not len(runs):
        return " ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return " ".join(w for w, g in zip(words, np.cumsum(gone)) if not g)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per document: its runs by start and period, and its text with each run once.

    Words are stretches without white space and compare exactly.  A null or
    empty text has no runs and an empty collapsed text.  Repeated rows and null
    doc_ids are kept; other columns are ignored.  A text is handled whole.
    """
    def scan(batches: Iterator) -> Iterator:
        for rows in rows_by_size(batches, 1 << 20):
            words = [split_words(text) for _, text in rows]
            runs = _batch_runs(words)
            flat = np.concatenate(runs)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            yield pa.record_batch([
                pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields),
                pa.array([collapse(w, r) for w, r in zip(words, runs)], pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"doc_id long, runs {RUN}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repeats, and digests of all runs and the collapsed text."""
    # Exact comparison of length / period by cross-multiplying; the first of equal runs stays.
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda a, r: F.when(
        a.isNull() | (r["length"] * a["period"] > a["length"] * r["period"]), r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Near-duplicate vectors by collision counting over many one-dimensional projections.

Two unit vectors that almost agree lie close together on every line.  Each
vector looks through a window around itself on every sorted projection and
counts how often it meets another one there; pairs that meet often enough are
verified by their exact cosine.  The count that is enough follows from the
binomial distribution of the hits that a pair at the similarity limit has.

Equal vectors collapse first.  A few leading projections, which a pair must
always share, cut the space into cells; a cell is compared in blocks of
bounded size, and blocks return link counts and a spanning forest, never all
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.common import EMBEDDINGS, stored
from edulake.llm.components import connected_components, spanning_forest
from edulake.sources.tables import read_table

PROJECTIONS = 32
LEADING = 2
ROWS_PER_BLOCK = 1024
RECALL = 0.9999


def enough_hits(projections: int, hit: float, recall: float) -> int:
    """The largest count that a pair reaches with probability ``recall`` if each projection hits with ``hit``."""
    missed = 0.0
    for count in range(projections + 1):
        missed += math.comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if missed > 1 - recall:
            return count
    return projections


def directions(size: int) -> np.ndarray:
    """Fixed random directions: the leading ones first, then those that are counted."""
    return np.random.default_rng(17).standard_normal((size, LEADING + PROJECTIONS))


def linked_pairs(homes: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """For two sets of unit vectors, the matrix of pairs found and verified to be at least this similar."""
    distance = math.sqrt(2 - 2 * similarity)
    lines = directions(homes.shape[1])
    a, b = homes @ lines, others @ lines
    hits = np.zeros((len(homes), len(others)), np.uint8)
    window = 2.5 * distance
    for k in range(LEADING, lines.shape[1]):
        order = np.argsort(b[:, k], kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        line = b[order, k]
        first = np.searchsorted(line, a[:, k] - window).astype(np.int32)
        stop = np.searchsorted(line, a[:, k] + window, "right").astype(np.int32)
        hits += (rank >= first[:, None]) & (rank < stop[:, None])
    found = hits >= enough_hits(PROJECTIONS, math.erf(2.5 / math.sqrt(2)), RECALL)
    for k in range(LEADING):
        found &= np.abs(a[:, k, None] - b[None, :, k]) <= 4 * distance
    x, y = np.nonzero(found)
    for start in range(0, len(x), 1 << 16):
        p, q = x[start:start + (1 << 16)], y[start:start + (1 << 16)]
        found[p, q] = np.einsum("ij,ij->i", homes[p], others[q]) >= similarity
    return found


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Only vectors with equal labels are compared.  Rows whose label is null, or
    whose vector is null, empty, zero or holds a null or non-finite number,
    link with nothing; so do vectors of different lengths.  Repeated rows count
    as copies of each other.  ``component_id`` is the smallest vec_id reached
    over links and ``kept`` marks the row that stands for its component.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), values.alias("v"))
    usable = (F.col("label").isNotNull() & F.col("v").isNotNull()
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "v"))
    rows = stored(rows.withColumn("key", key), "vectors")
    same = stored(rows.where("key is not null").groupBy("key")
                  .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("label").alias("label"),
                       F.first("v").alias("v")), "distinct-vectors")
    distance = math.sqrt(2 - 2 * similarity)
    reach, width = 4 * distance, 8 * distance

    def cells(batches):
        for frame in batches:
            out = []
            for row in frame.itertuples(index=False):
                v = row.v / np.abs(row.v).max()
                v = v / np.sqrt(v @ v)
                line = v @ directions(len(v))[:, :LEADING]
                home = np.floor(line / width).astype(int)
                spans = [range(int(np.floor((x - reach) / width)), int(np.floor((x + reach) / width)) + 1) for x in line]
                for cell in np.stack(np.meshgrid(*spans), -1).reshape(-1, LEADING):
                    name = "/".join(map(str, (len(v), *cell)))
                    out.append((row.label, name, row.key, row.copies, v, bool((cell == home).all())))
            yield pd.DataFrame(out, columns=["label", "cell", "key", "copies", "v", "home"])

    label = vectors.schema["label"].dataType.simpleString()
    placed = stored(same.select("label", "key", "copies", "v").mapInPandas(
        cells, f"label {label}, cell string, key long, copies long, v array<double>, home boolean"), "cells")
    parts = stored(placed.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int").alias("parts")), "cell-parts")
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    dealt = placed.join(parts, ["label", "cell"]).withColumn("part", part)
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Each part of a cell's own vectors meets each part of all vectors in reach.
    blocks = (dealt.where("home").select("label", "cell", F.col("part").alias("i"), every.alias("j"), "key", "copies", "v",
                                         F.lit(True).alias("asks"))
              .unionByName(dealt.select("label", "cell", every.alias("i"), F.col("part").alias("j"), "key", "copies", "v",
                                        F.lit(False).alias("asks"))))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame([], columns=["a", "b", "n"], dtype="int64")
        keys, v = block["key"].to_numpy(), np.stack(block["v"].to_list())
        found = linked_pairs(v[asks], v[~asks], similarity)
        found &= keys[asks][:, None] != keys[~asks][None, :]
        links = found @ block["copies"].to_numpy()[~asks]
        counted = pd.DataFrame({"a": keys[asks], "b": keys[asks], "n": links})
        forest = pd.DataFrame(spanning_forest(found, keys[asks], keys[~asks]), columns=["a", "b"], dtype="int64")
        return pd.concat([counted[counted["n"] > 0], forest.assign(n=0)]).astype("int64")

    found = stored(blocks.groupBy("label", "cell", "i", "j").applyInPandas(compare, "a long, b long, n long"), "vector-links")
    roots = connected_components(found.where("a != b").select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n").alias("n"))
    classes = stored(same.join(links, same["key"] == links["a"], "left").join(roots, same["key"] == roots["node"], "left")
                     .select("key", "least", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                             F.coalesce("root", "key").alias("root")), "vector-classes")
    least = stored(classes.groupBy("root").agg(F.min("least").alias("component_id")), "vector-components")
    classes = stored(classes.join(least, "root").select("key", "n_links", "component_id"), "vector-results")
    done = rows.select("vec_id", "key").join(classes, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return done.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                       F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def vector_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings: vec_id, n_links, component_id, kept."""
    return near_duplicate_vectors(read_table(spark, input_dir, EMBEDDINGS))

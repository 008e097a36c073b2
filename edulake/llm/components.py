"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them; links run from the larger to the smaller node.

    With ``larger`` the neighbours above the node move, else those below it.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(back) if larger else links
    least = stored(around.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return stored(moved.where("a > b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node with a link: root is the smallest node it reaches.

    ``links`` has two comparable columns.  Alternating star contraction needs
    a number of rounds that grows with the logarithm of the graph's size, and
    no step gathers a node's neighbours in one place.  An empty table gives an
    empty table; links from a node to itself, repeats and nulls are ignored.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        links = _star(_star(links, True), False)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def spanning_forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same nodes as a whole matrix of links does; rows and columns name its nodes."""
    todo, left, found = linked.any(1), np.ones(len(columns), bool), []
    while todo.any():
        root = int(np.argmax(todo))
        front = np.array([root])
        todo[root] = False
        while front.size:
            near = np.flatnonzero(linked[front].any(0) & left)
            left[near] = False
            found += [(rows[root], columns[k]) for k in near if columns[k] != rows[root]]
            front = np.flatnonzero(linked[:, near].any(1) & todo)
            todo[front] = False
            found += [(rows[root], rows[k]) for k in front]
    return found

"""Hash-tree manifest of a dataset: one root proves every row, and a short proof ties a row to the root.

Each row is a leaf.  The leaves of a source, in doc_id order, are hashed in runs
of `FAN_OUT`, the results again, and so on until one is left; the sources'
results form the last tree in the same way.  Digests are SHA-256 as lower-case
hex text.

Nothing holds a whole source: rows are sorted into ranges, numbered within their
range, and each level's window holds one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edulake.llm.common import stored

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**fields: Column) -> Column:
    """A row's digest: each field as its length in bytes, a colon and its value; a null is '-'."""
    values = [fields.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their place in their ``tree`` (pos, from 0) and the tree's size (n).

    The rows are stored in sorted ranges.  A place is the row's number within
    its range plus the sizes of the tree's earlier ranges.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "leaf-ranges")
    by_tree = Window.partitionBy("tree")
    earlier = F.sum("size").over(by_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = stored(ranges.groupBy("tree", "range").agg(F.count("*").alias("size")).select(
        "tree", "range", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("size").over(by_tree).alias("n")), "range-sizes")
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("number", number).join(sizes, ["tree", "range"]).withColumn(
        "pos", F.col("before") + F.col("number")).drop("range", "number", "before")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests before (``left``) and after (``right``) them in their run, and the run's number ``up``."""
    nodes = nodes.withColumn("up", F.floor(F.col("pos") / FAN_OUT))
    slot = F.col("pos") % FAN_OUT
    run = F.least(F.lit(FAN_OUT), F.col("n") - F.col("up") * FAN_OUT)
    in_run = Window.partitionBy("tree", "up").orderBy("pos")
    left = [F.when(slot >= k, F.lag("node", k).over(in_run)).otherwise("") for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("node", k).over(in_run)).otherwise("") for k in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes (tree, pos, n, node) and those of each level above them, until every tree has one."""
    levels, size = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while size > 1:
        runs = _with_siblings(levels[-1].where("n > 1").select("tree", "pos", "n", "node"))
        # The first node of each run hashes the run into its parent.
        levels.append(stored(runs.where(F.col("pos") % FAN_OUT == 0).select(
            "tree", F.col("up").alias("pos"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
            digest(F.col("node"), F.col("right")).alias("node")), "tree-level"))
        size = -(-size // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, node): the digest that is left of each tree."""
    return reduce(DataFrame.unionByName, [level.where("n = 1").select("tree", "node") for level in levels])


def _with_paths(levels: list[DataFrame], beyond: DataFrame) -> DataFrame:
    """The lowest nodes with their ``path``: the siblings of a node and of all that it is hashed into, bottom up.

    ``beyond`` has one row per tree with the path that continues from its last
    digest; its other columns are handed down too.
    """
    given = [c for c in beyond.columns if c != "tree"]
    found = None
    for level in reversed(levels):
        done = level.where("n = 1").join(beyond, "tree")
        if found is not None:
            above = stored(found.select("tree", F.col("pos").alias("up"), *given), "tree-paths")
            own = F.array(F.struct("left", "right"))
            inner = _with_siblings(level.where("n > 1")).join(above, ["tree", "up"])
            done = done.unionByName(inner.withColumn("path", F.concat(own, "path")).drop("left", "right", "up"))
        found = done
    return found


def _folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) per document.

    ``received`` names a column that holds each text as it stands elsewhere, for
    example after a transfer.  Its leaf is folded with the recorded siblings;
    ``verified`` says whether that gives the root.  Without it the recorded
    text itself is folded.

    Every row is a leaf, repeated ones too.  Null sources form one tree, which
    comes first; null doc_ids come first in theirs; rows with equal doc_ids are
    ordered by digest.  An empty table gives no rows; other columns are ignored.
    """
    # A null source sorts before all others and joins like them.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    arrived = leaf_digest(text=F.col(received)) if received else leaf_digest()
    leaves = docs.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("node"),
                         arrived.alias("arrived"))
    levels = _levels(stored(_numbered(leaves, ["doc_id", "node"]), "leaves"))

    sources = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    source_levels = _levels(stored(_numbered(sources, ["source"]), "sources"))
    last = _tops(source_levels).first()
    root = F.lit(last.node if last else None).cast("string")
    end = docs.sparkSession.createDataFrame([("", [])], "tree string, path array<struct<left: string, right: string>>")
    subroots = stored(_with_paths(source_levels, end).select(F.col("source").alias("tree"), F.col("node").alias("subroot"),
                                                             "path"), "subroots")
    siblings = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    return (_with_paths(levels, subroots)
            .select("doc_id", F.col("node").alias("leaf"), "subroot", root.alias("root"),
                    F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    _folded(F.col("arrived"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

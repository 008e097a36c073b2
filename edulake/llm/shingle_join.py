"""N-gram Jaccard join: find documents that share most of their word shingles.

The join is exact.  It follows the grouped prefix join:

1. Copies (equal shingle sets) collapse into one *text*, named by a 64-bit
   signature of its set.
2. Shingles are counted over all texts.  A text orders its shingles from rare
   to common; two similar texts must then share a shingle within a short
   prefix of both.  Shingles that occur once can match nothing, so most texts
   leave here.
3. Texts with the same prefix and size form one group.  Groups that share a
   prefix shingle meet at the smallest of them, so that near copies, which share
   many shingles, meet in few places.  Groups without another of like size go.
4. The groups of a meeting are expanded and their members verified in blocks
   of bounded size.  A block returns a spanning forest of its links, never all
   pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.common import documents, lean, rows_by_size, shingle_hashes, stored, word_hashes
from edulake.llm.components import connected_components, spanning_forest

# Shingles that one task receives, that one block deals out, and members that one block compares.
SHINGLES_PER_RANGE = 2_000_000
SHINGLES_PER_BLOCK = 1_000_000
# A range is sorted in slices by the leading bits of its shingles, so that a task holds few copies of it.
SLICE_BITS = 2
SLICES = 1 << SLICE_BITS
MEMBERS_PER_BLOCK = 1024


def _signature(shingles: np.ndarray) -> int:
    """A 64-bit name for a sorted shingle set."""
    raw = shingles.tobytes()
    total = int(np.bitwise_xor.reduce(shingles)) & 0xFFFFFFFF if len(shingles) else 0
    return int(np.int64(np.uint64(zlib.crc32(raw) << 32 | total)))


def _shingle_sets(batches: Iterator, width: int) -> Iterator[tuple]:
    for rows in rows_by_size(batches):
        for row, words in zip(rows, word_hashes([r[-1] for r in rows])):
            yield row[0], np.unique(shingle_hashes(words, width))


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, text_key): the size and the name of every document's shingle set."""
    names = ["doc_id", "n_shingles", "text_key"]

    def name(batches):
        for batch in batches:
            found = [(doc_id, len(shingles), _signature(shingles)) for doc_id, shingles in _shingle_sets([batch], width)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], names)

    return _texts(docs).mapInArrow(lean(name), "doc_id long, n_shingles long, text_key long")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _by_range(held: list[tuple[int, np.ndarray]], ranges: int) -> pd.DataFrame:
    """Shingles of some texts, dealt out by value: one row per range, with the texts they come from."""
    keys = np.array([k for k, _ in held], np.int64)
    sizes = np.array([len(s) for _, s in held], np.int32)
    shingles = np.concatenate([s for _, s in held])
    text = np.repeat(np.arange(len(held), dtype=np.int32), sizes)
    where = (shingles % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(where, kind="stable")
    stops = np.searchsorted(where[order], np.arange(ranges + 1))
    rows = []
    for r in range(ranges):
        part = order[stops[r]:stops[r + 1]]
        if part.size:
            own, counts = np.unique(text[part], return_counts=True)
            rows.append((r, keys[own].tobytes(), sizes[own].tobytes(), counts.astype(np.int32).tobytes(),
                         shingles[part].tobytes()))
    return pd.DataFrame(rows, columns=["range", "keys", "sizes", "counts", "shingles"])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _held_by_several(parts: list[np.ndarray], kept: np.ndarray, text: np.ndarray, number: int) -> tuple:
    """(shingles, texts, holders) of one slice of a range's shingles, without those that a single text holds."""
    chosen = np.concatenate([part >> np.uint64(64 - SLICE_BITS) == number for part in parts]) & kept
    ends = np.cumsum([len(part) for part in parts])
    shingles = np.concatenate([part[chosen[end - len(part):end]] for part, end in zip(parts, ends)])
    order = np.argsort(shingles)
    shingles, text = shingles[order], text[chosen][order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
    lengths = np.diff(starts, append=len(shingles)).astype(np.int32)
    holders = np.repeat(lengths, lengths)
    several = holders > 1
    return shingles[several], text[several], holders[several]


def shared_shingles(docs: DataFrame, total: int, threshold: float, width: int = 5) -> DataFrame:
    """Texts that may have a similar partner: (text_key, n, prefix, shingles), rare shingles first.

    Only shingles that several texts hold are returned, because no other can
    be part of an overlap.  ``total`` sizes the ranges that tasks work on.
    """
    ranges = max(1, -(-total // SHINGLES_PER_RANGE))

    def deal(batches):
        held, size, seen = [], 0, set()
        for _, shingles in _shingle_sets(batches, width):
            key = _signature(shingles)
            if len(shingles) and key not in seen:
                seen.add(key)
                held.append((key, shingles))
                size += len(shingles)
            if size >= SHINGLES_PER_BLOCK:
                yield pa.RecordBatch.from_pandas(_by_range(held, ranges), preserve_index=False)
                held, size, seen = [], 0, set()
        if held:
            yield pa.RecordBatch.from_pandas(_by_range(held, ranges), preserve_index=False)

    def repeated(blocks: pa.Table) -> pa.Table:
        keys, sizes, counts = (np.concatenate([np.frombuffer(v.as_buffer(), t) for v in blocks[c]]) for c, t in
                               (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        _, first = np.unique(keys, return_index=True)
        once = np.zeros(len(keys), bool)
        once[first] = True  # copies from different blocks count as one text
        kept, text = np.repeat(once, counts), np.repeat(np.arange(len(keys), dtype=np.int32), counts)
        parts = [np.frombuffer(v.as_buffer(), np.uint64) for v in blocks["shingles"]]
        found = [_held_by_several(parts, kept, text, k) for k in range(SLICES)]
        shingles, text, holders = (np.concatenate(column) for column in zip(*found))
        del found, kept
        where = (keys[text] % ranges).astype(np.int32)
        order = np.argsort(where, kind="stable")
        stops = np.searchsorted(where, np.arange(ranges + 1), sorter=order)
        out = [(r, keys[text[p]].tobytes(), sizes[text[p]].tobytes(), holders[p].tobytes(), shingles[p].tobytes())
               for r, p in enumerate(np.split(order, stops[1:-1])) if p.size]
        columns = list(zip(*out)) or [()] * 5
        return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        ["range", "keys", "sizes", "counts", "shingles"])

    def prefixes(blocks: pd.DataFrame) -> pd.DataFrame:
        keys, sizes, holders = (_joined(blocks[c], t) for c, t in
                                (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        shingles = _joined(blocks["shingles"], np.uint64)
        order = np.lexsort((shingles, holders, keys))
        keys, sizes, shingles = keys[order], sizes[order].astype(np.int64), shingles[order].view(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        shared = np.diff(starts, append=len(keys))
        n = sizes[starts]
        # Of n shingles, a partner shares at least threshold * n; the rest and one more must hold a match.
        prefix = n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1 - (n - shared)
        out = [(keys[s], size, p, shingles[s:s + c]) for s, c, size, p in zip(starts, shared, n, prefix) if p > 0]
        return pd.DataFrame(out, columns=["text_key", "n", "prefix", "shingles"])

    block = "range long, keys binary, sizes binary, counts binary, shingles binary"
    dealt = _texts(docs).mapInArrow(lean(deal), block)
    return (dealt.groupBy("range").applyInArrow(repeated, block)
            .groupBy("range").applyInPandas(prefixes, "text_key long, n long, prefix int, shingles array<long>"))


def _links(keys: np.ndarray, n: np.ndarray, shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some texts, found by counting common shingles."""
    keys, first = np.unique(keys, return_index=True)
    n, shingles = n[first], [shingles[k] for k in first]
    flat = np.concatenate(shingles)
    text = np.repeat(np.arange(len(keys)), [len(s) for s in shingles])
    _, column = np.unique(flat, return_inverse=True)
    common = np.zeros((len(keys), len(keys)), np.float32)
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    for start in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(keys), min(4096, int(column[-1]) + 1 - start)), np.float32)
        holds[text[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    similar = (100 + percent) * common >= percent * (n[:, None] + n[None, :])
    np.fill_diagonal(similar, False)
    return spanning_forest(similar, keys, keys)


def similar_texts(texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between text keys that connect the same texts as all links of at least ``percent`` do."""
    texts = stored(texts.withColumn("prefix", F.slice("shingles", 1, F.col("prefix")))
                   .withColumn("group_key", F.xxhash64("n", "prefix")), "shared-shingles")
    groups = texts.groupBy("group_key", "n").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    # Sizes that differ by more than one class are too far apart for any link.
    size_class = F.floor(F.log(F.col("n")) / math.log(100 / percent)).cast("int")
    postings = stored(groups.select("group_key", "members", size_class.alias("size_class"),
                                    F.explode("prefix").alias("shingle")), "postings")
    # All groups behind a shingle meet at the smallest of them; a group meets many others at the same place.
    places = stored(postings.groupBy("shingle").agg(F.min("group_key").alias("place"), F.sum("members").alias("size"))
                    .where("size > 1").select("shingle", "place"), "meeting-places")
    met = stored(postings.join(places, "shingle").select("place", "group_key", "size_class", "members").distinct(),
                 "met-groups")
    classes = met.groupBy("place", "size_class").agg(F.sum("members").alias("members"))
    meetings = stored(classes.groupBy("place").agg(
        F.sum("members").alias("size"), F.map_from_entries(F.collect_list(F.struct("size_class", "members"))).alias("classes"))
        .withColumn("parts", F.ceil(F.col("size") / MEMBERS_PER_BLOCK).cast("int")), "meetings")
    rows = meetings.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0
    near = [F.coalesce(F.try_element_at("classes", F.col("size_class") + k), F.lit(0)) for k in (-1, 0, 1)]
    met = stored(met.join(meetings, "place").where(near[0] + near[1] + near[2] > 1)
                 .select("group_key", "place", "parts"), "near-groups")
    members = met.join(texts.select("group_key", "text_key", "n", "shingles"), "group_key")
    # A large meeting is cut into parts; each pair of parts is one block.
    part = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    blocks = (members.withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("place", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                      "text_key", "n", "shingles"))

    def verify(blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        columns = [blocks[c].to_numpy() for c in ("text_key", "n", "shingles")]
        for rows in blocks.groupby(["place", "i", "j"]).indices.values():
            if len(rows) > 1:
                found += _links(*(c[rows] for c in columns), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    # Many small blocks share a call, about as many rows as a few large blocks have.
    calls = max(1, rows // (4 * MEMBERS_PER_BLOCK))
    return (blocks.withColumn("call", F.pmod(F.xxhash64("place", "i", "j"), F.lit(calls)))
            .groupBy("call").applyInPandas(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest doc_id that a document reaches over links.

    A text of fewer words counts as one shingle.  A null or blank text has no
    shingle and links with nothing.  Repeated rows stay, each with the same
    result; an empty table gives an empty table.  Rows with a null doc_id take
    part and get the component of their partners.  Other columns are ignored.
    """
    named = stored(signatures(docs, width), "signatures")
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    links = similar_texts(shared_shingles(docs, total, percent / 100, width), percent)
    roots = connected_components(links)
    joined = stored(named.join(roots, named["text_key"] == roots["node"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("root", "text_key").alias("component")), "rooted")
    least = stored(joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least")),
                   "components")
    full = joined.where("n_shingles > 0").join(least, "component").select(
        "doc_id", "n_shingles", F.col("least").alias("component_id"))
    return full.unionByName(joined.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, n_shingles, component_id."""
    return near_duplicates(documents(spark, input_dir))

"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm import decontaminate, language, packing, quality, shingle_join
from edulake.llm.common import BENCHMARK, LABELS, documents, stored
from edulake.sources.tables import read_table

# A language must be at least this certain, and a text's quality this good, for a document to stay.
LANGUAGE_SCORE = 0.3
QUALITY_SCORE = 0.3
# Benchmark items of fewer words are everyday phrases, which clean documents hold too.
LEAKED_WORDS = 5


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that no column of its own can clash with a new one."""
    return docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))


def identify_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter go."""
    # The rows pass through Python, so a text that is a string already is not sent a second time within its row.
    beside = [c for c, kind in docs.dtypes if (c, kind) == ("text", "string")]
    rest = [F.col(c) for c in docs.columns if c not in beside]
    rows = docs.select(F.struct(*rest or [F.lit(0)]).alias("row"), F.col("text").cast("string").alias("text"))
    found = language.predict_languages(rows, language.fit_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("lang_score") >= LANGUAGE_SCORE)).select(
        *[F.col(c) if c in beside else F.col("row")[c].alias(c) for c in docs.columns])


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents that the quality rules accept."""
    score = quality.learn_quality(docs, read_table(spark, input_dir, LABELS))
    return quality.with_statistics(_rows(docs)).where(score >= QUALITY_SCORE).select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its id, its text and a key that only rows with the same id and text share."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, or any if none has one.

    Different texts that share a doc_id are told apart.  Texts without a word are in no group and stay.
    """
    keyed = _keyed(docs)
    found = shingle_join.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).where("n_shingles > 0")
    found = stored(found.groupBy(F.col("doc_id").alias("key"), "component_id").agg(F.count("*").alias("copies")), "grouped")
    groups = found.groupBy("component_id").agg(F.sum("copies").alias("size")).where("size > 1").select("component_id")
    members = stored(found.join(groups, "component_id"), "group-members")
    ids = keyed.select("key", "id").join(members, "key").groupBy("key", "component_id", "copies").agg(F.min("id").alias("id"))
    first = F.min_by(F.struct("key", "copies"), F.struct(F.col("id").isNull(), "id", "key")).alias("first")
    kept = stored(ids.groupBy("component_id").agg(first).select("first.*"), "kept-documents")
    # Only a kept row that is there several times has to be gathered; all others are filtered where they are.
    gone = stored(members.select("key").join(kept.where("copies = 1"), "key", "left_anti"), "dropped-documents")
    once = keyed.join(kept.where("copies > 1"), "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return keyed.join(gone, "key", "left_anti").select("row.*").unionByName(once.select("row.*"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark, of five words at least."""
    keyed = _keyed(docs)
    leaks = decontaminate.benchmark_overlaps(keyed.select(F.col("key").alias("doc_id"), "text"),
                                             read_table(spark, input_dir, BENCHMARK))
    leaks = stored(leaks.where(F.col("n_equal") >= LEAKED_WORDS).select(F.col("doc_id").alias("key")).distinct(), "leaked-documents")
    return keyed.join(leaks, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality filter", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, input_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs

"""Input tables: the raw logs, typed member tables and the topic dump.

Each input is one Parquet table named after its content in an input folder.
Reads declare only what they select, so Parquet scans prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUIZ_LINES = "quiz_lines"
ANSWER_LINES = "answer_lines"
COURSE_LINES = "course_lines"
CART_LINES = "cart_lines"
PAYMENT_LINES = "payment_lines"
MEMBERS = "members"
MEMBER_REGTYPES = "member_regtypes"
MEMBER_PAYMENTS = "member_payments"
VIP_LEVELS = "vip_levels"
MEMBER_ADS = "member_ads"
MEMBER_WEBSITES = "member_websites"
TOPIC_RECORDS = "topic_records"


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def quiz_lines(spark: SparkSession, input_dir: str, *logs: str) -> DataFrame:
    """(log_name, value): the question-bank lines of the given logs; the filter reaches the scan."""
    return read_table(spark, input_dir, QUIZ_LINES).where(F.col("log_name").isin(*logs)).select("log_name", "value")


def text_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Raw log files, one row per line in a ``value`` column (for logs kept as text files)."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def log_lines(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return read_table(spark, input_dir, name).select("value")


def topic_messages(spark: SparkSession, input_dir: str, topic: str) -> DataFrame:
    """Messages of one topic from the topic dump."""
    return (read_table(spark, input_dir, TOPIC_RECORDS)
            .where(F.col("topic") == topic)
            .select("topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
                    "value"))

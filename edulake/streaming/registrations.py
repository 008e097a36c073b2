"""Registration counts per channel from the registration topic, with Structured Streaming.

* Sliding counts: windows of 60 s every 6 s on the message arrival time,
  one count per window and channel.  No watermark is set, so no message is
  ever dropped as late; the state grows with the number of windows seen.
  Pass ``watermark`` to bound it when late data may be dropped.
* Running counts: all-time count per channel.
* Event-time counts: the same windows on the registration time in the
  message, with a watermark; messages later than the watermark are dropped.

Update-mode results are upserted by key into keyed state tables, so the
stored rows are the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import session as sess
from edulake.functions import columns as C
from edulake.sources import tables as T
from edulake.sources import topics as TP
from edulake.sources.upsert import KeyedTable
from edulake.sources.warehouse import Warehouse
from edulake.streaming.drain import drain

WINDOW = "60 seconds"
SLIDE = "6 seconds"
SEGMENT = 10_000
EVENT_WATERMARK = "10 minutes"


def _stage(spark: SparkSession, input_dir: str, name: str) -> tuple[str, Warehouse]:
    run = sess.scratch_dir(spark, name)
    TP.stage_topic(T.topic_messages(spark, input_dir, TP.REGISTER_TOPIC), f"{run}/topic", SEGMENT)
    return run, Warehouse(spark, f"{run}/warehouse")


def _drain(agg: DataFrame, table: KeyedTable, checkpoint: str, rows) -> None:
    drain(agg, lambda batch, epoch_id: table.upsert(rows(batch), epoch_id), checkpoint)


def sliding_counts(registrations: DataFrame, time_col: str = "timestamp", watermark: str | None = None,
                   window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Registrations per sliding window and channel."""
    if watermark:
        registrations = registrations.withWatermark(time_col, watermark)
    return (registrations.groupBy(F.window(time_col, window, slide).alias("w"), "channel")
                         .agg(F.count(F.lit(1)).alias("num")))


def run_sliding_stream(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                       watermark: str | None = None, kafka_servers: str | None = None,
                       max_files: int = TP.files_per_batch(SEGMENT)) -> None:
    msgs = TP.read_topic_stream(spark, source, TP.REGISTER_TOPIC, kafka_servers, max_files)
    agg = sliding_counts(TP.parse_registrations(msgs, keep=("timestamp",)), watermark=watermark)
    _drain(agg, table, checkpoint, lambda b: b.select(F.col("w.start").alias("window_start"),
                                                        F.col("w.end").alias("window_end"), "channel", "num"))


def stream_sliding_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registrations per channel over the last 60 s, every 6 s, by arrival time."""
    run, wh = _stage(spark, input_dir, "stream_sliding_count")
    table = KeyedTable(wh, "state/register_sliding", ["window_start", "channel"],
                       ["window_start", "window_end", "channel", "num"])
    run_sliding_stream(spark, f"{run}/topic", table, f"{run}/checkpoint")
    return table.read()


def run_running_stream(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                       kafka_servers: str | None = None, max_files: int = TP.files_per_batch(SEGMENT)) -> None:
    msgs = TP.read_topic_stream(spark, source, TP.REGISTER_TOPIC, kafka_servers, max_files)
    agg = TP.parse_registrations(msgs).groupBy("channel").agg(F.count(F.lit(1)).alias("num"))
    _drain(agg, table, checkpoint, lambda b: b)


def stream_running_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """All-time registrations per channel."""
    run, wh = _stage(spark, input_dir, "stream_running_count")
    table = KeyedTable(wh, "state/register_running", ["channel"], ["channel", "num"])
    run_running_stream(spark, f"{run}/topic", table, f"{run}/checkpoint")
    return table.read()


def stream_registrations_event_time(spark: SparkSession, input_dir: str, watermark: str = EVENT_WATERMARK,
                                    slice_records: int = SEGMENT) -> DataFrame:
    """Registrations per channel in event-time windows, dropping messages later than the watermark.

    Each micro-batch reads one slice of arrival time over all partitions.
    Windows are upserted as they grow, so those still open at the end of the
    topic are returned too.
    """
    run = sess.scratch_dir(spark, "stream_registrations_event_time")
    TP.stage_slices(T.topic_messages(spark, input_dir, TP.REGISTER_TOPIC), f"{run}/topic", slice_records)
    table = KeyedTable(Warehouse(spark, f"{run}/warehouse"), "state/register_event_time", ["window_start", "channel"],
                       ["window_start", "window_end", "channel", "num"])
    msgs = TP.read_topic_stream(spark, f"{run}/topic", TP.REGISTER_TOPIC, max_files=1)
    regs = TP.parse_registrations(msgs).withColumn("event_time", C.utc_timestamp("createtime"))
    agg = sliding_counts(regs.where(F.col("event_time").isNotNull()), "event_time", watermark)
    _drain(agg, table, f"{run}/checkpoint", lambda b: b.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel", "num"))
    return table.read()

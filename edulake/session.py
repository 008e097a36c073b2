"""Session settings and the shared folder that jobs write to.

Jobs never pick a machine-local folder on a cluster: tables, stream
positions and lineage checkpoints go under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting (a laptop, a test run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FALLBACK_CONF = "edulake.shared.dir"

# Settings a job relies on at scale; applied by `configure` unless the
# session already has a value for them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Bucketed cart and payment tables are bucketed on orderid alone but
    # joined on (orderid, dt, dn); allow the bucket key to be a subset.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


# Streaming state (all-time totals per learner and point never expire) is
# kept in RocksDB, off the JVM heap; it is fixed when a query first starts.
# A micro-batch stores what it changed, not the whole state.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE_STORE_CONF = {
    **STREAM_CONF,
    # Lineage checkpoints (history merges, upserts, model iterations) are
    # removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# State partitions of a stream at least, where the session allows as many: executors may still join a small cluster.
MIN_STATE_PARTITIONS = 8


def builder(app_name: str = "edulake", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **STATE_STORE_CONF}.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session does not set yet."""
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for streams that start in this block; the session has its own again afterwards.

    Every micro-batch runs a task for each state partition, however few
    messages it has.  One partition per core keeps all cores busy; more would
    only add tasks to every batch.
    """
    shuffle = "spark.sql.shuffle.partitions"
    partitions = min(int(spark.conf.get(shuffle)), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    with settings(spark, {k: v for k, v in STREAM_CONF.items() if spark.conf.get(k, None) is None}
                  | {shuffle: str(partitions)}):
        yield


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for this block only."""
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables, read from the session.

    A local session without ``spark.checkpoint.dir`` gets a fresh folder of
    its own, remembered in ``edulake.shared.dir``; a cluster session without
    it is an error, because a folder on one machine is not visible to the
    others.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(FALLBACK_CONF, None)
    if not d:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="edulake-")
        spark.conf.set(FALLBACK_CONF, d)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder for one run of a job.

    The path is unique; Spark creates it on first write, on whatever file
    system the shared folder lives on.
    """
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"

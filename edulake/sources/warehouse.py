"""Where tables live, and the ways they are written.

A `Warehouse` is a folder of Parquet tables (plus a catalog database for
the bucketed ones).  Every write returns the rows read back from storage,
which both proves the write and cuts the lineage of what follows.

Write modes:

* ``partitions`` (default) replaces only the (dt, dn) partitions present in
  the new rows (dynamic partition overwrite), so a rerun of a day leaves the
  other days alone and never duplicates rows;
* ``replace`` writes a whole new table;
* ``append`` adds rows.

Partition values: Spark stores an empty text in a partition column as null.
Such values are written with a leading mark and read back as they were, so no
row changes its day or site.

File layout: rows are rebalanced on the partition columns before writing, so
adaptive execution splits a hot partition into several similar-sized files
and packs small ones together, instead of every task writing a small file
into every partition.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake import session as sess

PARTITION_COLS = ("dt", "dn")


class Warehouse:
    """A folder of tables under the shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "edulake_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self._schemas: dict[str, T.StructType] = {}
        self._partition_cols: dict[str, tuple[str, ...]] = {}
        self._written: dict[str, list] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str) -> "Warehouse":
        """The warehouse that holds what the jobs derive from one input folder."""
        base = os.path.basename(os.path.normpath(input_dir)) or "input"
        place = input_dir.rstrip("/") if "://" in input_dir else os.path.abspath(input_dir)
        tag = hashlib.sha1(place.encode()).hexdigest()[:8]
        return cls(spark, f"{sess.shared_dir(spark)}/warehouse/{base}-{tag}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- writing ---------------------------------------------------------

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = PARTITION_COLS,
              mode: str = "partitions", compression: str | None = None,
              files_per_partition: int | None = None, rebalance: bool = True, slots: int = 1) -> DataFrame:
        """Write rows to a Parquet table and return them as stored.

        What one task sends to one partition can't be split between writers, unless it is dealt to several ``slots``.

        Where partitions (dt, dn) are replaced, only those of this write are returned, not the whole table.
        """
        out = encode_partitions(df, partition_by)
        if files_per_partition is not None:
            out = bounded_files(out, partition_by, files_per_partition)
        elif rebalance and partition_by:
            out = (out.withColumn("__slot", _slot(out, slots)).hint("rebalance", *partition_by, "__slot").drop("__slot")
                   if slots > 1 else out.hint("rebalance", *partition_by))
        # Observed behind the shuffle, in the tasks that write: a repeated map stage counts nothing twice.
        seen = Observation(f"written_{uuid.uuid4().hex}")
        by_day = partition_by == PARTITION_COLS
        out = out.observe(seen, F.count(F.lit(1)).alias("rows"), *([_partition_set()] if by_day else []))
        w = out.write.option("maxRecordsPerFile", 0)
        if compression:
            w = w.option("compression", compression)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if mode == "partitions":
            w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        elif mode == "replace":
            w = w.mode("overwrite").option("partitionOverwriteMode", "static")
        elif mode == "append":
            w = w.mode("append")
        else:
            raise ValueError(f"unknown write mode {mode!r}")
        w.parquet(self.path(table))
        self._schemas[table] = df.schema
        self._partition_cols[table] = partition_by
        self._rows[table] = seen.get["rows"]
        if mode == "partitions" and by_day:
            self._written[table] = decoded_partitions(seen.get["parts"])
            return self.written(table)
        return self.read(table, df.schema)

    def written(self, table: str) -> DataFrame:
        """The partitions that this warehouse object last wrote to a table; the whole table if it wrote none."""
        df = self.read(table)
        return df.where(in_partitions(self._written[table])) if table in self._written else df

    def write_counted(self, df: DataFrame, table: str, **kwargs) -> tuple[DataFrame, int]:
        """`write`, also returning the number of rows written, which costs no second pass."""
        stored = self.write(df, table, **kwargs)
        return stored, self._rows[table]

    def read(self, table: str, schema: T.StructType | None = None, day: str | None = None) -> DataFrame:
        """A stored table, or one day of it; partition values are read with the declared types.

        A missing table has no rows.
        """
        def wanted(df: DataFrame) -> DataFrame:
            return df if day is None else df.where(F.col("dt") == stored_partition(day))
        schema = schema or self._schemas.get(table)
        partition_by = self._partition_cols.get(table, ())
        if schema is None:
            return decode_partitions(wanted(self.spark.read.parquet(self.path(table))), partition_by)
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        # Partition columns come back last; restore the declared order.
        return decode_partitions(wanted(df.select(*schema.fieldNames())), partition_by)

    def read_day(self, table: str, day: str, schema: T.StructType | None = None) -> DataFrame:
        """One day of a table partitioned by ``dt``; the day prunes partitions."""
        return self.read(table, schema, day)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    # -- bucketed tables -------------------------------------------------

    def _ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def bucketed_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write_bucketed(self, df: DataFrame, table: str, bucket_col: str, buckets: int = 10,
                       partition_by: tuple[str, ...] = PARTITION_COLS) -> DataFrame:
        """Write into a table partitioned by ``partition_by`` and bucketed and sorted on ``bucket_col``.

        Only the partitions present in ``df`` are replaced.  The bucket layout
        lets two tables bucketed the same way be joined on ``bucket_col``
        without moving either side.
        """
        self._ensure_database()
        name = self.bucketed_name(table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"PARTITIONED BY ({parts}) CLUSTERED BY (`{bucket_col}`) SORTED BY (`{bucket_col}`) "
            f"INTO {buckets} BUCKETS LOCATION '{self.path(table)}'"
        )
        if self.exists(table):
            # Files written by an earlier session: register their partitions.
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        conf = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(conf, None)
        self.spark.conf.set(conf, "dynamic")
        try:
            # Rows of one (partition, bucket) meet in one task, so each is one
            # file rather than one per task; the bucket id is Spark's own
            # (Murmur3 hash of the key modulo the bucket count), and adaptive
            # execution still splits a hot (partition, bucket) into several.
            bucket = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
            seen = Observation(f"written_{uuid.uuid4().hex}")
            spread = (encode_partitions(df, partition_by).withColumn("__bucket", bucket)
                        .hint("rebalance", *partition_by, "__bucket").drop("__bucket"))
            ordered = spread.select(*[F.col(c) for c in self.spark.table(name).columns])
            ordered = ordered.observe(seen, F.count(F.lit(1)).alias("rows"), _partition_set())
            ordered.write.insertInto(name, overwrite=True)
        finally:
            if before is None:
                self.spark.conf.unset(conf)
            else:
                self.spark.conf.set(conf, before)
        self.spark.sql(f"REFRESH TABLE {name}")
        self._rows[table] = seen.get["rows"]
        return self.bucketed(table).where(in_partitions(decoded_partitions(seen.get["parts"])))

    def write_bucketed_counted(self, df: DataFrame, table: str, bucket_col: str,
                               buckets: int = 10) -> tuple[DataFrame, int]:
        """`write_bucketed`, also returning the number of rows written."""
        stored = self.write_bucketed(df, table, bucket_col, buckets)
        return stored, self._rows[table]

    def bucketed(self, table: str) -> DataFrame:
        return decode_partitions(self.spark.table(self.bucketed_name(table)), PARTITION_COLS)


# What stands before a partition value that Spark could not store: an empty text, its own word for null, or the mark.
_MARK = "~"
_SPARK_NULL = "__HIVE_DEFAULT_PARTITION__"


def stored_partition(value: str) -> str:
    """A text partition value as `encode_partitions` stores it."""
    return _MARK + value if value in ("", _SPARK_NULL) or value.startswith(_MARK) else value


def _text_columns(df: DataFrame, cols: tuple[str, ...]) -> list[str]:
    # The day and site are stored alike in every table, partitioned or not, so readers need not know which it is.
    return [f.name for f in df.schema.fields if f.name in {*PARTITION_COLS, *cols} and isinstance(f.dataType, T.StringType)]


def encode_partitions(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows whose text partition values all survive storage; `decode_partitions` turns them back."""
    def stored(c: str) -> Column:
        marked = F.col(c).isin("", _SPARK_NULL) | F.col(c).startswith(_MARK)
        return F.when(marked, F.concat(F.lit(_MARK), F.col(c))).otherwise(F.col(c))
    found = _text_columns(df, cols)
    return df.withColumns({c: stored(c) for c in found}) if found else df


def decode_partitions(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Stored rows with their original partition values.  Filters on them still prune partitions."""
    found = _text_columns(df, cols)
    return df.withColumns({c: F.when(F.col(c).startswith(_MARK), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c))
                           for c in found}) if found else df


def _partition_set() -> Column:
    """The (dt, dn) values of written rows; there is one per day and site."""
    return F.collect_set(F.struct(*PARTITION_COLS)).alias("parts")


def decoded_partitions(parts: list) -> list[tuple]:
    return [tuple(v[len(_MARK):] if v is not None and v.startswith(_MARK) else v for v in part) for part in parts]


def in_partitions(parts: list) -> Column:
    """True for rows of the given (dt, dn) partitions; as a filter it prunes all others from a scan."""
    sites: dict[str | None, list] = {}
    for dt, dn in parts:
        sites.setdefault(dn, []).append(dt)
    found = F.lit(False)
    for dn, days in sorted(sites.items(), key=str):
        day = F.col("dt").isin([d for d in days if d is not None])
        found = found | (F.col("dn").eqNullSafe(F.lit(dn)) & (day | F.col("dt").isNull() if None in days else day))
    return found


def _slot(df: DataFrame, slots: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slots))


def bounded_files(df: DataFrame, partition_by: tuple[str, ...], files: int) -> DataFrame:
    """Rows spread so that each partition value is written by at most ``files`` tasks.

    Each row gets a slot 0..files-1 from a hash of its content (stable across
    task retries), and rows are hash-partitioned on the partition columns
    plus the slot.  A hot partition is still spread over ``files`` tasks.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn("__slot", _slot(df, files))
              .repartition(max(n, files), *[F.col(c) for c in partition_by], F.col("__slot"))
              .drop("__slot"))

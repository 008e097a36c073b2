"""Reduce repeated records to one row per key, with aggregates rather than sorts.

Both reducers are hash aggregates, so Spark combines rows map-side before
the shuffle: a key that holds a third of all rows still sends one partial
row per task, never the whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    Rows equal in ``order`` must be equal in every other column for the
    result to be deterministic (for example when ``order`` ends with the raw
    line the row was parsed from).
    """
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("__r"))
              .select(*keys, "__r.*")
              .select(*df.columns))


def least_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the least row, comparing columns in table order, nulls first."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
              .agg(F.min(F.struct(*rest)).alias("__r"))
              .select(*keys, "__r.*")
              .select(*df.columns))


def latest_then_least_per_key(df: DataFrame, keys: list[str], day: str = "dt") -> DataFrame:
    """One row per key: among the rows of its greatest ``day``, the least row.

    Two aggregates: the least row per (key, day), then per key the row of
    the greatest day.  Both combine map-side, so hot keys stay cheap.
    """
    rest = [c for c in df.columns if c not in keys and c != day]
    per_day = (df.groupBy(*keys, day)
                 .agg(F.min(F.struct(*rest)).alias("__r")))
    return (per_day.groupBy(*keys)
                   .agg(F.max_by(F.struct(F.col(day), F.col("__r")), F.col(day)).alias("__d"))
                   .select(*keys, F.col(f"__d.{day}").alias(day), "__d.__r.*")
                   .select(*df.columns))


def preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order: a stable preview of a result.

    Spark keeps a top-n per task before the final merge, so no task sorts
    the whole input.
    """
    return df.orderBy(*keys).limit(n)

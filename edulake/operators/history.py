"""Payment history as versions with start and end dates (a type-2 slowly changing dimension).

A version row is ``(uid, paymoney, vip_level, start_time, end_time, dn)``:
``paymoney`` is cumulative up to and including ``start_time``'s day, and the
open version of a key ends ``9999-12-31``.

Every run reads the open versions of the run that it continues and writes two
new tables: the versions that it closed and all open ones.  It costs the open
versions plus the new days' payments, not the whole history.  The history is
the open table of the last run with the closed tables of the runs behind it.
Sums are stored exactly and rounded when read, so that days added one by one
give the same rows as all days at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.schemas import HISTORY_COLUMNS
from edulake.sources.runs import RunList
from edulake.sources.warehouse import Warehouse

OPEN = C.OPEN_END
MONEY_SUM = "decimal(20,4)"
VERSION = "uid bigint, paymoney decimal(38,8), vip_level string, start_time string, end_time string, dn string"


def day_totals(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """Per (uid, dn, dt): the day's exact payment total and greatest VIP level.

    Payments join VIP tiers on (vip_id, dn) after each tier is reduced to its
    least level; a payment with an unknown tier is dropped.  Money that is
    not decimal text is ignored; the total is null if nothing is left.
    """
    tiers = vip_levels.groupBy("vip_id", "dn").agg(F.min("vip_level").alias("vip_level"))
    money = C.decimal_half_up(F.col("paymoney"), 28, 8)
    return (payments.join(tiers, ["vip_id", "dn"])
                    .groupBy("uid", "dn", "dt")
                    .agg(F.sum(money).alias("total"), F.max("vip_level").alias("vip_level")))


def extend(totals: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """The versions that day totals give, continuing the open versions of earlier days if there are any.

    An open version counts as one more total, so the same window carries its
    sum on and closes it.  Totals are already one row per key and day: each
    key's window holds at most one row per calendar day, however hot the key.
    """
    rows = totals.select(F.col("uid").cast("bigint"), "dn", F.coalesce(F.col("total"), F.lit(0)).cast("decimal(38,8)").alias("paymoney"),
                         "vip_level", C.compact_day_to_iso("dt").alias("start_time"))
    if opened is not None:
        rows = rows.unionByName(opened.drop("end_time"))
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    return rows.select("uid", F.sum("paymoney").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("paymoney"), "vip_level",
                       "start_time", F.lead("start_time", 1, OPEN).over(w).alias("end_time"), "dn")


def as_of(history: DataFrame, date_iso: str) -> DataFrame:
    """The version of each key in force on a date: start_time <= date < end_time."""
    d = F.to_date(F.lit(date_iso))
    return (history.where((F.to_date("start_time") <= d) & (d < F.to_date("end_time")))
                   .select("uid", "dn", "paymoney", "vip_level", "start_time"))


class HistoryStore:
    """The runs of one history in a warehouse."""

    def __init__(self, wh: Warehouse, name: str = "history/member_payment"):
        self.wh = wh
        self.runs = RunList(wh, name)

    def last_before(self, day: str) -> Row | None:
        """The latest run that ends before a day."""
        return next((e for e in reversed(self.runs.entries()) if e.through < day), None)

    def _read(self, run: Row, table: str) -> DataFrame:
        return self.wh.read(f"{run.folder}/{table}", self.wh.spark.createDataFrame([], VERSION).schema)

    def add(self, day: str, totals: DataFrame, base: Row | None = None) -> DataFrame:
        """Add the totals of the days after ``base`` through ``day`` as a new run, and return the whole history."""
        versions = extend(totals, self._read(base, "open") if base else None).checkpoint()
        is_open = F.col("end_time") == OPEN
        self.runs.add(day, {"closed": versions.where(~is_open), "open": versions.where(is_open)}, base.run if base else None)
        return self.versions()

    def open_versions(self) -> DataFrame:
        return self._read(self.runs.last(), "open")

    def versions(self) -> DataFrame:
        """All versions as of the last finished run."""
        runs = {e.run: e for e in self.runs.entries()}
        last = run = runs[max(runs)]
        folders = []
        while run:
            folders.append(self.wh.path(f"{run.folder}/closed"))
            run = runs.get(run.base)
        closed = self.wh.spark.read.schema(VERSION).parquet(*folders)  # one scan, however many runs there are
        found = self._read(last, "open").unionByName(closed)
        return found.withColumn("paymoney", F.col("paymoney").cast(MONEY_SUM)).select(*HISTORY_COLUMNS)

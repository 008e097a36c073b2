"""Raw logs kept as text files, appended to clean tables, each file once.

A log is a folder of text files that grows by new files.  A stream reads what
arrived since the last run and stops.  Its checkpoint records which files were
taken, and the table lists the files of finished batches only, so a run that
dies half-way and is started again neither loses nor repeats a row.

A file must be complete when it arrives: lines added to it later are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.plans.concurrent import run_all
from edulake.plans.quiz import LOAD_NAMES
from edulake.sources.jsonlines import parse_log
from edulake.sources.warehouse import PARTITION_COLS, Warehouse, bounded_files, encode_partitions

LOGS = {**S.QUIZ_LOGS, "answer": S.ANSWER, **S.SALES_LOGS}

# Files that one run adds at most to a day and site; a hot one is spread over as many tasks.
FILES_PER_PARTITION = 16
# By default a stream skips files much older than the newest one; logs may arrive in any order.
ANY_AGE = "36500d"


def appended_table(log: str) -> str:
    return f"appended/{LOAD_NAMES.get(log, log)}"


def append_log(wh: Warehouse, log: str, folder: str, files: int = FILES_PER_PARTITION) -> None:
    """Append the log's new text files to its clean table; a folder that does not exist yet adds nothing."""
    reader = wh.spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    try:
        lines = reader.text(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    rows = bounded_files(encode_partitions(parse_log(lines, LOGS[log]), PARTITION_COLS), PARTITION_COLS, files)
    table = appended_table(log)
    (rows.writeStream.format("parquet").partitionBy(*PARTITION_COLS)
         .option("checkpointLocation", wh.path(f"positions/{table}"))
         .trigger(availableNow=True).start(wh.path(table)).awaitTermination())


def appended_rows(wh: Warehouse, log: str) -> DataFrame:
    """All rows that a log has brought to its clean table."""
    return wh.read(appended_table(log), wh.spark.createDataFrame([], LOGS[log].ddl()).schema)


def append_text_logs(wh: Warehouse, folders: dict[str, str]) -> DataFrame:
    """Append every known log's new files; return the stored rows per table, day and site.

    ``folders`` gives the folder of each log by name; logs without a clean table
    are ignored.
    """
    known = [log for log in folders if log in LOGS]
    run_all([lambda log=log: append_log(wh, log, folders[log]) for log in known])
    counts = [appended_rows(wh, log).groupBy("dt", "dn").agg(F.count("*").alias("rows"))
              .select(F.lit(LOAD_NAMES.get(log, log)).alias("table_name"), "dt", "dn", "rows") for log in known]
    empty = wh.spark.createDataFrame([], "table_name string, dt string, dn string, rows bigint")
    return reduce(DataFrame.unionByName, counts, empty)

"""Topic reports and streams: batch reports against DuckDB, streams against the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from edulake.sources import tables as T
from edulake.streaming import registrations as SR
from helpers import diff

MASTERY = ["userid", "courseid", "pointid", "qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate",
           "createtime"]


def test_one_registration_lands_in_ten_windows(spark):
    regs = spark.createDataFrame([(dt.datetime(2026, 3, 2, 10, 0, 0), "PC")], "timestamp timestamp, channel string")
    starts = sorted(r.w.start for r in SR.sliding_counts(regs).collect())
    assert len(starts) == 10
    assert starts[0] == dt.datetime(2026, 3, 2, 9, 59, 6) and starts[-1] == dt.datetime(2026, 3, 2, 10, 0, 0)


def _batches(checkpoint: str) -> int:
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])

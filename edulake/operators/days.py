"""Days written as eight-digit text, yyyyMMdd."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_TEXT = r"^[0-9]{8}\z"


def latest_day(rows: DataFrame, column: str = "dt") -> str | None:
    """The greatest eight-digit day among the rows; None without any."""
    return rows.where(F.col(column).rlike(DAY_TEXT)).agg(F.max(column)).first()[0]


def calendar_day(column: str = "dt") -> Column:
    """The day as a date; null for text that is not a real yyyyMMdd day."""
    return F.when(F.col(column).rlike(DAY_TEXT), F.try_to_date(F.col(column), "yyyyMMdd"))

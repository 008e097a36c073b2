"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the typed extractors.
INT_TEXT = r"^[+-]?[0-9]+\z"
UNSIGNED_INT_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

OPEN_END = "9999-12-31"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: Column | str, sql_type: str = "int", missing: Column | int | None = None) -> Column:
    """An integer written as a JSON integer or a string of digits with an optional sign.

    Anything else (fractions, exponents, words, overflow) is null; a missing
    value (SQL null) becomes ``missing``.
    """
    c = _c(c)
    parsed = F.when(c.rlike(INT_TEXT), c.try_cast(sql_type))
    if missing is None:
        return parsed
    fill = missing if isinstance(missing, Column) else F.lit(missing).cast(sql_type)
    return F.when(c.isNull(), fill).otherwise(parsed)


def unsigned_id(c: Column | str, sql_type: str = "bigint") -> Column:
    """An id made of digits only; anything else, overflow included, is null."""
    c = _c(c)
    return F.when(c.rlike(UNSIGNED_INT_TEXT), c.try_cast(sql_type))


def decimal_half_up(c: Column | str, precision: int = 10, scale: int = 1) -> Column:
    """A decimal from a number or numeric text, rounded half away from zero.

    The cast rounds the exact written value once (``2.25`` gives ``2.3``,
    ``-2.25`` gives ``-2.3``); unusable text or a value too large for the
    type gives null.
    """
    c = _c(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def utc_timestamp(c: Column | str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text read as UTC, whatever the session time zone."""
    c = _c(c)
    return F.when(
        c.rlike(DATETIME_TEXT),
        F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(DATETIME_FORMAT + " XXX")),
    )


def valid_datetime_text(c: Column | str) -> Column:
    """True when the text is a real 'yyyy-MM-dd HH:mm:ss' time."""
    return utc_timestamp(c).isNotNull()


def compact_day_to_iso(c: Column | str) -> Column:
    """'yyyyMMdd' to 'yyyy-MM-dd'; anything that is not a date gives null."""
    return F.date_format(F.try_to_date(_c(c), "yyyyMMdd"), "yyyy-MM-dd")


def compact_day_to_iso_text(day: str) -> str:
    """'yyyyMMdd' to 'yyyy-MM-dd' for a parameter given on the driver."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"not a yyyyMMdd day: {day!r}")
    return f"{day[:4]}-{day[4:6]}-{day[6:]}"


def score_band(score: Column | str) -> Column:
    """Score bands [0,20], (20,40], (40,60], (60,80], (80,100]; anything else is null."""
    s = _c(score)
    return (
        F.when((s >= 0) & (s <= 20), F.lit("0-20"))
        .when((s > 20) & (s <= 40), F.lit("20-40"))
        .when((s > 40) & (s <= 60), F.lit("40-60"))
        .when((s > 60) & (s <= 80), F.lit("60-80"))
        .when((s > 80) & (s <= 100), F.lit("80-100"))
    )


# Registration channel codes and their labels.
CHANNEL_LABELS = {"1": "PC", "2": "APP"}
OTHER_CHANNEL = "Other"


def channel_label(code: Column | str) -> Column:
    """'1' is PC, '2' is APP; anything else, empty or null included, is Other."""
    c = _c(code)
    expr = F.when(c == "1", F.lit("PC")).when(c == "2", F.lit("APP"))
    return expr.otherwise(F.lit(OTHER_CHANNEL))


def sorted_id_list(ids: Column | str) -> Column:
    """A set of integer ids as text: ascending as numbers, joined by ','."""
    return F.array_join(F.sort_array(_c(ids)).cast("array<string>"), ",")


def merge_id_text(stored: Column | str, new_ids: Column | str) -> Column:
    """A stored comma-separated id set merged with an array of new ids, as sorted text.

    A null or empty stored set counts as no ids; ids compare as integers.
    """
    old = F.when(F.coalesce(_c(stored), F.lit("")) == "", F.array().cast("array<bigint>")).otherwise(
        F.split(_c(stored), ",").cast("array<bigint>"))
    return sorted_id_list(F.array_union(old, F.coalesce(_c(new_ids).cast("array<bigint>"),
                                                        F.array().cast("array<bigint>"))))


def ratio_tenths(part: Column | str, whole: Column | str) -> Column:
    """part / whole rounded half up to one decimal place, exactly, as decimal(4,1).

    Computed in integers, (20 * part + whole) div (2 * whole) tenths, so no
    floating-point tie is lost; null when whole is 0.
    """
    p, w = _c(part).cast("bigint"), _c(whole).cast("bigint")
    tenths = F.floor((p * 20 + w) / (w * 2))
    return F.when(w > 0, (tenths / F.lit(10)).cast("decimal(4,1)"))


def audit_time(clock: Column | None = None) -> Column:
    """Time stamp text 'yyyy-MM-dd HH:mm:ss' of the given clock, by default now."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), DATETIME_FORMAT)


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Key parts joined into one text key."""
    return F.concat_ws(sep, *[_c(p).cast("string") for p in parts])


def split_fields(value: Column | str) -> Column:
    """Tab-separated fields after removing trailing tabs.

    Spark keeps trailing empty fields when splitting; a message that ends in
    tabs is read as if they were absent.
    """
    return F.split(F.regexp_replace(_c(value), "\t+$", ""), "\t", -1)

"""Column expressions shared by the profiling, geo and device reports.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size classes by pixel count: below 1,000,000 is Low, below 5,000,000 is
# Medium, anything else is High.
LOW_LIMIT = 1_000_000
HIGH_LIMIT = 5_000_000

# File-name dates must be representable as nanosecond timestamps, the
# range 1677-09-22 .. 2262-04-11 (inclusive).
NAME_DATE_MIN = "1677-09-22"
NAME_DATE_MAX = "2262-04-11"

# EXIF date-time text: 'yyyy:MM:dd HH:mm:ss', exactly.
EXIF_TIME_PATTERN = r"^[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def file_name(path: Column) -> Column:
    """Base name: the text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """The path up to, not including, its last '/'."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(file_name(path)) - 1)


def resolution(width: Column, height: Column) -> Column:
    """Pixel count as bigint."""
    return width.cast("long") * height.cast("long")


def size_category(res: Column) -> Column:
    """'Low', 'Medium' or 'High' by pixel count; null stays null."""
    return (
        F.when(res < LOW_LIMIT, F.lit("Low"))
        .when(res < HIGH_LIMIT, F.lit("Medium"))
        .when(res.isNotNull(), F.lit("High"))
    )


def aspect_ratio(width: Column, height: Column) -> Column:
    """Width over height; null when height is 0 or either is null."""
    return F.try_divide(width.cast("double"), height.cast("double"))


def date_token(name: Column) -> Column:
    """First run of eight ASCII digits in a file name (first eight of a longer run), else null."""
    return F.regexp_substr(name, F.lit("[0-9]{8}"))


def date_from_name(name: Column) -> Column:
    """Calendar date encoded as yyyyMMdd in a file name; null if absent, invalid or out of range."""
    tok = date_token(name)
    ts = F.try_make_timestamp_ntz(
        F.substring(tok, 1, 4).cast("int"),
        F.substring(tok, 5, 2).cast("int"),
        F.substring(tok, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    d = ts.cast("date")
    return F.when(d.between(F.lit(NAME_DATE_MIN).cast("date"), F.lit(NAME_DATE_MAX).cast("date")), d)


def exif_time(text: Column) -> Column:
    """Parse EXIF 'yyyy:MM:dd HH:mm:ss' local time to timestamp_ntz; null unless valid."""
    ok = text.rlike(EXIF_TIME_PATTERN) & (F.length(text) == 19)

    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    valid_clock = (part(12, 2) <= 23) & (part(15, 2) <= 59) & (part(18, 2) <= 59)
    return F.when(ok & valid_clock, ts)


def capture_time(datetime_original: Column, datetime: Column) -> Column:
    """The camera's capture time: the original time if valid, else the modification time if valid."""
    return F.coalesce(exif_time(datetime_original), exif_time(datetime))


def season(month: Column) -> Column:
    """Meteorological season of a month: DJF, MAM, JJA or SON."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("DJF"))
        .when(month.isin(3, 4, 5), F.lit("MAM"))
        .when(month.isin(6, 7, 8), F.lit("JJA"))
        .when(month.isin(9, 10, 11), F.lit("SON"))
    )


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def make_key(make: Column) -> Column:
    """Camera make with surrounding white space removed, lower-cased."""
    return F.lower(strip_ws(make))


def dms_to_decimal(dms: Column, ref: Column | None = None) -> Column:
    """Degrees, minutes, seconds -> decimal degrees; negative for an 'S' or 'W' reference."""
    value = F.get(dms, 0) + F.get(dms, 1) / 60.0 + F.get(dms, 2) / 3600.0
    if ref is None:
        return value
    south_west = F.upper(strip_ws(ref)).isin("S", "W")
    return F.when(south_west, -value).otherwise(value)

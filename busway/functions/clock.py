"""Clock-time and rounding helpers.

Timetable clock times are text ``HH:MM:SS`` whose hour may exceed 23 for trips
after midnight, so they are kept as integer seconds of the service day instead
of being parsed as times of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)$"


def clock_secs(col: Column | str) -> Column:
    """Seconds of ``HH:MM:SS`` text; NULL when NULL or not of that form."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(c, CLOCK_PATTERN, 1).cast("int")
    m = F.regexp_extract(c, CLOCK_PATTERN, 2).cast("int")
    s = F.regexp_extract(c, CLOCK_PATTERN, 3).cast("int")
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")


def hour_of_secs(secs: Column) -> Column:
    """Hour of day 0-23 of service-day seconds (after-midnight hours wrap)."""
    return F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")


def epoch_secs(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock (NTZ) timestamp.

    Built from the day number and the time of day, so it never passes through
    the session time zone (a plain difference of timestamps would, and would
    shift by an hour across daylight-saving changes).
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def secs_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (wall-clock timestamps)."""
    return epoch_secs(end) - epoch_secs(start)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round half to even on the value as stored in binary.

    ``x`` is scaled by ``10**digits`` and rounded to an integer, so 1.015 (stored as
    1.01499...) becomes 1.01 as in R, rather than 1.02 from decimal rounding.
    """
    if digits == 0:
        return F.bround(col, 0)
    scale = float(10 ** digits)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale)

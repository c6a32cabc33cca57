"""Timestamp expressions for report text clocks.

Reports carry their local wall-clock time as ``yyyy-MM-dd HH:mm:ss`` text.  We
parse it strictly into ``timestamp_ntz`` (a wall-clock value with no zone), so
results do not depend on the session time zone, and shift it by a fixed number
of minutes per source.  Minutes, not hours, so half-hour offsets survive.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(col: Column | str) -> Column:
    """Strictly parse report text into timestamp_ntz.

    NULL, empty and malformed text (wrong shape or an impossible date) give NULL;
    validation reports count those rows separately.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TS_SHAPE), c.try_cast("timestamp_ntz"))


def is_bad_timestamp(col: Column | str) -> Column:
    """True for text that is present and non-empty but not a valid report timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit("")) & parse_timestamp(c).isNull()


# Ways in which reports write a time: the shape of the text, and how it becomes TS_FORMAT.
YEAR_FIRST = (_TS_SHAPE, "$0")
DAY_FIRST = (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4:00")


def read_time(col: Column | str, formats: Sequence[tuple[str, str]] = (YEAR_FIRST, DAY_FIRST)) -> Column:
    """Read free text in the first of several ``formats`` that fits: a struct of ``time`` and ``unreadable``.

    White space around the text doesn't matter.  NULL and blank text are missing: ``time`` is NULL
    and ``unreadable`` false.  Text in no format, or with an impossible date, is unreadable.
    """
    text = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")
    time = F.coalesce(*[F.when(text.rlike(shape), parse_timestamp(F.regexp_replace(text, shape, iso))) for shape, iso in formats])
    return F.struct(time.alias("time"), ((F.coalesce(text, F.lit("")) != "") & time.isNull()).alias("unreadable"))


def shift_minutes(ts: Column, minutes: Column | int) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", m, ts)


def shift_timestamp(col: Column | str, minutes: Column | int) -> Column:
    """Parse report text and move it by a fixed offset in minutes."""
    return shift_minutes(parse_timestamp(col), minutes)


def add_calendar_interval(ts: Column, amount: int | Column, unit: str) -> Column:
    """Add ``amount`` calendar ``unit``s (YEAR, QUARTER, MONTH, WEEK, DAY, HOUR, MINUTE, ...).

    Months clip to the last day of a shorter month (Jan 31 + 1 month = Feb 29 in 2024)
    and keep the time of day.
    """
    a = F.lit(amount) if isinstance(amount, int) else amount
    return F.timestamp_add(unit.upper(), a, ts)


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds (the loader's batch runtime) as a UTC instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c.cast("long"))

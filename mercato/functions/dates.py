"""Parsing of the day and event-time strings found in the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale day written yyyy-MM-dd, with surrounding white space tolerated.
DAY_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})\s*\z"
# An event time yyyy-MM-dd HH:mm:ss with an optional fraction, space or T between date and time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Portuguese weekday names, Sunday first (day_of_week 1 to 7).
DAY_NAMES_PT = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """The calendar day a string names, or NULL.

    Valid strings are a real day written ``yyyy-MM-dd``, optionally surrounded by
    white space.  Other formats, impossible days (``2025-02-30``), empty strings
    and NULL give NULL instead of failing the job.
    """
    # A failed match extracts "", which try_cast turns into NULL like any bad day;
    # the expression mentions the regular expression once, so it runs once per use.
    return F.regexp_extract(_col(c), DAY_PATTERN, 1).try_cast("date")


def is_invalid_day(c: Column | str) -> Column:
    """True for a non-NULL string that :func:`parse_day` rejects."""
    return _col(c).isNotNull() & parse_day(c).isNull()


def parse_event_time(c: Column | str) -> Column:
    """An event-time string read as a UTC instant, or NULL when it is not one.

    The string is checked against the expected layout first, so Spark's lenient
    timestamp parser cannot accept partial dates; the ``Z`` suffix pins the zone
    to UTC whatever the session time zone is.
    """
    s = _col(c)
    normalised = F.concat(F.regexp_replace(s, "T", " "), F.lit("Z"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp"))


def day_name(day_of_week: Column | str, names: tuple[str, ...] = DAY_NAMES_PT) -> Column:
    """Weekday name for a day number 1 (Sunday) to 7 (Saturday); NULL stays NULL."""
    dow = _col(day_of_week)
    expr = F.when(dow == 1, names[0])
    for number, name in enumerate(names[1:], start=2):
        expr = expr.when(dow == number, name)
    return expr


def month_index(day: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month``), for calendar-month arithmetic."""
    d = _col(day)
    return F.year(d) * 12 + F.month(d)

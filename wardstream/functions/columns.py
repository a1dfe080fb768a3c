"""Column functions shared by the cleaned and KPI tables.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation. They assume a session time zone of UTC (see
``wardstream.session.use_utc``), because event times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event time text is a date, 'T' or a space, a time, and an optional
# fraction of up to six digits. Anything else ('None', 'soon', '31/12/2025 10:00',
# a trailing zone or line break) is not a time.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Event time text to a timestamp, or NULL when the text is not a valid time.

    The shape is checked first, then ``try_cast`` rejects impossible dates and
    times such as month 13 or hour 25 without failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp"))


def elapsed(start, end, unit_seconds: int) -> Column:
    """Time from start to end in units of ``unit_seconds``.

    Each side is cut to whole epoch seconds before subtracting, and the result is
    not rounded; it is NULL if either side is NULL and may be negative.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(float(unit_seconds))


def elapsed_hours(start, end) -> Column:
    """Whole-second elapsed time in hours."""
    return elapsed(start, end, SECONDS_PER_HOUR)


def elapsed_days(start, end) -> Column:
    """Whole-second elapsed time in days."""
    return elapsed(start, end, SECONDS_PER_DAY)


def report_date(ts) -> Column:
    """Calendar day of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(ts))


def round_one_decimal(c) -> Column:
    """Round half up to one decimal (``round``, not banker's ``bround``)."""
    return F.round(_col(c), 1)


def percent(part, whole) -> Column:
    """100 × part ÷ whole in doubles, rounded half up to one decimal; NULL if whole is 0."""
    return round_one_decimal(F.try_divide(_col(part) * F.lit(100.0), _col(whole)))


def flag_to_int(c) -> Column:
    """Boolean to 1/0, NULL kept."""
    return _col(c).cast("int")


def derived_category(code) -> Column:
    """Diagnosis category: the code up to its first dot, the whole code if it has none."""
    return F.substring_index(_col(code), ".", 1)


def is_missing_text(c) -> Column:
    """NULL, or the literal text 'None' that older landed rows hold for a missing value."""
    c = _col(c)
    return c.isNull() | (c == F.lit("None"))

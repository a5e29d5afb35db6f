"""Incident times: month-first, 12-hour text parsed to wall-clock timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's own time format, as a Spark datetime pattern.
EVENT_TIME_FORMAT = "M/d/yyyy h:mm:ss a"

# The same format spelled out: 1-2 digit month, day and hour (1-12), two-digit
# minutes and seconds, four-digit year, AM/PM in any case, single spaces.
EVENT_TIME_PATTERN = (
    r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"(0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) ([AaPp][Mm])\z"
)

# ISO times, with up to six digits of a second's fraction or none.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

ISO_TIME_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
)

DAY_FORMAT = "yyyy-M-d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_time(c) -> Column:
    """Parse 'M/d/yyyy h:mm:ss a' text to a timestamp_ntz; null when it does not match.

    The pattern check fixes the shape (digit counts, ranges, single spaces,
    nothing around it) and the date check rejects impossible days (2/30), so
    the parse itself never fails.  12 AM is hour 0.  No time zone is applied:
    the wall-clock time is kept exactly.
    """
    c = _col(c)
    valid = c.rlike(EVENT_TIME_PATTERN) & F.try_to_date(F.substring_index(c, " ", 1), "M/d/yyyy").isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(EVENT_TIME_FORMAT)))


def parse_iso_time(c) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' text, with or without a fraction, to a timestamp_ntz; null when it does not match.

    Like ``parse_us_time`` it is exact: digits of fixed count, real days, no zone and nothing around the time.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


_PARSERS = {EVENT_TIME_FORMAT: parse_us_time, ISO_TIME_FORMAT: parse_iso_time}


def parse_event_time(c, formats: Sequence[str] = (EVENT_TIME_FORMAT,)) -> Column:
    """Incident time from text in the first of ``formats`` that it matches exactly; null when it matches none.

    Known formats are ``EVENT_TIME_FORMAT``, the feeds' own, and ``ISO_TIME_FORMAT``.
    """
    return F.coalesce(*(_PARSERS[fmt](c) for fmt in formats))


def format_day(ts, fmt: str = DAY_FORMAT) -> Column:
    """The calendar day of a timestamp as text; unpadded ('2019-3-5') by default."""
    return F.date_format(_col(ts), fmt)


def incident_day_text(c) -> Column:
    """The published Date value: the incident's day as unpadded text, or null."""
    return format_day(parse_us_time(c))


def hours_between(later, earlier) -> Column:
    """Hours from ``earlier`` to ``later`` (timestamp_ntz values) as a double."""
    seconds = F.timestamp_diff("SECOND", _col(earlier), _col(later))
    return seconds.cast("double") / 3600.0

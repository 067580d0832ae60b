"""Month parsing and calendar-month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

MONTH_TEXT_PATTERN = "^[A-Za-z]{3} [0-9]{4}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(date_text) -> Column:
    """First day of the month named by text such as ``Jan 2024``.

    The text is trimmed of blanks, then must be a three-letter English month
    abbreviation in any case, one blank and a four-digit year; anything else
    (``2024-01``, ``January 2024``, ``Jan 24``) gives NULL rather than an error.
    """
    t = F.trim(_col(date_text))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.substring(t, 1, 3))).cast("int")
    year = F.substring(t, 5, 4).try_cast("int")
    ok = t.rlike(MONTH_TEXT_PATTERN) & (month > 0) & (year >= 1)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def is_month_text(date_text) -> Column:
    """True when ``parse_month`` would accept the text (NULL text gives false)."""
    return F.coalesce(parse_month(date_text).isNotNull(), F.lit(False))


def month_index(month_year) -> Column:
    """Months since year 0 for a date: consecutive months differ by one."""
    d = _col(month_year)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(idx) -> Column:
    """Inverse of ``month_index``: the first day of that month."""
    i = _col(idx)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_micros(text: str) -> int:
    """Microseconds since the epoch for an ISO date-time taken as UTC."""
    from datetime import datetime, timezone

    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond

"""Parsing of export time stamps and derived calendar keys.

Exports carry times as text.  Parsing is strict: a value must match the
documented layout exactly (checked by a regular expression before the
parser runs), otherwise it becomes NULL.  Results are UTC wall-clock times
as ``timestamp_ntz``, which is independent of the session time zone once
parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with seconds, perhaps a fraction, and an explicit offset ('+hh:mm', '-hh:mm' or 'Z').
ISO_OFFSET_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$"
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Two-digit month, two-digit day, four-digit year.
MDY_LAYOUT = r"^\d{2}/\d{2}/\d{4}$"
MDY_PATTERN = "MM/dd/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """ISO text with an offset as the UTC instant (``timestamp_ntz``), else NULL.

    Requires the session time zone to be UTC (see ``storeloom.session``),
    since Spark renders the parsed instant in the session zone.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN)).cast("timestamp_ntz")
    return F.when(c.rlike(ISO_OFFSET_LAYOUT), parsed)


def parse_mdy(c) -> Column:
    """Strict ``MM/dd/yyyy`` text as a ``date``; other forms and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_LAYOUT), F.try_to_date(c, MDY_PATTERN))


def parse_mdy_midnight(c) -> Column:
    """Strict ``MM/dd/yyyy`` text as midnight UTC (``timestamp_ntz``)."""
    return parse_mdy(c).cast("timestamp_ntz")


def day_key(ts) -> Column:
    """Calendar day 'yyyy-MM-dd' of a UTC time."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_key(ts) -> Column:
    """Calendar month 'yyyy-MM' of a UTC time."""
    return F.date_format(_col(ts), "yyyy-MM")


def quarter_key(ts) -> Column:
    """Calendar quarter 'yyyy-Qn' of a UTC time."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def month_index(ts) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for calendar-month arithmetic."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def week_start(ts) -> Column:
    """Monday of the ISO week holding a UTC time, as a ``date``."""
    return F.date_trunc("week", _col(ts)).cast("date")

"""Event-time expressions.

Event times arrive as epoch milliseconds. Everything here stays in
``timestamp_ntz`` (UTC wall-clock time), so hours, days and weeks never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms: str | Column) -> Column:
    """floor(ts / 1000) as an exact bigint (decimal arithmetic, no trip through double)."""
    ms = _c(ts_ms).cast("bigint")
    whole = (ms - F.pmod(ms, F.lit(1000))).cast("decimal(20,0)")
    return (whole / F.lit(1000).cast("decimal(20,0)")).cast("bigint")


def seconds_to_ntz(secs: str | Column) -> Column:
    """1970-01-01 00:00:00 plus ``secs`` seconds, as timestamp_ntz."""
    return _add_seconds(_c(secs))


def _add_seconds(secs: Column) -> Column:
    return F.timestamp_add("SECOND", secs, F.expr(EPOCH))


def start_time(ts_ms: str | Column) -> Column:
    """1970-01-01 00:00:00 plus floor(ts/1000) seconds, as timestamp_ntz.

    Milliseconds are dropped, never rounded up. Accepts a bigint or the digit
    string the staging table stores.
    """
    return _add_seconds(epoch_seconds(ts_ms))


def hour(t: str | Column) -> Column:
    return F.hour(_c(t))


def day(t: str | Column) -> Column:
    return F.dayofmonth(_c(t))


def iso_week(t: str | Column) -> Column:
    """ISO 8601 week number: weeks start on Monday; 2027-01-01 is in week 53."""
    return F.weekofyear(_c(t))


def month_text(t: str | Column) -> Column:
    """Month as unpadded text, '1' to '12'."""
    return F.month(_c(t)).cast("string")


def year(t: str | Column) -> Column:
    """Calendar year (not the ISO week's year)."""
    return F.year(_c(t))


def weekday(t: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_c(t)) - 1


def week_monday(t: str | Column) -> Column:
    """Date of the Monday that starts the ISO week of ``t``."""
    return F.to_date(F.date_trunc("week", _c(t)))


def digits_to_start_time(ts: str | Column) -> Column:
    """Read ts as packed YYYYMMDDHHMISS digits (left-padded with zeros to 14).

    This is the literal reading of a 'YYYY-MM-DD HH24:MI:SS' digit mask over event times.
    Values that are not a valid calendar date-time (year 1-9999, hour 00-23,
    minute and second 00-59), or that have more than 14 digits, give NULL.
    """
    digits = _c(ts).cast("bigint").cast("string")
    p = F.lpad(digits, 14, "0")
    # A sign or too long a number is no digit group: try_cast leaves it NULL instead of failing.
    y, mo, d = (p.substr(at, size).try_cast("int") for at, size in ((1, 4), (5, 2), (7, 2)))
    h, mi, s = (p.substr(at, 2).try_cast("int") for at in (9, 11, 13))
    ok = (
        digits.rlike(r"^[0-9]{1,14}$")
        & y.between(1, 9999) & mo.between(1, 12) & d.between(1, 31)
        & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    )
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def ntz_epoch_seconds(t: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a timestamp_ntz (no time zone involved)."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), _c(t))

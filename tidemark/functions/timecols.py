"""UTC calendar arithmetic that does not depend on the session time zone.

Dates and buckets are computed from epoch microseconds with integer
arithmetic, so a job gives the same UTC dates whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def _floor_div(x: Column, step: int) -> Column:
    return ((x - F.pmod(x, F.lit(step))) / F.lit(step)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def epoch_seconds_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(_floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def bucket_start(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long UTC bucket holding ``ts`` (buckets align to midnight UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = minutes * 60 * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def hour_minute(ts: Column | str) -> Column:
    """'HH:mm' of a timestamp in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minute_of_day = _floor_div(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), 60 * MICROS_PER_SECOND)
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), F.pmod(minute_of_day, F.lit(60)).cast("int"))


def floor_periods(later_seconds: Column, earlier_seconds: Column, period_days: int) -> Column:
    """Whole periods of ``period_days`` elapsed between two epoch-second columns, floored (negative before)."""
    return F.floor((later_seconds - earlier_seconds) / F.lit(period_days * SECONDS_PER_DAY)).cast("int")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """Monday of the ISO week holding ``date``."""
    return F.trunc(date, "week")

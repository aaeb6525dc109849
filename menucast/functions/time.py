"""Calendar arithmetic as column expressions.

Weeks are computed from epoch seconds with integer arithmetic, so results do
not depend on the session time zone and stay inside whole-stage codegen.
1970-01-01 was a Thursday: day ``d`` since the epoch lies ``(d + 3) mod 7``
days after its Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# ISO-8601 date-time text: date, 'T' or one space, hh:mm:ss, optional
# fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$"
)

# Day parts by UTC hour: 5-11, 12-17, 18-23 and 0-4.
MORNING, AFTERNOON, EVENING, NIGHT, UNKNOWN = "Morning", "Afternoon", "Evening", "Night", "Unknown"


def epoch_day(seconds: Column) -> Column:
    """Whole UTC days since 1970-01-01 of an epoch-seconds column."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(epoch_day(seconds).cast("int"))


def monday_of(seconds: Column) -> Column:
    """Date of the UTC Monday that starts the week holding ``seconds``."""
    day = epoch_day(seconds)
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def sunday_week_number(date: Column) -> Column:
    """Week of the year counted from Sundays (0 to 53).

    Days before the year's first Sunday are week 0 and every Sunday starts a
    new week; ``dayofweek`` is 1 on Sunday.
    """
    return F.floor((F.dayofyear(date) + F.lit(7) - F.dayofweek(date)) / F.lit(7)).cast("int")


def week_label(year: Column, week: Column) -> Column:
    """Year-week text such as ``2024-W03``."""
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def epoch_seconds(moment: dt.datetime | dt.date | str) -> int:
    """Epoch seconds of a UTC moment given as datetime, date or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def utc_timestamp(moment: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for a UTC moment, independent of the session zone."""
    return F.timestamp_seconds(F.lit(epoch_seconds(moment)))


def as_date(moment: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    return moment.date() if isinstance(moment, dt.datetime) else moment


def iso_utc_minute_of_day(text: Column) -> Column:
    """Minute of the UTC day of ISO-8601 date-time text; null if unreadable.

    Text without an offset is UTC. Impossible dates or times give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_DATETIME, i)

    matched = text.rlike(ISO_DATETIME)
    hour, minute, second = (part(i).cast("int") for i in (4, 5, 6))
    real_date = F.try_to_date(F.concat_ws("-", part(1), part(2), part(3)), "yyyy-MM-dd")
    sign = F.when(part(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_hour = F.when(part(10) != "", part(10).cast("int")).otherwise(F.lit(0))
    offset_minute = F.when(part(11) != "", part(11).cast("int")).otherwise(F.lit(0))
    valid = (
        matched
        & real_date.isNotNull()
        & (hour <= 23) & (minute <= 59) & (second <= 59)
        & (offset_hour <= 23) & (offset_minute <= 59)
    )
    local_minute = hour * 60 + minute
    utc_minute = F.pmod(local_minute - sign * (offset_hour * 60 + offset_minute), F.lit(1440))
    return F.when(valid, utc_minute)


def day_part(text: Column) -> Column:
    """Day part of the UTC hour of ISO date-time text, ``Unknown`` if unreadable."""
    hour = F.floor(iso_utc_minute_of_day(text) / F.lit(60))
    return (
        F.when(hour.isNull(), F.lit(UNKNOWN))
        .when(hour >= 18, F.lit(EVENING))
        .when(hour >= 12, F.lit(AFTERNOON))
        .when(hour >= 5, F.lit(MORNING))
        .otherwise(F.lit(NIGHT))
    )

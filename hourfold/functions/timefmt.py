"""Epoch-second arithmetic and time labels, independent of the session zone.

Everything here works on whole epoch seconds (``long``) with integer
arithmetic and ``DateType`` helpers, so a session in any time zone, daylight
saving gaps included, gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourfold.model import DAY, HOUR, MINUTE

# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday abbreviations, Sunday first.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# 1970-01-01 was a Thursday: weekday index (Sunday = 0) of epoch day 0.
EPOCH_WEEKDAY = 4


def floor_to(t: Column, width: int) -> Column:
    """``t`` rounded down to a multiple of ``width`` seconds."""
    return t - F.pmod(t, F.lit(width))


def minute_of(t: Column) -> Column:
    return floor_to(t, MINUTE)


def hour_of(t: Column) -> Column:
    return floor_to(t, HOUR)


def int_div(a: Column, b: int) -> Column:
    """Floor division of a whole-number column by a positive constant."""
    return F.floor(a / F.lit(b))


def epoch_from_wallclock(ts: Column) -> Column:
    """Epoch seconds of a ``timestamp_ntz`` read as a UTC wall clock,
    fraction of a second dropped."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(DAY)
        + F.hour(ts) * F.lit(HOUR)
        + F.minute(ts) * F.lit(MINUTE)
        + F.second(ts)
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zoned ``timestamp``."""
    return F.unix_seconds(ts)


def epoch_seconds_exact(ts: Column) -> Column:
    """Epoch seconds of a zoned ``timestamp`` with the fraction kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def month_abbrev(month: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTHS]), month.cast("int"))


def hour_label(t: Column) -> Column:
    """``HH:mm`` of epoch second ``t`` in UTC."""
    return F.format_string(
        "%02d:%02d",
        int_div(F.pmod(t, F.lit(DAY)), HOUR),
        int_div(F.pmod(t, F.lit(HOUR)), MINUTE),
    )


def bucket_label(t: Column, period_seconds: Column) -> Column:
    """Chart label of a bucket starting at ``t``, by period length.

    ``HH:mm`` up to a day, short weekday up to a week, ``MMM d`` up to 30
    days, else ``MMM yy``; all in UTC and English.
    """
    day_number = int_div(t, DAY)
    date = F.date_from_unix_date(day_number.cast("int"))
    weekday = F.element_at(
        F.array(*[F.lit(d) for d in WEEKDAYS]),
        (F.pmod(day_number + F.lit(EPOCH_WEEKDAY), F.lit(7)) + F.lit(1)).cast("int"),
    )
    month = month_abbrev(F.month(date))
    return (
        F.when(period_seconds <= DAY, hour_label(t))
        .when(period_seconds <= 7 * DAY, weekday)
        .when(period_seconds <= 30 * DAY, F.concat_ws(" ", month, F.dayofmonth(date).cast("string")))
        .otherwise(F.concat_ws(" ", month, F.lpad(F.pmod(F.year(date), F.lit(100)).cast("string"), 2, "0")))
    )


def log_time_text(t: Column) -> Column:
    """Epoch second ``t`` as an access-log time ``dd/MMM/yyyy:HH:mm:ss`` (UTC)."""
    date = F.date_from_unix_date(int_div(t, DAY).cast("int"))
    seconds_of_day = F.pmod(t, F.lit(DAY))
    return F.format_string(
        "%02d/%s/%04d:%02d:%02d:%02d",
        F.dayofmonth(date),
        month_abbrev(F.month(date)),
        F.year(date),
        int_div(seconds_of_day, HOUR),
        int_div(F.pmod(seconds_of_day, F.lit(HOUR)), MINUTE),
        F.pmod(seconds_of_day, F.lit(MINUTE)),
    )

"""Time arithmetic on timestamps without zone.

Differences are taken in whole microseconds with ``timestamp_diff`` so that no
time-zone or daylight-saving rule enters, and rounding of elapsed time is done
in exact integer arithmetic: halves round away from zero, with no
floating-point double rounding.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_time(t: Column | str, delta: timedelta) -> Column:
    """``t`` moved by a signed day-time interval."""
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    sign = 1 if micros >= 0 else -1
    micros = abs(micros)
    days, rest = divmod(micros, MICROS["day"])
    hours, rest = divmod(rest, MICROS["hour"])
    minutes, rest = divmod(rest, MICROS["minute"])
    seconds = rest / 1_000_000
    interval = F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds))
    return _col(t) + interval if sign > 0 else _col(t) - interval


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end`` (bigint)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed(start: Column | str, end: Column | str, unit: str) -> Column:
    """Signed fractional ``unit``s from ``start`` to ``end``, unrounded."""
    return elapsed_us(start, end) / F.lit(float(MICROS[unit]))


def rounded_elapsed(start: Column | str, end: Column | str, unit: str, places: int = 4) -> Column:
    """Elapsed time rounded to ``places`` decimals, halves away from zero."""
    step = MICROS[unit] // 10 ** places
    us = elapsed_us(start, end)
    shifted = F.abs(us) + F.lit(step // 2)
    steps = ((shifted - F.pmod(shifted, F.lit(step))) / F.lit(step)).cast("bigint")
    return (F.signum(us) * steps) / F.lit(float(10 ** places))


def bucket_id(t: Column | str, width_hours: int) -> Column:
    """Number of the fixed time bucket holding ``t``.

    Buckets are ``width_hours`` long and aligned to midnight; the width must
    divide a day or be a whole number of days.  Used to add a time component to
    range-join keys so one busy key spreads over many join tasks.
    """
    day = F.unix_date(F.to_date(_col(t))).cast("bigint")
    if 24 % width_hours == 0:
        return day * F.lit(24 // width_hours) + F.floor(F.hour(_col(t)) / F.lit(width_hours))
    if width_hours % 24 == 0:
        return F.floor(day / F.lit(width_hours // 24))
    raise ValueError(f"bucket width {width_hours} h neither divides a day nor is whole days")

"""Date and arrival delay expressions, computed in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_MICROSECOND = timedelta(microseconds=1)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_divide_micros(F.unix_micros(timestamp), timedelta(days=1))
    return F.date_from_unix_date(epoch_days.cast("int"))


def delay_seconds(exported_at: Column | str, arrived_at: Column | str) -> Column:
    """Return the delay from export to arrival, floored to whole seconds."""
    return _floor_divide_micros(
        _delay_micros(exported_at, arrived_at), timedelta(seconds=1)
    )


def is_late(exported_at: Column | str, arrived_at: Column | str) -> Column:
    """Return whether the arrival delay exceeds :data:`LATE_ARRIVAL_THRESHOLD`."""
    return (
        _delay_micros(exported_at, arrived_at) > LATE_ARRIVAL_THRESHOLD // _MICROSECOND
    )


def _delay_micros(exported_at: Column | str, arrived_at: Column | str) -> Column:
    return F.unix_micros(arrived_at) - F.unix_micros(exported_at)


def _floor_divide_micros(micros: Column, unit: timedelta) -> Column:
    unit_micros = F.lit(unit // _MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)

"""Strict numeric and datetime parsers that return null for empty or invalid input.

Spark's casts accept formats that are not allowed in source data (``1.5d``, ``2024-01-05T06``), so
a regex guards each cast. Results do not depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadquay.functions.text import ascii_lower

DEFAULT_TIME_FORMAT = "%Y-%m-%d %H:%M:%S %Z"

# Accepted input formats.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_FLOAT_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)
_NAN_PATTERN = r"\A\s*+[+-]?(?i:nan)\s*+\z"
_DECIMAL_PATTERN = r"\A[+-]?\d{1,29}(?:\.\d{1,9})?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_TIMEZONE_PATTERN = r"(?i:UTC|GMT)"

_MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Regex for each format directive. Range limits disambiguate adjacent numeric fields.
_DIRECTIVE_PATTERNS = {
    "%Y": _YEAR_PATTERN,
    "%y": r"\d\d",
    "%m": r"1[0-2]|0?[1-9]",
    "%B": f"(?i){'|'.join(_MONTHS)}",
    "%b": f"(?i){'|'.join(month[:3] for month in _MONTHS)}",
    "%d": r"3[01]|[12]\d|0?[1-9]",
    "%j": r"36[0-6]|3[0-5]\d|[12]\d\d|0?[1-9]\d|0{0,2}[1-9]",
    "%H": r"2[0-3]|[01]?\d",
    "%I": r"1[0-2]|0?[1-9]",
    "%p": "(?i)[AP]M",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%Z": _TIMEZONE_PATTERN,
    "%%": "%",
}


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer in base 10, allowing surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_float(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, or ``nan``, ``inf`` or ``infinity``."""
    return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def to_decimal(text: Column) -> Column:
    """Parse an exact decimal with up to 29 integer digits and 9 fractional digits."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,9)"))


def to_date(text: Column) -> Column:
    """Parse a date in year-month-day format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def year_start(text: Column) -> Column:
    """Parse a four-digit year as 1 January of that year."""
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}\z"), text.try_cast("date"))


def to_datetime(text: Column, time_format: str = DEFAULT_TIME_FORMAT) -> Column:
    """Parse a ``timestamp_ntz`` using the first format that matches the entire string.

    ``time_format`` is tried first, then ``%Y-%m-%d %H:%M:%S``, then ``%Y-%m-%d``.
    """
    if time_format == DEFAULT_TIME_FORMAT:
        matches_format = text.rlike(
            rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN}(?: {_TIMEZONE_PATTERN})?)?\z"
        )
        return F.when(
            matches_format, F.substring_index(text, " ", 2).try_cast("timestamp_ntz")
        )
    return F.coalesce(
        parse_formatted_datetime(text, time_format), parse_standard_datetime(text)
    )


def to_timestamp(text: Column, time_format: str = DEFAULT_TIME_FORMAT) -> Column:
    """Parse a timestamp with :func:`to_datetime` and interpret it as UTC."""
    return localize_to_utc(to_datetime(text, time_format))


def localize_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC."""
    since_epoch = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("bigint"))


def finite_or_null(number: Column) -> Column:
    """Return a double unchanged, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_standard_datetime(text: Column) -> Column:
    """Read ``%Y-%m-%d %H:%M:%S`` or ``%Y-%m-%d``."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_formatted_datetime(text: Column, time_format: str) -> Column:
    """Parse a ``timestamp_ntz`` in the given format, truncated to whole seconds.

    The directives ``%Y %y %m %B %b %d %j %H %I %p %M %S %f`` follow ``strptime``, with
    case-insensitive English names. ``%Z`` matches UTC or GMT. Other characters match literally.
    """
    tokens = re.findall(r"%.?|[^%]+", time_format)
    directives = [token for token in tokens if token[0] == "%"]
    if unsupported := [
        token for token in directives if token not in _DIRECTIVE_PATTERNS
    ]:
        raise ValueError(
            f"time format {time_format!r} has unsupported directives {unsupported}"
        )
    body = "".join(
        f"({_DIRECTIVE_PATTERNS[t]})" if t in _DIRECTIVE_PATTERNS else re.escape(t)
        for t in tokens
    )
    pattern = rf"\A{body}\z"

    parts = {"%Y": F.lit(1900), "%m": F.lit(1), "%d": F.lit(1)}
    parts |= dict.fromkeys(["%H", "%M", "%S", "%p"], F.lit(0))
    for group, directive in enumerate(directives, start=1):
        parts |= _parse_time_component(
            directive, F.regexp_extract(text, pattern, group)
        )
    hour = parts["%I"] % 12 + parts["%p"] if "%I" in parts else parts["%H"]
    time_parts = (hour, parts["%M"], parts["%S"])
    if "%j" not in parts:
        parsed = F.try_make_timestamp_ntz(
            parts["%Y"], parts["%m"], parts["%d"], *time_parts
        )
    else:
        # Apply the day of year as an offset from 1 January; it must not overflow the year.
        jan_first = F.try_make_timestamp_ntz(
            parts["%Y"], F.lit(1), F.lit(1), *time_parts
        )
        days_in_year = F.dayofyear(F.make_date(parts["%Y"], F.lit(12), F.lit(31)))
        parsed = F.when(
            parts["%j"] <= days_in_year, jan_first + F.make_dt_interval(parts["%j"] - 1)
        )
    return F.when(text.rlike(pattern), parsed)


def _parse_time_component(directive: str, text: Column) -> dict[str, Column]:
    """Parse a directive's matched text into a number, keyed by its canonical directive."""
    number = text.try_cast("int")
    if directive == "%y":
        return {"%Y": number + F.when(number >= 69, 1900).otherwise(2000)}
    if directive in ("%B", "%b"):
        month_abbrs = F.lit([month[:3].lower() for month in _MONTHS])
        return {
            "%m": F.array_position(month_abbrs, ascii_lower(text.substr(1, 3))).cast(
                "int"
            )
        }
    if directive == "%p":
        return {"%p": F.when(ascii_lower(text) == "pm", 12).otherwise(0)}
    return {directive: number}

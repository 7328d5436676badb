"""CSV parsing and formatting with native expressions that run in Spark's generated JVM code.

Each line is one record. A field that starts with a double quote is quoted: commas inside it are
literal, a doubled quote is an escaped quote, and an unescaped quote closes it. Text between the
closing quote and the next comma is appended to the value, and an unclosed quote extends to the
end of the line. Fields are never trimmed or null.

Spark's CSV reader handles stray quotes and blank lines differently and does not expose a line's
field count, which determines whether the line is loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
# A field part starts at a delimiter or at an escaped quote inside a quoted field.
_FIELD_PART_PATTERN = r'(?:,"|"("))([^"]*+)(?:"(?!")([^,]*+))?|,([^,]*+)'
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_UNCLOSED_FIELD_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)


def csv_fields(line: Column) -> Column:
    """Split a line with no embedded newlines into CSV fields. An empty line has no fields."""
    # Prefix each part with a newline, a safe sentinel because the input contains none. Only
    # continuation parts start with a quote, so removing their newlines leaves one per field.
    marked_parts = F.regexp_replace(
        F.concat(F.lit(","), line), _FIELD_PART_PATTERN, "\n$1$2$3$4"
    )
    marked_fields = F.replace(marked_parts, F.lit('\n"'), F.lit('"'))
    return (
        F.when(line.contains('"'), F.split(F.substr(marked_fields, F.lit(2)), "\n"))
        .when(line != "", F.split(line, ","))
        .otherwise(F.array())
    )


def parse_header(line: Column) -> Column:
    """Split a header line into CSV fields, stripping one leading byte order mark (BOM)."""
    return csv_fields(F.regexp_replace(line, r"\A\x{FEFF}", ""))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends in an unclosed quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_UNCLOSED_FIELD_PATTERN)


def split_on_commas(line: Column, strip_quotes: bool = True) -> Column:
    """Split a line on every comma, even inside quotes. An empty line yields one empty field."""
    return F.split(_remove_quotes(line) if strip_quotes else line, ",")


def first_field(line: Column, strip_quotes: bool = False) -> Column:
    """Return the text before the first comma, or the whole line if it has none."""
    field = F.substring_index(line, ",", 1)
    return _remove_quotes(field) if strip_quotes else field


def format_unquoted_record(values: Sequence[Column]) -> Column:
    """Join values with commas, without quoting. Nulls are written as empty fields."""
    return F.concat_ws(",", *map(_to_string_or_empty, values))


def format_csv_record(values: Sequence[Column]) -> Column:
    """Join values with commas, quoting only those that contain a comma, quote or line break."""
    return F.concat_ws(
        ",", *(_quote_if_needed(_to_string_or_empty(value)) for value in values)
    )


def _remove_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('"'))


def _to_string_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _quote_if_needed(text: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
